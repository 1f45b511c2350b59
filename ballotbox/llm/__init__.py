"""Preparation of text for language-model training, as Spark DataFrame jobs.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables. Nothing else in the library imports this package.
"""
