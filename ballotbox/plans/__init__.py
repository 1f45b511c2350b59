"""Whole queries over a folder of Parquet tables.

Every function here takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame. Outputs that a job must persist are written under a
fresh folder inside the session's checkpoint folder and read back from there.
"""
