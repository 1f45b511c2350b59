"""Decoding of message archives and shared tables into typed rows."""
