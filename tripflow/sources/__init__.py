"""Readers and writers: Parquet tables, landed CSV text, managed tables."""
