"""Readers and writers: Parquet tables, sequence files, delimited text."""
