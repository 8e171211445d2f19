"""Readers and writers: declared table schemas, text, CSV and Parquet files, the cell table."""
