"""Readers: Parquet tables, delimited text files and raw text lines."""
