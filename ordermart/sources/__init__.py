"""Readers and writers for download folders, CSV files, Parquet tables and SQL databases."""
