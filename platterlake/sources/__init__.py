"""Readers and writers for directory trees, ZIP archives, CSV, Parquet tables, the catalog and SQL databases."""
