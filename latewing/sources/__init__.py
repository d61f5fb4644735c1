"""Readers and writers for Parquet tables, CSV directories and tables that are updated in place."""
