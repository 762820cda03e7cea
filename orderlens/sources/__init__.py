"""Readers and writers: Parquet folders, headered CSV, zip archives, catalog tables."""
