"""Readers and writers: raw inputs (Parquet, catalog tables, CSV, JSON arrays), the CSV sink and the checkpoint folder."""
