"""Readers and writers: Parquet tables by name, CSV (inferred, ; export, typed), text files, schemas."""
