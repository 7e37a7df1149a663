"""Readers and writers for CSV and Parquet tables, raw text lines, and upsert tables."""
