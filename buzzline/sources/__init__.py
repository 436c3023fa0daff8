"""Readers and writers: Parquet tables, JSON lines and CSV folders."""
