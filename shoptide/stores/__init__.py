"""Incrementally updated Parquet tables. Each supports a single writer at a time."""
