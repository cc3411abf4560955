"""Readers and writers for Parquet tables, CSV exports, the JSON Lines backup and databases."""
