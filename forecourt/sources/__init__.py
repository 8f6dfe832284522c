"""Readers and writers for Parquet tables, CSV exports, databases and run directories."""
