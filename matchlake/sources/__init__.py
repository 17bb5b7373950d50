"""Readers and writers for Parquet tables, JSON files, CSV, JDBC and run logs."""
