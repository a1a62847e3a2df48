"""Readers and writers for raw file directories, CSV exports and Parquet tables."""
