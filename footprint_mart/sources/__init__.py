"""Readers and writers for CSV files, JSON documents, Parquet tables and databases."""
