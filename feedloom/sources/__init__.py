"""Readers and writers for Parquet tables, the landing folder and the warehouse."""
