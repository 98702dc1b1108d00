"""Readers and writers for Parquet folders, landed CSV files and the warehouse."""
