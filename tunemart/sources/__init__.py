"""Readers for raw JSON input and Parquet landing tables."""
