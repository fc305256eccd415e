"""Data quality checks, audits and profiling for raw input, staging tables and the star schema."""
