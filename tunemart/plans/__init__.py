"""Warehouse jobs for staging loads, star schema builds, incremental updates and storage layout."""
