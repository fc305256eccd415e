"""Surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, unix_millis

from tunemart.functions.clock import format_utc


def hash_key(*columns: Column, separator: str = "") -> Column:
    """Return the lowercase hex MD5 of the columns concatenated as strings.

    Nulls are treated as empty strings, so the result is never null.
    """
    string_columns = [coalesce(column.cast("string"), lit("")) for column in columns]
    return md5(concat_ws(separator, *string_columns))


def songplay_key(user_id: Column, song_id: Column, millis: Column) -> Column:
    """Build the fact table's surrogate key from the user ID, song ID and play time."""
    return hash_key(user_id, song_id, format_utc(millis))


def format_key(key: Column, data_type: str) -> Column:
    """Cast a key to string for cross-table reports, using epoch milliseconds for timestamps."""
    return (unix_millis(key) if data_type == "timestamp" else key).cast("string")
