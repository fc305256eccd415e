"""Predicates and derived columns for activity events."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import col, when

PLAY_PAGE = "NextSong"


def is_play() -> Column:
    """Check whether the event is the start of a song play."""
    return col("page") == PLAY_PAGE


def has_time() -> Column:
    """Check whether the event has a positive timestamp; clients with an unset clock send 0."""
    return col("ts") > 0


def is_error() -> Column:
    """Check whether the request has an HTTP error status."""
    return col("status") >= 400


def has_length() -> Column:
    """Check whether the song length is positive and finite (Spark orders NaN above infinity)."""
    return (col("length") > 0) & (col("length") < math.inf)


def played_seconds() -> Column:
    """Return the duration of a play with a valid length, or 0 for any other event."""
    return when(is_play() & has_length(), col("length")).otherwise(0.0)
