"""Pushdown filters that limit a history scan to the days present in an incoming batch."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc_nulls_first,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from tunemart.functions.clock import DAY, period_number

_MAX_DAYS = 2_000
_MAX_RANGES = 32
# 9999-12-31. Days after this or before 1970 are treated as null.
_MAX_EPOCH_DAY = 2_932_896


def build_day_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching every UTC day in ``column`` of ``df``, treating null as one day.

    The column holds timestamps or epoch milliseconds. The predicate is a few literal ranges, which
    lets Parquet skip files and pages. If there are very many days, it may also match extra ones.
    """
    time_col = col(column)
    is_timestamp = dict(df.dtypes)[column] == "timestamp"
    day = period_number(unix_millis(time_col) if is_timestamp else time_col, DAY)
    distinct_days = df.select(
        when(day.between(0, _MAX_EPOCH_DAY), day).alias("day")
    ).distinct()
    latest_days = distinct_days.orderBy(desc_nulls_first("day")).limit(_MAX_DAYS)
    days = [row.day for row in latest_days.collect()]

    def in_day_range(first_day: int, last_day: int) -> Column:
        bounds = lit(first_day * DAY), lit((last_day + 1) * DAY)
        start, end = map(timestamp_millis, bounds) if is_timestamp else bounds
        return (time_col >= start) & (time_col < end)

    valid_days = sorted(day for day in days if day is not None)
    predicates = [
        in_day_range(first, last) for first, last in _merge_into_ranges(valid_days)
    ]
    if len(days) == _MAX_DAYS:
        predicates.append(in_day_range(0, valid_days[0]))
    if None in days:
        predicates.append(time_col.isNull() | ~in_day_range(0, _MAX_EPOCH_DAY))
    return reduce(or_, predicates, lit(False))


def _merge_into_ranges(days: list[int]) -> list[tuple[int, int]]:
    """Merge sorted ``days`` into at most ``_MAX_RANGES`` ranges, split at the widest gaps."""
    gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        day for before, after in gaps if after > before + 1 for day in (before, after)
    )
    bounds = days[:1] + bounds + days[-1:]
    return list(zip(bounds[::2], bounds[1::2]))
