"""Joins between a large, skewed DataFrame and a lookup table.

None of these joins forces a broadcast. Spark broadcasts the lookup table when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles, and adaptive execution splits
the partitions skewed by a hot or null key.

Skewed partitions are split only if both sides come directly from a shuffle and no downstream
operator relies on the join's partitioning. An aggregate on the join key, before or after the join,
breaks that condition. A null-safe comparison hashes its keys differently from any aggregate or
bucket layout, so ``skewed_join`` uses one to stay splittable anywhere in a plan, at the cost of
shuffling both sides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

# Column names that both sides share, or left name -> right name.
JoinKeys = Sequence[str] | Mapping[str, str]

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``table`` onto ``rows``, producing one row per match.

    Unless ``nulls_match`` is set, a side already bucketed or grouped by the key isn't reshuffled.
    """
    return _join(rows, table, on, how, "<=>" if nulls_match else "=")


def skewed_join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Perform a ``lookup_join`` whose hot keys can be split even next to an aggregate on the key."""
    return _join(rows, _drop_null_keys(table, on), on, how, "<=>")


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count ``table`` and add a broadcast hint if it has at most ``max_rows`` rows.

    Intended for tables with a few fixed-width columns, to avoid shuffling a wide DataFrame on the
    other side of the join. Above the limit, the join shuffles as usual.
    """
    return broadcast(table) if table.count() <= max_rows else table


def semi_join(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the ``rows`` whose key is in ``keys``. Either side may have duplicate keys."""
    return _filter_by_keys(rows, keys, on, "left_semi", nulls_match)


def anti_join(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, nulls_match: bool = False
) -> DataFrame:
    """Return the ``rows`` whose key is not in ``keys``. Either side may have duplicate keys."""
    return _filter_by_keys(rows, keys, on, "left_anti", nulls_match)


def anti_join_history(
    rows: DataFrame, history: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows`` against a much larger ``history``, using null-safe equality.

    History is prefiltered by 8-byte hashes of the incoming keys. As long as those can be broadcast,
    it is scanned without a shuffle. The remaining candidates are then compared on the full key.
    """
    key_hash = xxhash64(*on).alias("_hash")
    candidates = semi_join(
        history.select(*on, key_hash), rows.select(key_hash), ["_hash"]
    )
    return anti_join(rows, candidates, on, nulls_match=True)


def _join(
    rows: DataFrame, table: DataFrame, on: JoinKeys, how: str, equality_op: str
) -> DataFrame:
    key_mapping = _to_key_mapping(on)
    aliases = {right: f"_key_{right}" for right in key_mapping.values()}
    condition = " AND ".join(
        f"`{left}` {equality_op} `{aliases[right]}`"
        for left, right in key_mapping.items()
    )
    joined = rows.join(table.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def _to_key_mapping(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: JoinKeys, how: str, nulls_match: bool
) -> DataFrame:
    distinct_keys = keys.select(*_to_key_mapping(on).values()).distinct()
    return _join(
        rows,
        distinct_keys if nulls_match else _drop_null_keys(distinct_keys, on),
        on,
        how,
        "<=>",
    )


def _drop_null_keys(table: DataFrame, on: JoinKeys) -> DataFrame:
    return table.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in _to_key_mapping(on).values())
    )
