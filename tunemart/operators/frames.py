"""Helpers to union, rebalance, upsert and compare DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from tunemart.operators.joins import lookup_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def rebalance_scan(scan: DataFrame) -> DataFrame:
    """Rebalance a file scan that has so few splits that most cores would be idle.

    This is worthwhile before expensive per-row work on gzipped logs or a few large row groups. A
    scan with enough splits, as any large input has, is returned unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.hint("rebalance") if 2 * scan.rdd.getNumPartitions() < num_cores else scan
    )


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literals, avoiding a Python worker. Needs at least one row."""
    structs = array(*[struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows])
    return spark.range(1, numPartitions=1).select(inline(structs))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``keys``. ``source`` must have one row per key."""
    unmatched = lookup_join(
        target, source.select(*keys), keys, "left_anti", nulls_match=True
    )
    return unmatched.unionByName(source.select(*target.columns))


def with_action(after: DataFrame, before: DataFrame, key: str) -> DataFrame:
    """Mark each row of ``after`` as 'inserted', 'updated' or 'unchanged' relative to ``before``.

    ``key`` must be unique in both. The columns of ``before`` are compared with null-safe equality.
    """
    attributes = struct(*[name for name in before.columns if name != key])
    previous = before.select(key, attributes.alias("_before"))
    action = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == attributes, "unchanged")
        .otherwise("updated")
    )
    joined = lookup_join(after, previous, [key], nulls_match=True)
    return joined.select(*after.columns, action.alias("action"))
