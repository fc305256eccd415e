"""A salted join for tables with an unbounded number of rows per join key."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.sinks.scratch import materialize

# Keys with more rows than this are salted into tiles of about a quarter of this size.
MAX_ROWS_PER_KEY = 4_000


def fanout_join(df: DataFrame, table: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Perform a left ``lookup_join`` that also handles hot keys in ``table``."""
    return prepare_fanout_join(table, on)(df)


def prepare_fanout_join(
    table: DataFrame, on: Mapping[str, str]
) -> Callable[[DataFrame], DataFrame]:
    """Prepare ``table`` once and return a function that applies ``fanout_join`` to a left side.

    Adaptive execution splits only the left side of a left join, so hot keys in ``table`` are salted
    into tiles and each matching left row is replicated to every tile. Hot keys are detected with a
    single count over ``table``; usually there are none.
    """
    keys = list(on.values())
    key_counts = table.select(*keys).dropna().groupBy(*keys).count()
    hot_keys = key_counts.filter(f"count > {MAX_ROWS_PER_KEY}")
    if hot_keys.isEmpty():
        return partial(skewed_join, table=table, on=on)

    tiles_per_key = materialize(
        hot_keys.selectExpr(*keys, f"ceil(4 * count / {MAX_ROWS_PER_KEY}) AS _tiles")
    )
    # Materialize so that the random salts are stable across task retries.
    salted = materialize(
        lookup_join(table, tiles_per_key, keys).selectExpr(
            *table.columns,
            "floor(rand() * coalesce(_tiles, 1)) AS _tile",
            "true AS _found",
        )
    )

    def salted_join(df: DataFrame) -> DataFrame:
        replicated = lookup_join(df, tiles_per_key, on).selectExpr(
            "*", "explode(sequence(0, coalesce(_tiles, 1) - 1)) AS _tile"
        )
        joined = lookup_join(replicated, salted, {**on, "_tile": "_tile"})
        return joined.filter("_found OR _tiles IS NULL").drop(
            "_tiles", "_tile", "_found"
        )

    return salted_join
