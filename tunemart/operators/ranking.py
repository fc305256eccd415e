"""Row selection and ranking. Every per-key selection is reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the largest ``order_by`` values for each key, sorting nulls lowest.

    The remaining columns break ties, so the result is deterministic regardless of input order.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreakers)).alias("_row")
    )
    return max_rows.select(*keys, "_row.*").select(*df.columns)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with its smallest tuple of ``order_by`` values, sorting nulls highest."""
    fields = ", ".join(
        f"`{name}` IS NULL AS `_no_{name}`, `{name}`" for name in order_by
    )
    min_rows = df.groupBy(*keys).agg(expr(f"min(struct({fields}))").alias("_row"))
    return min_rows.select(*keys, *[f"_row.{name}" for name in order_by])


def max_per_key(df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Return the maximum of each column per key; ``columns`` maps output name -> source column."""
    return df.groupBy(key).agg(
        *[F.max(source).alias(name) for name, source in columns.items()]
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows for each key, with a 1-based rank in ``place``.

    Spark applies the limit within every map task, so each task shuffles at most ``n`` rows
    per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top_n_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows overall, with a 1-based rank in ``place``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def with_range_index(
    df: DataFrame, output_col: str, value: Column, boundaries: Column, bits: int
) -> DataFrame:
    """Add ``output_col``, the number of sorted ``boundaries`` that are less than ``value``.

    The index is below ``2 ** bits``, and is 0 for a null value. Each binary search step is a column
    expression, so the search runs as generated code that reads the array in place.
    """
    df = df.withColumns({"_sought": value, "_bounds": boundaries, output_col: lit(0)})
    for step in (2**bit for bit in reversed(range(bits))):
        exceeds_boundary = f"_sought > get(_bounds, {output_col} | {step - 1})"
        df = df.withColumn(
            output_col, expr(f"{output_col} | if({exceeds_boundary}, {step}, 0)")
        )
    return df.drop("_sought", "_bounds")
