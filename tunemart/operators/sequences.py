"""Skew-resistant window functions for keys with too many rows for a single task.

A standard window sorts all rows of a key in one task. Here, a counting pass first detects skewed
keys. Their rows are range-partitioned into slices at sampled boundaries, the slices are processed
in parallel, and a second window over per-slice summaries combines the results. The choice of
boundaries affects only load balancing, never the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    sort_array,
    struct,
    zeroifnull,
)

from tunemart.operators.joins import skewed_join
from tunemart.operators.ranking import with_range_index
from tunemart.sinks.scratch import materialize

# Keys above this row count are split into slices a quarter of this size, up to _MAX_SLICES.
LONGEST_UNCUT = 40_000

_MAX_SLICES = 4_000
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class SequencePartitioner:
    """Window partitioning and ordering, with range boundaries for splitting skewed keys.

    The methods accept any DataFrame with these columns, provided that keys are non-null and the
    ``order`` values are unique within each key.

    Attributes:
        keys: The columns to partition by.
        order: The columns to sort by, ascending with nulls first.
        cuts: The sorted slice boundaries (``_cuts``) per skewed key, or None if no key is skewed.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> SequencePartitioner:
        """Detect skewed keys and sample their boundaries. This is cheapest before deduplication."""
        key_counts = df.groupBy(*keys).agg(count("*").alias("_size"))
        skewed_keys = materialize(key_counts.filter(f"_size > {LONGEST_UNCUT}"))
        if skewed_keys.isEmpty():
            return cls(keys, order, None)

        # Cap the sample at about _MAX_SLICES * _SAMPLES_PER_SLICE rows per key, whatever its size.
        rows_per_slice = f"greatest({LONGEST_UNCUT} / 4, _size / {_MAX_SLICES}, 1)"
        stride = f"int(least({rows_per_slice}, {_SAMPLES_PER_SLICE}))"
        boundaries = (
            skewed_join(df.select(*keys, *order), skewed_keys, keys, "inner")
            .filter(f"rand(0) * {rows_per_slice} < {stride}")
            .groupBy(*keys, "_size")
            .agg(sort_array(collect_list(struct(*order))).alias("_sample"))
            .selectExpr(
                *keys, f"filter(_sample, (_, index) -> index % {stride} = 0) AS _cuts"
            )
        )
        return cls(keys, order, materialize(boundaries))

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition by key so that an aggregation within keys shares a shuffle with the windows.

        This gives up map-side aggregation, so it is done only if no key is skewed.
        """
        return df.repartition(*self.keys) if self.cuts is None else df

    def with_next(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``next``, a struct of ``columns`` from the key's next row, if any."""
        return self._with_neighbour(df, "next", struct(*columns), lead, min_by)

    def with_previous(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add ``previous``, a struct of ``columns`` from the key's previous row, if any."""
        return self._with_neighbour(df, "previous", struct(*columns), lag, max_by)

    def with_running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name``, the inclusive running sum of a non-null ``value`` per key."""
        running_sum = F.sum(value).over(
            self._within.rowsBetween(Window.unboundedPreceding, 0)
        )
        if self.cuts is None:
            return df.withColumn(name, running_sum)
        offset = F.sum(F.sum(value)).over(
            self._across.rowsBetween(Window.unboundedPreceding, -1)
        )
        return self._stitched(
            df, offset, (running_sum + zeroifnull("_outside")).alias(name)
        )

    def _with_neighbour(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        shift_fn: Callable[[Column], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        within_slice = shift_fn(value).over(self._within)
        if self.cuts is None:
            return df.withColumn(name, within_slice)
        cross_slice = shift_fn(boundary_agg(value, struct(*self.order))).over(
            self._across
        )
        return self._stitched(
            df, cross_slice, coalesce(within_slice, "_outside").alias(name)
        )

    def _stitched(
        self, df: DataFrame, cross_slice: Column, result: Column
    ) -> DataFrame:
        """Add ``result``, which can reference the ``cross_slice`` aggregate as ``_outside``."""
        sliced = self._sliced(df)
        slice_keys = [*self.keys, "_slice"]
        summaries = (
            sliced.filter("_is_cut")
            .groupBy(*slice_keys)
            .agg(cross_slice.alias("_outside"))
        )
        return sliced.join(summaries, slice_keys, "left").select(*df.columns, result)

    def _sliced(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` (the number of the key's boundaries before the row) and ``_is_cut``."""
        indexed = with_range_index(
            skewed_join(df, self.cuts, self.keys),
            "_slice",
            struct(*self.order),
            col("_cuts"),
            bits=_MAX_SLICES.bit_length(),
        )
        return indexed.select(
            *df.columns, "_slice", isnotnull("_cuts").alias("_is_cut")
        )

    @property
    def _within(self) -> WindowSpec:
        partition_cols = self.keys if self.cuts is None else [*self.keys, "_slice"]
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy("_slice")


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``median`` of the non-null values for each non-null key.

    For an even count, this is the mean of the two middle values. Spark's built-in exact percentile
    is avoided because it holds all of a key's values in one task's memory.
    """
    non_null = df.dropna(subset=[value_col])
    value_counts = non_null.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    ranked = SequencePartitioner.of(non_null, keys, [value_col]).with_running_sum(
        value_counts, "_up_to", col("_rows")
    )
    key_counts = non_null.groupBy(*keys).agg(count("*").alias("_size"))
    middle_values = skewed_join(ranked, key_counts, keys, "inner").filter(
        "_size BETWEEN 2 * (_up_to - _rows) AND 2 * _up_to"
    )
    return middle_values.groupBy(*keys).agg(avg(value_col).alias("median"))
