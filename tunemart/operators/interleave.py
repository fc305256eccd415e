"""Z-order clustering: a sort order that supports data skipping equally on several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, split

from tunemart.operators.ranking import with_range_index

_SAMPLES_PER_RANGE = 16


def with_z_value(
    df: DataFrame, keys: Sequence[Column], row_count: int, bits: int = 8
) -> DataFrame:
    """Add ``z_value``, which interleaves the bits of each row's rank in every key, nulls first.

    Ranks are interleaved rather than values: each key is split into ``2 ** bits`` quantile ranges,
    so string, numeric and skewed keys are weighted equally. The boundaries come from a sample of a
    few thousand of the ``row_count`` rows and affect only the sort order. Keys must be numbers or
    strings.
    """
    if bits * len(keys) > 63:
        raise ValueError(f"{len(keys)} keys of {bits} bits don't fit a bigint")
    key_values = df.select(*keys)
    sample_size = 2**bits * _SAMPLES_PER_RANGE
    sample = key_values.sample(
        sample_size / max(row_count, sample_size), seed=0
    ).collect()

    ranked, bit_exprs = df, []
    for i, (key, (_, dtype)) in enumerate(zip(keys, key_values.dtypes)):
        boundaries = _compute_quantiles([row[i] for row in sample], 2**bits).cast(
            f"array<{dtype}>"
        )
        ranked = with_range_index(ranked, f"_rank_{i}", key, boundaries, bits)
        bit_exprs += [
            f"shiftleft(_rank_{i} & {2**bit}L, {(bit + 1) * (len(keys) - 1) - i})"
            for bit in range(bits)
        ]
    return ranked.select(*df.columns, expr(" | ".join(bit_exprs)).alias("z_value"))


def _compute_quantiles(sample: list[float | str | None], num_ranges: int) -> Column:
    """Return the boundaries, as strings, of ``num_ranges`` quantile ranges, ignoring nulls."""
    values = sorted(value for value in sample if value is not None)
    if not values:
        return array()
    boundaries = [
        str(values[i * len(values) // num_ranges]) for i in range(1, num_ranges)
    ]
    # A single literal that Spark splits at planning time is much faster to send than one per value.
    return split(
        lit("\n".join(boundary.partition("\n")[0] for boundary in boundaries)), "\n"
    )
