"""An exact edit-distance join that compares only strings sharing a segment.

If a string is split into k + 1 segments, k edits leave at least one segment intact and shift it by
a bounded offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Joining on segments therefore
finds every match without comparing all pairs in a large block. Hot segment keys are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, levenshtein

from tunemart.operators.fanout import fanout_join


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    blocking_key: str,
    left_col: str,
    right_col: str,
    max_distance: int,
) -> DataFrame:
    """Join rows with the same ``blocking_key`` whose strings are within ``max_distance`` edits.

    Edits are counted in code points. Each distinct pair of rows appears once, with its ``distance``.
    """
    segments = range(max_distance + 1)
    offsets = range(-max_distance, max_distance + 1)
    index_alignments = [(0, segment, 0) for segment in segments]
    # Some intact segment is preceded by at most one edit per earlier segment; the rest follow it.
    probe_alignments = [
        (length_diff, segment, shift)
        for length_diff in offsets
        for segment in segments
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    left_keyed = _with_segment_keys(left, left_col, probe_alignments, len(segments))
    right_keyed = _with_segment_keys(right, right_col, index_alignments, len(segments))
    join_keys = {blocking_key: blocking_key, "segment_key": "segment_key"}
    candidates = fanout_join(left_keyed, right_keyed, join_keys).drop("segment_key")
    distance = levenshtein(left_col, right_col, max_distance)
    return (
        candidates.withColumn("distance", distance).filter("distance >= 0").distinct()
    )


def _with_segment_keys(
    df: DataFrame,
    text_col: str,
    alignments: list[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Emit a row with a ``segment_key`` per valid (length difference, segment, shift) alignment."""
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    segment_sql = f"substring(`{text_col}`, _start + 1, _stop - _start)"
    return (
        df.selectExpr(
            "*", f"inline(array({alignments_sql})) AS (_growth, _segment, _shift)"
        )
        .withColumn("_size", length(text_col) - col("_growth"))
        .withColumn("_start", expr(f"_segment * _size DIV {num_segments} + _shift"))
        .withColumn(
            "_stop", expr(f"(_segment + 1) * _size DIV {num_segments} + _shift")
        )
        .filter("_size >= 0 AND _start >= 0 AND _stop <= _size + _growth")
        .select(
            *df.columns,
            expr(f"xxhash64(_size, _segment, {segment_sql})").alias("segment_key"),
        )
    )
