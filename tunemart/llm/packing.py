"""Pack pieces of tokenised text into training sequences using non-negative least squares.

Planning needs only the length histogram (Krell et al., 2021), whose size is independent of the
corpus. The planner enumerates small combinations of lengths that fill a window, solves for their
repeat counts against the histogram, rounds them, and packs the remainder greedily. Spark then ranks
the pieces of each length and assigns them to sequences by rank.

Some lengths have no complement, for example when much of a corpus is duplicates of one text just
over half a window long. These residual pieces can optionally be concatenated and split at sequence
boundaries.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tunemart.llm.documents import get_unused_column_name
from tunemart.llm.solvers import non_negative_least_squares
from tunemart.operators.joins import lookup_join, semi_join
from tunemart.sinks.scratch import materialize, workspace

_SLOT_COLUMNS = ("size", "first_rank", "end_rank", "per_sequence", "first_bin")


class PackingPattern(NamedTuple):
    """A sequence layout with ``sizes[size]`` pieces of each size, used ``repeats`` times."""

    sizes: dict[int, int]
    repeats: int

    @property
    def filled(self) -> int:
        """Total size of the pieces in one sequence."""
        return sum(size * copies for size, copies in self.sizes.items())


def pack(
    pieces_df: DataFrame,
    window: int,
    bins: int = 512,
    max_depth: int = 6,
    max_padding: float = 1.0,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length`` in tokens.

    Sequences are numbered from 0, are contiguous from offset 0, and hold at most ``window`` tokens.
    For planning, lengths are rounded up to one of ``bins`` sizes, which wastes fewer than
    ``window / bins`` tokens per piece. Duplicate rows are packed separately, and the result is
    independent of row order and partitioning.

    Pieces are split only if the fraction of empty bins would otherwise exceed ``max_padding``. A
    split piece produces two rows, each with its own ``length`` and its token offset within the
    original piece in ``skipped``; see ``trim_pieces``.

    Raises ``ValueError`` if a length is null or outside 1 to ``window``. Empty input produces empty
    output. Other columns are preserved unless an output column of the same name overwrites them.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("the share of padding must lie between 0 and 1")
    spark = pieces_df.sparkSession
    capacity = min(bins, window)
    pieces_df = pieces_df.drop("sequence_id", "offset", "skipped")
    id_col = get_unused_column_name(pieces_df, "piece")
    hash_col = get_unused_column_name(pieces_df, "draw")
    # Materialize the generated values so they stay stable across task retries.
    generated_columns = {
        id_col: monotonically_increasing_id(),
        hash_col: _row_hash(pieces_df),
    }
    materialized_df = materialize(pieces_df.withColumns(generated_columns))
    length = col("length").cast("long")
    binned_df = materialized_df.select(
        col(id_col).alias("piece"),
        length.alias("length"),
        when(length.between(1, window), ceil(length * capacity / window)).alias("size"),
        col(hash_col).alias("draw"),
    )
    with workspace(spark) as scratch:
        binned_df = scratch.store(binned_df)
        histogram = np.zeros(capacity + 1, np.int64)
        for size, count in binned_df.groupBy("size").count().collect():
            if size is None:
                raise ValueError(f"{count} pieces have no length from 1 to {window}")
            histogram[size] = count
        patterns, unpacked_counts = unpack_underfilled(
            plan_packing(histogram, max_depth), capacity, max_padding
        )
        slots_df = spark.createDataFrame(
            _build_slot_table(patterns, unpacked_counts, capacity)
        )
        positions_df = materialize(
            _assign_positions(
                _rank_within_size(binned_df, histogram), slots_df, capacity, window
            )
        )
    positions_df = positions_df.withColumnRenamed("piece", id_col)
    return (
        materialized_df.drop("length").join(positions_df, id_col).drop(id_col, hash_col)
    )


def trim_pieces(packed_df: DataFrame) -> DataFrame:
    """Adjust ``start`` and ``ids`` of packed ``tokenize_into_chunks`` rows to each row's slice."""
    ids = expr("substring(ids, int(4 * skipped + 1), int(4 * length))")
    return packed_df.withColumns({"start": expr("start + skipped"), "ids": ids}).drop(
        "skipped"
    )


def build_manifest(
    docs: DataFrame,
    tokenise: Callable[[DataFrame], DataFrame],
    window: int,
    max_padding: float,
) -> DataFrame:
    """Pack and trim ``tokenise(docs)``, replacing the token ids with an ``ids_crc32`` checksum.

    Token ids are never stored or shuffled for unsplit pieces, and are recomputed for split ones.
    """
    checksum = {"ids_crc32": crc32("ids")}
    join_keys = ["doc_id", "start", "ids_crc32"]
    pieces_df = (
        tokenise(docs).withColumns(checksum | {"uncut": col("length")}).drop("ids")
    )
    packed_df = materialize(pack(pieces_df, window, max_padding=max_padding))
    unsplit_df = packed_df.filter("length = uncut").drop("skipped")
    split_df = packed_df.filter("length < uncut")
    if split_df.isEmpty():
        return unsplit_df.drop("uncut")
    affected_docs = semi_join(
        docs.select("doc_id", "text"), split_df, ["doc_id"], nulls_match=True
    )
    ids_df = (
        tokenise(affected_docs)
        .withColumns(checksum)
        .select(*join_keys, "ids")
        .dropDuplicates(join_keys)
    )
    split_df = trim_pieces(
        lookup_join(split_df, ids_df, join_keys, "inner", nulls_match=True)
    )
    return unsplit_df.unionByName(split_df.withColumns(checksum).drop("ids")).drop(
        "uncut"
    )


def assemble_sequences(packed_df: DataFrame, window: int, pad_id: int = 0) -> DataFrame:
    """Aggregate packed ``tokenize_into_chunks`` rows into one row per sequence.

    Each row has the concatenated ``ids`` and the ``offsets`` of its pieces. The ids are padded to
    ``window`` unless ``n_tokens`` is a power of two.
    """
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )


def plan_packing(histogram: np.ndarray, max_depth: int) -> list[PackingPattern]:
    """Return packing patterns covering exactly ``histogram[size]`` pieces of each positive size.

    The histogram's last index is the sequence capacity.
    """
    sizes, copies = enumerate_exact_fits(len(histogram) - 1, max_depth)
    # Repeat counts are rounded, so the solver doesn't need to resolve fractions of a piece.
    tolerance = max(0.5, 1e-9 * histogram.max())
    repeat_counts = non_negative_least_squares(
        sizes, copies, histogram.astype(float), tolerance
    )
    remaining = histogram.copy()
    patterns = []
    # The solution may need more pieces of a size than are available. Allocate long pieces first,
    # since they have the fewest alternative combinations.
    for i in sorted(
        np.flatnonzero(repeat_counts >= 0.5), key=lambda i: -sizes[:, i].max()
    ):
        size_counts = Counter(np.repeat(sizes[:, i], copies[:, i]).tolist())
        patterns.append(
            _allocate_pattern(remaining, size_counts, round(repeat_counts[i]))
        )
    patterns.extend(_generate_greedy_patterns(remaining))
    return [pattern for pattern in patterns if pattern.repeats]


def unpack_underfilled(
    patterns: list[PackingPattern], capacity: int, max_padding: float
) -> tuple[list[PackingPattern], Counter[int]]:
    """Unpack just enough of the least-filled sequences to reduce padding to ``max_padding``.

    Returns the retained patterns and the number of unpacked pieces of each size.
    """
    allowed_padding = max_padding * capacity
    excess = sum(
        (capacity - pattern.filled - allowed_padding) * pattern.repeats
        for pattern in patterns
    )
    if excess < capacity:
        return patterns, Counter()
    retained_patterns, unpacked_counts = [], Counter()
    for pattern in sorted(patterns, key=lambda pattern: pattern.filled):
        free_bins = capacity - pattern.filled
        n_unpacked = (
            min(pattern.repeats, math.ceil(max(excess, 0) / free_bins))
            if free_bins
            else 0
        )
        # Using fewer sequences also reduces the total padding budget.
        excess -= n_unpacked * free_bins * (1 - max_padding)
        unpacked_counts += {
            size: copies * n_unpacked for size, copies in pattern.sizes.items()
        }
        retained_patterns.append(
            PackingPattern(pattern.sizes, pattern.repeats - n_unpacked)
        )
    return retained_patterns, unpacked_counts


def enumerate_exact_fits(
    capacity: int, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Enumerate combinations of up to three sizes that fill ``capacity`` exactly.

    One size may repeat, up to ``max_depth`` pieces in total. Returns arrays of sizes and copy
    counts, with one column per combination.
    """
    combinations = [
        (capacity - second, second, 0, 0) for second in range(capacity // 2 + 1)
    ]
    combinations += [
        (capacity - second - copies * third, second, third, copies)
        for copies in range(1, max_depth - 1)
        for third in range(1, capacity // copies + 1)
        for second in range(
            third if copies == 1 else 0, (capacity - copies * third) // 2 + 1
        )
    ]
    first, second, third, copies = np.array(combinations).T
    return np.array([first, second, third]), np.array([first > 0, second > 0, copies])


def _allocate_pattern(
    remaining: np.ndarray, sizes: dict[int, int], limit: float = math.inf
) -> PackingPattern:
    """Allocate up to ``limit`` repeats of ``sizes`` from ``remaining``, updating it in place."""
    repeats = int(
        min(limit, *(remaining[size] // copies for size, copies in sizes.items()))
    )
    for size, copies in sizes.items():
        remaining[size] -= repeats * copies
    return PackingPattern(sizes, repeats)


def _generate_greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Fill each sequence with the largest pieces that still fit."""
    while remaining.any():
        free_bins, sizes = len(remaining) - 1, {}
        for size in np.flatnonzero(remaining)[::-1].tolist():
            if copies := min(free_bins // size, int(remaining[size])):
                sizes[size] = copies
                free_bins -= size * copies
        yield _allocate_pattern(remaining, sizes)


def _build_slot_table(
    patterns: list[PackingPattern], unpacked_counts: Counter[int], capacity: int
) -> pa.Table:
    """Map each size and rank range to its first bin, with bins numbered across all sequences.

    Unpacked pieces are concatenated at the end and marked with a ``per_sequence`` of 0.
    """
    next_rank: Counter[int] = Counter()
    rows, first_bin = [], 0
    for sizes, repeats in patterns:
        for size, copies in sizes.items():
            rows.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + copies * repeats,
                    copies,
                    first_bin,
                )
            )
            next_rank[size] += copies * repeats
        first_bin += repeats * capacity
    for size, count in unpacked_counts.items():
        rows.append((size, next_rank[size], next_rank[size] + count, 0, first_bin))
        first_bin += count * size
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except maps and variants, which Spark cannot hash."""
    hashable_columns = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*(f"`{name.replace('`', '``')}`" for name in hashable_columns))


def _rank_within_size(binned_df: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` to the pieces of each size.

    The n pieces of a size are salted into sqrt(n) groups, limiting each window partition to
    roughly sqrt(n) rows.
    """
    n_salts = lit(np.ceil(np.sqrt(histogram)).astype(np.int64))[col("size").cast("int")]
    salted_df = binned_df.withColumn("salt", pmod("draw", n_salts))
    running_total = F.sum("count").over(Window.partitionBy("size").orderBy("salt"))
    groups_df = salted_df.groupBy("size", "salt").count()
    groups_df = groups_df.select(
        "size", "salt", (running_total - col("count")).alias("before")
    )
    row_number = F.row_number().over(
        Window.partitionBy("size", "salt").orderBy("draw", "piece")
    )
    return salted_df.join(groups_df, ["size", "salt"]).withColumn(
        "rank", col("before") + row_number - 1
    )


def _assign_positions(
    ranked_df: DataFrame, slots_df: DataFrame, capacity: int, window: int
) -> DataFrame:
    """Return one position per piece, or two for an unpacked piece spanning a sequence boundary."""
    # Safe to broadcast: the slot count is bounded by the number of sizes, not the number of pieces.
    joined_df = ranked_df.join(broadcast(slots_df), "size")
    bin_offset_expr = (
        f"if(per_sequence = 0, nth * size, nth DIV per_sequence * {capacity})"
    )
    split_expr = """inline(array(
        struct(0 AS part, 0L AS skipped, fitting AS length),
        struct(1 AS part, fitting AS skipped, length - fitting AS length)
    ))"""
    assigned_df = (
        joined_df.filter("first_rank <= rank AND rank < end_rank")
        .withColumn("nth", col("rank") - col("first_rank"))
        .withColumn("bin", col("first_bin") + expr(bin_offset_expr))
        .withColumn(
            "room", expr(f"({capacity} - bin % {capacity}) * {window} DIV {capacity}")
        )
        .withColumn("fitting", least("length", "room"))
        .selectExpr("piece", "size", "rank", "bin", split_expr)
        .filter("length > 0")
        .withColumn("sequence_id", expr(f"bin DIV {capacity} + part"))
    )
    running_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("size"), "rank")
    )
    offset = (running_length - col("length")).alias("offset")
    return assigned_df.select("piece", "skipped", "length", "sequence_id", offset)
