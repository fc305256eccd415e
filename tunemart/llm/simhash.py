"""Near-duplicate detection with SimHash, using Golay-code fuzzy hashing to find candidate pairs.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Distinct fingerprints
are bucketed by ``golay.compute_fuzzy_keys``, which has no false negatives, and candidate pairs are
verified by exact Hamming distance. Each bucket emits only a spanning forest of its edges, and
oversized buckets are first split into tiles of bounded size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    translate,
    when,
    xxhash64,
)

from tunemart.llm import golay
from tunemart.llm.batches import map_batches, find_run_starts
from tunemart.llm.documents import DOC_KEY, select_keyed_texts, select_distinct_by_key
from tunemart.operators.graphs import find_connected_components
from tunemart.operators.joins import skewed_join
from tunemart.sinks.scratch import Workspace, materialize, workspace

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_FINGERPRINT_BITS = 64
# Each search result row is either an edge (a, b) or a member a of an oversized bucket.
_SEARCH_SCHEMA = "a long, b long, bucket long"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's minimum id) per row.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A fingerprint bit is set if it
    is set in more than half of the shingles' XXH64 hashes, counting duplicates. Text shorter than
    a shingle counts as one shingle, and null or blank text has fingerprint 0. Fingerprints are
    connected if their Hamming distance is at most ``max_distance``. ``tile_rows`` only limits the
    work per task.

    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if every id
    in the component is null. Other columns are dropped.
    """
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return components.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Keep the lowest-id row of each ``find_near_duplicates`` component, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    components = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return select_distinct_by_key(docs, components.select("leader.*").distinct())


def compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``DOC_KEY``, ``doc_id``, ``fingerprint`` and ``copies`` for each distinct document."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    start = col("start")
    shingle = concat_ws(" ", *(get("words", start + i) for i in range(shingle_words)))
    last_start = greatest(size("words") - shingle_words, lit(0))
    hashes = (
        select_keyed_texts(docs)
        .withColumn("words", regexp_extract_all(lowered, lit(_WORD_PATTERN), 0))
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .withColumn("hash", when(size("words") > 0, xxhash64(shingle)).otherwise(0))
    )
    # Each sum packs the counts for two bits, one per 32-bit half. All use map-side aggregation.
    half = _FINGERPRINT_BITS // 2
    bit_counts = hashes.groupBy(*DOC_KEY, "doc_id").agg(
        F.count("*").alias("shingles"),
        count_if(start == 0).alias("copies"),
        *(
            expr(f"sum((hash >>> {i}) & {1 << half | 1}) AS votes_{i}")
            for i in range(half)
        ),
    )
    bits = (
        expr(
            f"if(2 * ((votes_{i} >>> {shift}) & {(1 << half) - 1}) > shingles, 1L << {i + shift}, 0L)"
        )
        for i in range(half)
        for shift in (0, half)
    )
    fingerprint = reduce(Column.bitwiseOR, bits).alias("fingerprint")
    return bit_counts.select(*DOC_KEY, "doc_id", fingerprint, "copies")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Group already distinct ``fingerprints`` into connected components by Hamming distance."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"the keys find distances from 0 to {golay.MAX_DISTANCE}")
    with workspace(fingerprints.sparkSession) as scratch:
        return find_connected_components(
            _build_edges(scratch, fingerprints, max_distance, tile_rows)
        )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``fingerprint`` and component ``leader`` (``DOC_KEY`` and ``doc_id``)."""
    doc_struct = struct(*DOC_KEY, "doc_id")
    with workspace(docs.sparkSession) as scratch:
        fingerprints = materialize(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min(doc_struct).alias("first"))
        )
        roots = cluster_fingerprints(distinct_fingerprints, max_distance, tile_rows)
        with_roots = skewed_join(distinct_fingerprints, roots, {"fingerprint": "node"})
        with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
        leaders = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
        leader_lookup = materialize(
            skewed_join(with_roots, leaders, ["root"]).select("fingerprint", "leader")
        )
    exploded = fingerprints.withColumn("copy", explode(sequence(lit(1), "copies")))
    return skewed_join(exploded, leader_lookup, ["fingerprint"])


def _build_edges(
    scratch: Workspace, fingerprints: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Build enough edges (a, b) to preserve the components of the near-duplicate graph."""
    # Bucket keys are far larger than the input, so Spark would otherwise use too few partitions.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    members = map_batches(repartitioned, _assign_buckets, "bucket long, a long")
    search_results = scratch.store(_find_bucket_edges(members, max_distance, tile_rows))

    # Hash the members of each oversized bucket into blocks. Each pair of blocks forms a tile.
    oversized = search_results.filter("bucket IS NOT NULL").select("bucket", "a")
    block_counts = oversized.groupBy("bucket").agg(
        ceil(2 * F.count("*") / tile_rows).alias("blocks")
    )
    block = pmod(xxhash64("a"), "blocks")
    other_block = col("other")
    tile_key = xxhash64(
        "bucket", least(block, other_block), greatest(block, other_block)
    )
    tiled = (
        skewed_join(oversized, block_counts, ["bucket"])
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .select(tile_key.alias("bucket"), "a")
    )
    edges = search_results.filter("bucket IS NULL").unionByName(
        _find_bucket_edges(tiled, max_distance, np.inf)
    )
    return edges.select("a", "b")


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1_000):
            buckets, members = golay.compute_fuzzy_keys(
                batch[0][start : start + 1_000].to_numpy()
            )
            yield pa.record_batch({"bucket": buckets, "a": members})


def _find_bucket_edges(
    members: DataFrame, max_distance: int, limit: float
) -> DataFrame:
    sorted_members = members.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(
        sorted_members, partial(_search_buckets, max_distance, limit), _SEARCH_SCHEMA
    )


def _search_buckets(
    max_distance: int, limit: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's edges, or its members if it has more than ``limit`` rows.

    The input must be sorted by bucket.
    """
    buckets = members = last_oversized = np.zeros(0, np.int64)
    for batch in batches:
        buckets = np.append(buckets, batch["bucket"])
        members = np.append(members, batch["a"])
        sizes = np.diff(find_run_starts(buckets), append=len(buckets))
        is_oversized = np.repeat(sizes > limit, sizes) | np.isin(
            buckets, last_oversized
        )
        if is_oversized.any():
            last_oversized = buckets[is_oversized][-1:]
            nulls = pa.nulls(is_oversized.sum(), pa.int64())
            yield pa.record_batch(
                {
                    "a": members[is_oversized],
                    "b": nulls,
                    "bucket": buckets[is_oversized],
                }
            )
        # Buffer the last bucket, since it may continue in the next batch.
        is_pending = ~is_oversized & (buckets == buckets[-1])
        is_complete = ~is_oversized & ~is_pending
        yield _build_spanning_edges(
            buckets[is_complete], members[is_complete], max_distance
        )
        buckets = buckets[is_pending]
        members = members[is_pending]
    yield _build_spanning_edges(buckets, members, max_distance)


def _build_spanning_edges(
    buckets: np.ndarray, members: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Run union-find within each bucket and link members to their component's first member."""
    bits = members.view(np.uint64)
    rows = np.arange(len(members))
    roots = np.arange(len(members))
    for offset in count(1):
        rows = rows[rows + offset < len(members)]
        rows = rows[buckets[rows] == buckets[rows + offset]]
        if not len(rows):
            break
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        while len(matches := matches[roots[matches] != roots[matches + offset]]):
            endpoint_roots = roots[matches], roots[matches + offset]
            roots[np.maximum(*endpoint_roots)] = np.minimum(*endpoint_roots)
            while (roots != (next_roots := roots[roots])).any():
                roots = next_roots
    non_roots = np.flatnonzero(roots != np.arange(len(members)))
    nulls = pa.nulls(len(non_roots), pa.int64())
    return pa.record_batch(
        {"a": members[non_roots], "b": members[roots[non_roots]], "bucket": nulls}
    )
