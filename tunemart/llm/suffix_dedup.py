"""Exact substring deduplication using suffix sorting.

A window is ``match_bytes`` consecutive bytes of a text. When suffixes are sorted, the occurrences
of a window form a longest common prefix (LCP) interval, and all but the earliest are duplicates.
A single index over the whole corpus would have to be rewritten once per byte of the longest
document, so the work is partitioned by content:

1. Split texts into chunks such that identical windows have the same anchor (see ``anchors``).
2. Chunks whose anchor is unique in the corpus have no duplicates, so their content isn't shuffled.
3. Shuffle the remaining chunks by anchor, keeping only the earliest of identical chunks. Re-split
   the chunks of skewed anchors using longer anchors until no anchor is skewed.
4. Index each shard of chunks column by column (see ``bwt``) to find its first occurrences.
   As in step 2, sub-chunks that are unique under a longer anchor need no comparison.
5. Remove every window that isn't a first occurrence from its document.

Hashes only select candidates for comparison, so collisions affect run time but not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    flatten,
    lit,
    pmod,
    struct,
)

from tunemart.llm import bwt
from tunemart.llm.anchors import AnchorChunker
from tunemart.llm.batches import (
    flatten_to_bytes,
    group_by_parent_index,
    map_batches,
    merge_spans,
    iter_slices,
    make_text_udf,
)
from tunemart.llm.documents import DOC_KEY, select_keyed_texts, apply_annotations
from tunemart.operators.joins import broadcast_if_small, skewed_join
from tunemart.sinks.scratch import Workspace, materialize, workspace

# A run of windows is packed into one integer: its start offset, then one byte for the window count.
_RUN_SHIFT = 8
_RUN_SCHEMA = "doc_rank long, doc_variant long, run long"
_CHUNK_SCHEMA = f"{_RUN_SCHEMA}, anchor long"
_CONTENT_SCHEMA = f"{_CHUNK_SCHEMA}, content binary"
_RESULT_SCHEMA = """
    kept_bytes binary, n_bytes long, n_removed long,
    removed_spans array<struct<start: long, end: long>>
"""
# Anchor lengths as fractions of a window. At full length, distinct chunks never share an anchor.
_ANCHOR_FRACTIONS = (1 / 3, 2 / 3, 9 / 10, 1)
_CHUNKS_PER_BATCH = 1 << 15


def remove_duplicate_substrings(
    docs: DataFrame, match_bytes: int = 100, shard_pieces: int = 8_000
) -> DataFrame:
    """Add ``kept_bytes``: the UTF-8 text minus every ``match_bytes`` window that occurred earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Matches may overlap,
    never cross document boundaries, and are evaluated on the original input. ``removed_spans``
    lists the maximal half-open byte ranges removed, covering ``n_removed`` of the ``n_bytes``
    input bytes. A span may end inside a multi-byte character. ``shard_pieces`` limits the work
    per index and doesn't affect the result.

    Null text is treated as empty. Rows with the same id and text count as one document and get
    the same result, and null ids sort last. Other columns are preserved, unless overwritten by a
    result column of the same name.
    """
    if not 1 <= match_bytes <= bwt.MAX_LCP:
        raise ValueError(f"matches must have 1 to {bwt.MAX_LCP} bytes")
    spark = docs.sparkSession
    coarse_chunker, *fine_chunkers = (
        AnchorChunker(match_bytes, int(match_bytes * frac) or 1)
        for frac in _ANCHOR_FRACTIONS
    )
    texts = select_keyed_texts(docs).select(
        *DOC_KEY, col("text").cast("binary").alias("content")
    )
    with workspace(spark) as scratch:
        singleton_runs = scratch.store(
            _collect_runs_per_document(_find_singleton_chunks(texts, coarse_chunker))
        )
        texts_with_runs = texts.join(singleton_runs, list(DOC_KEY), "left").withColumn(
            "run", lit(0)
        )
        candidates = scratch.store(
            _build_distinct_chunks(texts_with_runs, coarse_chunker)
        )
        chunks = _split_skewed_anchors(
            scratch, candidates, fine_chunkers, max(shard_pieces // 4, 1)
        )
        shards = chunks.groupBy(
            pmod(F.hash("anchor"), lit(chunks.count() // shard_pieces + 1))
        )
        scratch_dir = scratch.folder()
        shard_runs = shards.applyInArrow(
            lambda shard: _find_first_occurrences(shard, fine_chunkers[0], scratch_dir),
            _RUN_SCHEMA,
        )
        runs_by_doc = singleton_runs.unionByName(
            _collect_runs_per_document(shard_runs)
        ).groupBy(*DOC_KEY)
        first_occurrences = materialize(
            runs_by_doc.agg(flatten(collect_list("runs")).alias("runs"))
        )
    dedup_udf = make_text_udf(
        spark, partial(_keep_first_occurrences, match_bytes), _RESULT_SCHEMA
    )
    return apply_annotations(docs, first_occurrences, dedup_udf)


def _find_singleton_chunks(texts: DataFrame, cutter: AnchorChunker) -> DataFrame:
    """Return the chunks whose anchor is unique. Only hashes and positions are shuffled."""
    chunks = map_batches(texts, partial(_extract_anchored_runs, cutter), _CHUNK_SCHEMA)
    position_aggs = (F.min(name).alias(name) for name in (*DOC_KEY, "run"))
    return (
        chunks.groupBy("anchor")
        .agg(count("*").alias("pieces"), *position_aggs)
        .filter("pieces = 1")
    )


def _collect_runs_per_document(runs: DataFrame) -> DataFrame:
    # Each task holds only a few runs per document, so map-side aggregation wouldn't help.
    repartitioned = runs.select(*DOC_KEY, "run").repartition(*DOC_KEY)
    return repartitioned.groupBy(*DOC_KEY).agg(collect_list("run").alias("runs"))


def _build_distinct_chunks(parents: DataFrame, cutter: AnchorChunker) -> DataFrame:
    """Chunk ``parents``, skip chunks listed in ``runs``, and deduplicate, keeping the earliest."""
    chunks = map_batches(
        parents, partial(_extract_chunk_contents, cutter), _CONTENT_SCHEMA
    )
    earliest = chunks.groupBy("anchor", "content").agg(
        F.min(struct(*DOC_KEY, "run")).alias("place")
    )
    return earliest.select("place.*", "anchor", "content")


def _split_skewed_anchors(
    scratch: Workspace, chunks: DataFrame, chunkers: list[AnchorChunker], limit: int
) -> DataFrame:
    """Re-split anchor groups of more than ``limit`` chunks, using progressively longer anchors."""
    balanced_dfs = []
    for chunker in chunkers:
        counts = chunks.groupBy("anchor").count()
        skewed_anchors = scratch.store(
            counts.filter(col("count") > limit).select("anchor")
        )
        if skewed_anchors.isEmpty():
            break
        skewed_anchors = broadcast_if_small(skewed_anchors)
        balanced_dfs.append(
            skewed_join(chunks, skewed_anchors, ["anchor"], "left_anti")
        )
        parents = skewed_join(chunks, skewed_anchors, ["anchor"], "left_semi")
        parents = parents.withColumn("runs", array().cast("array<long>"))
        chunks = scratch.store(_build_distinct_chunks(parents, chunker))
    return reduce(DataFrame.unionByName, balanced_dfs, chunks)


def _extract_anchored_runs(
    cutter: AnchorChunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in (batch[rows] for rows in iter_slices(batch["content"])):
            chunks = cutter.cut(*flatten_to_bytes(texts["content"]))
            runs = _encode_runs(texts, chunks.owners, chunks.starts, chunks.windows)
            yield runs.append_column("anchor", pa.array(chunks.anchors))


def _extract_chunk_contents(
    cutter: AnchorChunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for parents in (batch[rows] for rows in iter_slices(batch["content"])):
            content, offsets = flatten_to_bytes(parents["content"])
            chunks = cutter.cut(content, offsets)
            starts = offsets[chunks.owners] + chunks.starts
            ends = starts + chunks.windows + cutter.window_bytes - 1
            parent_starts = (parents["run"].to_numpy() >> _RUN_SHIFT)[chunks.owners]
            runs = _encode_runs(
                parents, chunks.owners, parent_starts + chunks.starts, chunks.windows
            )
            runs = runs.append_column("anchor", pa.array(chunks.anchors))
            candidate_rows = np.flatnonzero(
                ~np.isin(starts, _flatten_runs(parents["runs"], offsets)[0])
            )
            content_bytes = content.tobytes()
            for batch_start in range(0, len(candidate_rows), _CHUNKS_PER_BATCH):
                rows = candidate_rows[batch_start : batch_start + _CHUNKS_PER_BATCH]
                spans = zip(starts[rows].tolist(), ends[rows].tolist())
                chunk_contents = pa.array(
                    [content_bytes[start:end] for start, end in spans], pa.binary()
                )
                # Deduplicate locally, since periodic text yields many copies of a few chunks.
                codes = chunk_contents.dictionary_encode().indices.to_numpy()
                _, first_indices = np.unique(
                    chunks.owners[rows] << 32 | codes, return_index=True
                )
                yield runs.take(rows[first_indices]).append_column(
                    "content", chunk_contents.take(first_indices)
                )


def _find_first_occurrences(
    shard: pa.Table, cutter: AnchorChunker, scratch_dir: str
) -> pa.Table:
    """Return the runs of windows that are first occurrences within a ``shard`` of chunks.

    Positions pack the chunk rank and byte offset into one integer, so the smallest is the earliest.
    """
    shard = shard.sort_by([(name, "ascending") for name in (*DOC_KEY, "run")])
    content, offsets = flatten_to_bytes(shard["content"].combine_chunks())
    subchunks = cutter.cut(content, offsets)
    starts = subchunks.owners << 32 | subchunks.starts
    ends = starts + subchunks.windows
    _, anchor_indices, anchor_counts = np.unique(
        subchunks.anchors, return_inverse=True, return_counts=True
    )
    is_singleton = anchor_counts[anchor_indices] == 1

    span_starts, span_ends = merge_spans(starts[~is_singleton], ends[~is_singleton])
    span_offsets = np.append(
        0, np.cumsum(span_ends - span_starts + cutter.window_bytes - 1)
    )
    positions = np.repeat(
        span_starts - span_offsets[:-1], np.diff(span_offsets)
    ) + np.arange(span_offsets[-1])
    index = bwt.build(
        content[offsets[positions >> 32] + positions % (1 << 32)],
        span_offsets,
        scratch_dir,
    )
    first_positions = positions[index.first_occurrences(cutter.window_bytes)]

    starts = np.append(starts[is_singleton], first_positions)
    ends = np.append(ends[is_singleton], first_positions + 1)
    starts, ends = merge_spans(np.sort(starts), np.sort(ends))
    parent_indices, relative_starts = np.divmod(starts, 1 << 32)
    parent_starts = (shard["run"].to_numpy() >> _RUN_SHIFT)[parent_indices]
    return _encode_runs(
        shard, parent_indices, parent_starts + relative_starts, ends - starts
    )


def _keep_first_occurrences(
    match_bytes: int, texts: pa.Array, firsts: pa.ListArray
) -> list:
    content, offsets = flatten_to_bytes(texts)
    starts, ends = _flatten_runs(firsts, offsets)
    # No window starts in a text's tail. Any other position not in firsts starts a duplicate window.
    tail_starts = np.maximum(offsets[1:] - match_bytes + 1, offsets[:-1])
    starts = np.sort(np.concatenate([[0], starts, tail_starts]))
    ends = np.sort(np.concatenate([[0], ends, offsets[1:]]))
    has_gap = ends[:-1] < starts[1:]
    starts, ends = ends[:-1][has_gap], starts[1:][has_gap] + match_bytes - 1

    text_index_bits = np.searchsorted(offsets, starts, "right") - 1 << 32
    starts, ends = merge_spans(text_index_bits | starts, text_index_bits | ends)
    (text_indices, starts), ends = np.divmod(starts, 1 << 32), ends % (1 << 32)
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(content)]]
    )
    kept_bytes = content[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    buffers = [
        None,
        pa.py_buffer(offsets - np.append(0, np.cumsum(n_removed))),
        pa.py_buffer(kept_bytes),
    ]
    spans = [starts - offsets[text_indices], ends - offsets[text_indices]]
    return [
        pa.Array.from_buffers(pa.large_binary(), len(texts), buffers),
        np.diff(offsets),
        n_removed,
        group_by_parent_index(
            text_indices,
            pa.StructArray.from_arrays(spans, ["start", "end"]),
            len(texts),
        ),
    ]


def _encode_runs[Rows: (pa.RecordBatch, pa.Table)](
    parents: Rows,
    parent_indices: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
) -> Rows:
    """Return one row per run, with the packed run and the ``DOC_KEY`` of its parent row."""
    columns = {name: parents[name].take(parent_indices) for name in DOC_KEY}
    return parents.from_pydict(columns | {"run": starts << _RUN_SHIFT | window_counts})


def _flatten_runs(
    runs: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode each text's ``runs`` into start and end offsets within the concatenated texts."""
    starts, window_counts = np.divmod(runs.flatten().to_numpy(), 1 << _RUN_SHIFT)
    starts += np.repeat(offsets[:-1], pc.list_value_length(runs).fill_null(0))
    return starts, starts + window_counts
