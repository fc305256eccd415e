"""Detect short benchmark items inside long documents, using only built-in Spark functions.

A document contains an item if it has at least a ``threshold`` fraction of the item's distinct word
shingles. Jaccard similarity is unsuitable because it tends to zero as the document grows, so the
search uses containment MinHash, which counts how many of the item's smallest hashes a document has.

1. Items are partitioned by size, in powers of two. A partition's signatures are bottom-k MinHash
   sketches, with k just above the number of missing shingles allowed for its largest items. A
   document that contains an item must therefore match a known number of its signature hashes, so
   there are no false negatives.
2. Each document probes the signatures with its hashes, up to the maximum hash of the partitions
   whose items it is large enough to contain. Enough hits on one signature produce a candidate pair.
3. Candidate pairs are verified against the exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    asc_nulls_first,
    ceil,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tunemart.llm.documents import (
    DOC_KEY,
    join_annotations,
    select_keyed_texts,
    sanitized_text,
)
from tunemart.operators.joins import broadcast_if_small, skewed_join
from tunemart.sinks.scratch import materialize, workspace

_WORD = r"[\p{L}\p{M}\p{N}]+"
# Signature hashes beyond the allowed misses, so a single chance hit doesn't produce a candidate.
_EXTRA_SIGNATURE_HASHES = 2
# A shingle found in more items than this is a common phrase. Signatures select those last;
# otherwise every document with the phrase would join to every item that has it.
_COMMON_PHRASE_ITEM_THRESHOLD = 16


def find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row per document and contained item from ``items`` (item_id, text).

    The columns are ``doc_id``, ``item_id``, ``item_shingles`` (the item's distinct shingle count),
    ``shared`` (how many of those the document has) and their ratio, ``containment``. Words are
    lowercased runs of letters and digits.

    On either side, a text that is null or shorter than one shingle never matches. Duplicate rows
    count once, null ids are reported as null, and other columns are ignored.
    """
    return _find_matches(docs, items, shingle_words, threshold).drop(*DOC_KEY)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving the columns unchanged."""
    matched_keys = (
        _find_matches(docs, items, shingle_words, threshold).select(*DOC_KEY).distinct()
    )
    return join_annotations(docs, broadcast_if_small(matched_keys), "left_anti")


def _find_matches(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    texts = select_keyed_texts(docs)
    with workspace(docs.sparkSession) as scratch:
        shingles = scratch.store(_explode_item_shingles(items, width))
        signatures = scratch.store(_build_signatures(shingles, threshold))
        candidates = scratch.store(
            _find_candidate_pairs(texts, signatures, width, threshold)
        )
        overlaps = _count_shared_shingles(texts, shingles, candidates, width)
        return materialize(
            overlaps.filter(
                col("shared") >= _min_required_shingles("item_shingles", threshold)
            )
        )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD), 0).alias("words")


def _shingle_starts(width: int) -> Column:
    """Return the start index of each shingle in ``words``, or null if there are none."""
    return when(size("words") >= width, sequence(lit(0), size("words") - width))


def _shingle_at(start: Column, width: int) -> Column:
    return concat_ws(" ", *(get("words", start + offset) for offset in range(width)))


def _extract_shingles(width: int) -> Column:
    return transform(_shingle_starts(width), lambda start: _shingle_at(start, width))


def _min_required_shingles(size_col: str, threshold: float) -> Column:
    """Return the minimum number of shingles out of ``size_col`` needed to reach ``threshold``.

    The epsilon keeps floating-point error from rounding a whole-number product up.
    """
    return ceil(col(size_col) * threshold - 1e-9)


def _explode_item_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return one row per ``item`` and distinct ``shingle``."""
    texts = items.select("item_id", sanitized_text().alias("text")).distinct()
    item_key = xxhash64("item_id", "text").alias("item")
    shingle_sets = texts.select(item_key, "item_id", _words(col("text")))
    shingle_sets = shingle_sets.withColumn(
        "shingles", array_distinct(_extract_shingles(width))
    )
    shingle_sets = shingle_sets.withColumn(
        "item_shingles", size("shingles").cast("long")
    )
    # With a plain explode, Spark would push down a filter that re-tokenizes the text per shingle.
    exploded = shingle_sets.withColumn("shingle", explode_outer("shingles")).filter(
        "shingle IS NOT NULL"
    )
    return exploded.select("item", "item_id", "item_shingles", "shingle")


def _build_signatures(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return each item's bottom-k hashes, ``required`` hit count and partition's lower size bound."""
    hashed = shingles.select("item", "item_shingles", xxhash64("shingle").alias("hash"))
    common_hashes = (
        hashed.groupBy("hash")
        .count()
        .filter(col("count") > _COMMON_PHRASE_ITEM_THRESHOLD)
    )
    window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    ranked = (
        skewed_join(hashed, common_hashes, ["hash"])
        .withColumn("place", row_number().over(window))
        .withColumn("smallest", expr("shiftleft(1L, length(bin(item_shingles)) - 1)"))
        .withColumn("largest", 2 * col("smallest") - 1)
    )
    n_hashes = (
        col("largest")
        - _min_required_shingles("largest", threshold)
        + _EXTRA_SIGNATURE_HASHES
    )
    max_missing = col("item_shingles") - _min_required_shingles(
        "item_shingles", threshold
    )
    required = (least(n_hashes, "item_shingles") - max_missing).alias("required")
    return ranked.filter(col("place") <= n_hashes).select(
        "hash", "item", required, "smallest"
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return the (document, ``item``) pairs with enough hits on the item's signature."""
    # Safe to collect: there is one partition per power of two, so at most 31 rows.
    partitions = (
        signatures.groupBy(_min_required_shingles("smallest", threshold))
        .agg(F.max("hash"))
        .collect()
    )
    n_shingles = size("words") - width + 1
    max_hashes = [
        when(n_shingles >= min_size, lit(max_hash)) for min_size, max_hash in partitions
    ]
    probes = (
        texts.select(*DOC_KEY, _words(col("text")))
        .withColumn("ceiling", array_max(array(*max_hashes).cast("array<long>")))
        .withColumn("start", explode(_shingle_starts(width)))
        .withColumn("hash", xxhash64(_shingle_at(col("start"), width)))
        .filter("hash <= ceiling")
    )
    hits = probes.select(*DOC_KEY, "hash").join(broadcast_if_small(signatures), "hash")
    hit_counts = hits.groupBy(*DOC_KEY, "item", "required").agg(
        count_distinct("hash").alias("hits")
    )
    return hit_counts.filter("hits >= required").select(*DOC_KEY, "item")


def _count_shared_shingles(
    texts: DataFrame, shingles: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Count the shared shingles of all ``candidates``, reading each document once."""
    candidate_shingles = skewed_join(candidates, shingles, ["item"], "inner")
    lookup_sets = candidate_shingles.groupBy(*DOC_KEY).agg(
        collect_set("shingle").alias("asked")
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates), list(DOC_KEY), "left_semi"
    )
    matched_shingles = (
        candidate_docs.join(lookup_sets, list(DOC_KEY))
        .select(*DOC_KEY, "doc_id", "asked", _words(col("text")))
        .withColumn(
            "shingle", explode(array_intersect(_extract_shingles(width), "asked"))
        )
        .select(*DOC_KEY, "doc_id", "shingle")
        .distinct()
    )
    return (
        candidate_shingles.join(matched_shingles, [*DOC_KEY, "shingle"])
        .groupBy(*DOC_KEY, "doc_id", "item", "item_id", "item_shingles")
        .agg(count("*").alias("shared"))
        .withColumn("containment", col("shared") / col("item_shingles"))
        .drop("item")
    )
