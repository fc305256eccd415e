"""Hash-based deduplication of lines, paragraphs and passages across a corpus.

Each text is split into units, and each unit is normalised and hashed to 128 bits. Units are grouped
by hash across the corpus, and only the first occurrence in rank order is kept.

A passage pasted into the middle of a line makes that line unique, so selected word n-grams ("runs")
are also units. Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects them by content, so every
copy of a passage yields the same n-grams. An n-gram whose occurrences differ in their context (the
words on either side, stored as ``margins``) is near a passage boundary. Its removed span is
extended as far as the context matches the first occurrence, so no fragment of the passage remains.

The aggregation only identifies the first occurrence of each hash, and each document then removes
its other units. Even a line found in a third of all documents is therefore reduced map-side, and
contexts are fetched with a skew join that splits hot keys.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tunemart.llm.batches import map_rows, merge_spans, make_text_udf
from tunemart.llm.documents import (
    DOC_KEY,
    key_columns,
    select_keyed_texts,
    sanitized_text,
    apply_annotations,
)
from tunemart.operators.joins import skewed_join
from tunemart.sinks.scratch import Workspace, materialize, workspace

# Each pattern matches one unit and its trailing separator.
LINES = r"[^\n]+\n?"
PARAGRAPHS = r"(?:[^\S\n]*+\S[^\n]*+\n?)++(?:[^\S\n]*+\n)*+|\s+"
_WORD = re.compile(r"\S+[^\S\n]*")
# Lookup table extending one code point past the last Unicode whitespace character.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])

_UNIT_SCHEMA = "span array<long>, high array<long>, low array<long>, margins array<int>"
_CONTEXT_SCHEMA = "high long, low long, margins binary"
_RESULT_SCHEMA = """
    kept_text string, n_removed long, n_repeated_blocks long, n_repeated_runs long,
    removed_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class DedupUnits:
    """Configuration for splitting text into deduplication units.

    Attributes:
        blocks: ``LINES`` or ``PARAGRAPHS``. Every non-blank block is a unit, regardless of length.
        run_words: N-gram length in words, or ``None`` to disable n-grams. A duplicate passage twice
            this long is always detected, and is removed as far as it matches its first occurrence.
    """

    blocks: str = LINES
    run_words: int | None = 24

    def of(self, text: str) -> Iterator[tuple[int, int, str, bytes]]:
        """Yield each unit's start, end, normalised content and context (empty for blocks)."""
        for block in re.finditer(self.blocks, text):
            if content := normalise(block[0]):
                # The newline prevents a block from matching an n-gram with the same words.
                yield *block.span(), content + "\n", b""
        if self.run_words:
            yield from _WordNgrams(text, self.run_words).units()


def normalise(unit: str) -> str:
    """Apply NFKC normalisation, fold case and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def with_deduplicated_text(
    docs: DataFrame, units: DedupUnits = DedupUnits(), priority: Column | None = None
) -> DataFrame:
    """Add a ``kept_text`` column that omits all but the first occurrence of each unit.

    Occurrences are ordered by ascending ``priority`` (nulls last), then ``doc_id``, then position
    in the text. Duplicates are detected on the original text. ``removed_spans`` lists the removed
    half-open ranges as code point offsets into it, and ``n_removed`` is their total length.
    ``n_repeated_blocks`` and ``n_repeated_runs`` count the duplicate blocks and n-grams.

    Null text produces an empty string. Rows with the same id and text are treated as one document
    and get the same result; null ids sort last. Other columns are preserved unless an output
    column of the same name overwrites them.
    """
    spark = docs.sparkSession
    unit_hashes = make_text_udf(spark, partial(_hash_units, units), _UNIT_SCHEMA)(
        sanitized_text()
    )
    sort_keys = (
        {}
        if priority is None
        else {"unranked": priority.isNull(), "priority": priority}
    )
    sort_keys |= key_columns()
    sort_columns = (column.alias(name) for name, column in sort_keys.items())
    units_df = docs.select(*sort_columns, unit_hashes.alias("units"))
    with workspace(spark) as scratch:
        hashed_df = scratch.store(units_df.select(*sort_keys, "units.*"))
        first_occurrences_df = scratch.store(
            _find_first_occurrences(hashed_df, list(sort_keys))
        )
        classified_df = scratch.store(
            _find_duplicate_units(hashed_df, first_occurrences_df)
        )
        boundaries_df = _find_passage_boundaries(
            scratch, docs, classified_df, units.run_words
        )
        duplicates_df = classified_df.filter(size("lost") > 0).join(
            boundaries_df, list(DOC_KEY), "left"
        )
        duplicates_df = materialize(
            duplicates_df.select(*DOC_KEY, struct("lost.span", "ends").alias("losses"))
        )
    remove_spans_udf = make_text_udf(
        spark, partial(_remove_duplicate_spans, units.run_words), _RESULT_SCHEMA
    )
    return apply_annotations(docs, duplicates_df, remove_spans_udf)


def deduplicate_text(
    docs: DataFrame, units: DedupUnits = DedupUnits(), length_column: str | None = None
) -> DataFrame:
    """Replace ``text`` using ``with_deduplicated_text`` and drop rows that become blank.

    The output has the same columns. If ``docs`` has ``length_column``, it is updated for shortened
    texts. Rows with nothing removed, including null and empty texts, are unchanged.
    """
    deduplicated_df = with_deduplicated_text(
        docs.select("doc_id", "text", struct("*").alias("row")), units
    )
    is_changed = col("n_removed") > 0
    updates = {"text": col("kept_text"), length_column: F.length("kept_text")}
    columns = {name: col("row")[name] for name in docs.columns}
    for name in updates.keys() & columns.keys():
        columns[name] = when(is_changed, updates[name]).otherwise(columns[name])
    filtered_df = deduplicated_df.filter(~is_changed | col("kept_text").rlike(r"\S"))
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


class _WordNgrams:
    """A text's n-grams of ``length`` words, each identified by the index of its first word."""

    def __init__(self, text: str, length: int) -> None:
        self._text, self._length = text, length
        code_points = np.frombuffer(f" {text}".encode("utf-32-le"), "<u4")
        is_space = _IS_SPACE.take(code_points, mode="clip")
        self._starts = np.flatnonzero(is_space[:-1] > is_space[1:]).tolist()
        self._words = text.casefold().split()
        self._hashes = np.fromiter(
            map(zlib.crc32, map(str.encode, self._words)), np.uint32
        )
        padding = bytes(4 * length)
        self._padded = padding + self._hashes.tobytes() + padding

    def units(self) -> Iterator[tuple[int, int, str, bytes]]:
        """Yield the first and last n-grams, plus the one with the lowest prefix hash per window.

        Each sliding window covers ``length`` consecutive n-grams.
        """
        if (n_ngrams := len(self._words) - self._length + 1) < 1:
            return
        prefix_hashes = (
            self._hashes * np.uint32(0x9E3779B1) + np.roll(self._hashes, -1)
        )[:n_ngrams]
        windows = sliding_window_view(prefix_hashes, min(self._length, n_ngrams))
        winnowed = (windows.argmin(axis=1) + np.arange(len(windows))).tolist()
        is_normalised = unicodedata.is_normalized("NFKC", self._text)
        for first_word in sorted({0, *winnowed, n_ngrams - 1}):
            start, end = self._span(first_word, first_word + self._length)
            if is_normalised:
                content = " ".join(self._words[first_word : first_word + self._length])
            else:
                content = normalise(self._text[start:end])
            yield start, end, content, self.margins(first_word)

    def find(self, packed_span: int) -> int:
        """Return the n-gram index for a span packed by ``_hash_units``."""
        return bisect_left(self._starts, packed_span >> 32)

    def margins(self, first_word: int) -> bytes:
        """Return the hashes of the ``length`` words on each side of an n-gram, zero-padded."""
        width = 4 * self._length
        window = self._padded[4 * first_word : 4 * first_word + 3 * width]
        return window[:width] + window[-width:]

    def widened(
        self, packed_spans: list[int], other_contexts: list[bytes]
    ) -> list[tuple[int, int]]:
        """Extend each n-gram's span over adjacent words that match another occurrence's context."""
        first_words = np.array([self.find(span) for span in packed_spans])
        contexts = b"".join([*map(self.margins, first_words.tolist()), *other_contexts])
        own_hashes, other_hashes = np.frombuffer(contexts, np.uint32).reshape(
            2, -1, 2, self._length
        )
        left_matches, right_matches = (own_hashes == other_hashes).swapaxes(0, 1)
        starts = np.maximum(first_words - left_matches[:, ::-1].cumprod(1).sum(1), 0)
        ends = np.minimum(
            first_words + self._length + right_matches.cumprod(1).sum(1),
            len(self._words),
        )
        return list(map(self._span, starts.tolist(), ends.tolist()))

    def _span(self, first_word: int, end_word: int) -> tuple[int, int]:
        """Convert a half-open word range to code point offsets, including trailing spaces."""
        return (
            self._starts[first_word],
            _WORD.match(self._text, self._starts[end_word - 1]).end(),
        )


def _find_first_occurrences(hashed_df: DataFrame, sort_keys: list[str]) -> DataFrame:
    """Collect each document's indices of first-occurrence units in ``won``.

    ``won_ends`` holds the subset at passage boundaries.
    """
    units = posexplode(arrays_zip("high", "low", "margins")).alias("place", "unit")
    occurrences_df = hashed_df.select(*sort_keys, units).select(
        *sort_keys, "place", "unit.*"
    )
    first_occurrences_df = occurrences_df.groupBy("high", "low").agg(
        F.min(struct(*sort_keys, "place")).alias("first"),
        (F.min("margins") != F.max("margins")).alias("at_end"),
    )
    return (
        first_occurrences_df.select("first.*", "at_end")
        .groupBy(*DOC_KEY)
        .agg(
            collect_list("place").alias("won"),
            collect_list(when(col("at_end"), col("place"))).alias("won_ends"),
        )
    )


def _find_duplicate_units(
    hashed_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Collect each document's duplicate units in ``lost``.

    ``won_ends`` holds its first-occurrence n-grams at passage boundaries. Documents with neither
    are omitted.
    """

    def get_unit(index: Column) -> Column:
        return struct(
            *(get(name, index).alias(name) for name in ("span", "high", "low"))
        )

    duplicate_indices = array_except(
        sequence(lit(0), size("span") - 1), coalesce("won", array())
    )
    return (
        hashed_df.filter(size("span") > 0)
        .join(first_occurrences_df, list(DOC_KEY), "left")
        .select(
            *DOC_KEY,
            transform(duplicate_indices, get_unit).alias("lost"),
            transform("won_ends", get_unit).alias("won_ends"),
        )
        .filter("size(lost) > 0 OR size(won_ends) > 0")
        .distinct()
    )


def _find_passage_boundaries(
    scratch: Workspace, docs: DataFrame, classified_df: DataFrame, run_words: int | None
) -> DataFrame:
    """Collect each document's duplicate n-grams at passage boundaries in ``ends``.

    Each span is paired with the context of the n-gram's first occurrence.
    """
    first_ngrams_df = scratch.store(
        classified_df.filter(size("won_ends") > 0).select(*DOC_KEY, "won_ends")
    )
    sources_df = (
        select_keyed_texts(docs)
        .join(first_ngrams_df, list(DOC_KEY))
        .select("text", "won_ends")
    )
    contexts_df = scratch.store(
        map_rows(
            sources_df, partial(_extract_contexts, run_words), _CONTEXT_SCHEMA
        ).distinct()
    )
    duplicate_ngrams_df = classified_df.select(*DOC_KEY, inline("lost")).filter(
        "span & 1 = 0"
    )
    boundaries_df = skewed_join(
        duplicate_ngrams_df, contexts_df, ["high", "low"], "inner"
    )
    return boundaries_df.groupBy(*DOC_KEY).agg(
        collect_list(struct("span", "margins")).alias("ends")
    )


def _hash_units(units: DedupUnits, texts: pa.Array) -> list[pa.ListArray]:
    """Return each unit's packed span, two digest halves and context hash, grouped by text."""
    offsets = [0]
    spans = []
    digests = []
    context_hashes = []
    for text in texts.to_pylist():
        for start, end, content, context in units.of(text):
            # A block and an n-gram can share a span, so the lowest bit flags blocks.
            spans.append(start << 32 | end << 1 | content.endswith("\n"))
            digests.append(xxhash.xxh3_128_digest(content.encode()))
            context_hashes.append(xxhash.xxh32_intdigest(context) >> 1)
        offsets.append(len(spans))
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    columns = np.array(spans, np.int64), high, low, np.array(context_hashes, np.int32)
    return [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in columns]


def _extract_contexts(run_words: int, winners: Iterator[dict]) -> Iterator[tuple]:
    for row in winners:
        ngrams = _WordNgrams(row["text"], run_words)
        for ngram in row["won_ends"]:
            yield ngram["high"], ngram["low"], ngrams.margins(
                ngrams.find(ngram["span"])
            )


def _remove_duplicate_spans(
    run_words: int, texts: pa.Array, losses: pa.StructArray
) -> list[tuple]:
    results = []
    annotation_fields = (field.fill_null([]) for field in losses.flatten())
    for text, units, boundaries in zip(texts.to_pylist(), *annotation_fields):
        duplicates = units.values.to_numpy()
        ranges = np.column_stack(np.divmod(duplicates >> 1, 1 << 31))
        if len(boundaries):
            packed_spans, contexts = (
                field.to_pylist() for field in boundaries.values.flatten()
            )
            ranges = np.vstack(
                [ranges, _WordNgrams(text, run_words).widened(packed_spans, contexts)]
            )
        starts, ends = (
            bound.tolist() for bound in merge_spans(*ranges[ranges[:, 0].argsort()].T)
        )
        kept_text = "".join(
            text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
        )
        n_blocks = int(np.count_nonzero(duplicates & 1))
        spans = list(zip(starts, ends))
        results.append(
            (
                kept_text,
                len(text) - len(kept_text),
                n_blocks,
                len(duplicates) - n_blocks,
                spans,
            )
        )
    return list(zip(*results))
