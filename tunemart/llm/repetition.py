"""Repetition-based text quality filters, computed from a word-level suffix array.

Suffixes with a common prefix are adjacent in the suffix array and form a longest common prefix
(LCP) interval. Each interval represents a repeated word sequence, with one entry per occurrence.
Maximal occurrences are merged into spans, and the rules limit both the fraction of text covered
and the length of a single repeat. Unlike n-gram counts, this detects repeats of any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tunemart.llm.batches import (
    EncodedWords,
    annotate,
    flatten_to_bytes,
    group_by_parent_index,
    merge_spans,
    find_run_starts,
)

_RESULT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, covered_fraction double, longest_repeat long,
    repeated_spans array<struct<start: long, end: long>>
"""
# Characters that are common in markup and spam, and rare in prose.
_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for the base rules (text length, repeated windows) and for maximal repeats."""

    min_words: int = 20
    window_words: int = 8
    max_window_percent: int = 30
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.3
    max_repeat_words: int = 200


def apply_repetition_rules(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and filter flags to each row. Words are split on ASCII whitespace.

    * ``n_words``, ``word_chars``: number of words and their total length in code points.
    * ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by a repeated window of ``window_words`` words.
    * ``base_failed``: true if the text has fewer than ``min_words`` words, or ``n_repeat_words``
      exceeds ``max_window_percent`` of the word count.
    * ``repeated_spans``: union of all repeats of at least ``min_repeat_words``, as half-open
      word index ranges. Includes first occurrences and overlapping occurrences.
    * ``covered_fraction``: fraction of ``word_chars`` inside those spans.
    * ``longest_repeat``: length in words of the longest repeated sequence.
    * ``kept``: true if the base rules pass and neither of the last two metrics exceeds its limit.

    Rows are evaluated independently without a shuffle, so ids and duplicate rows have no effect.
    Null or empty text gets 0 for every metric and fails. Other columns are preserved, unless
    overwritten by a result column of the same name.
    """
    return annotate(
        docs, partial(_compute_metrics, rules), _RESULT_SCHEMA, _SLICE_BYTES
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``symbols`` and each suffix's LCP length with its predecessor.

    Uses prefix doubling, re-sorting only the suffixes that are still tied. The ranks from each
    round are saved and used to compute the LCP lengths one bit at a time.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    # Rank 0 is reserved for the empty suffix.
    ranks = np.zeros(size + 1, np.int32)
    levels = []
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][sort_order]
        group_starts = find_run_starts(keys[sort_order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[suffixes[tied]] = np.repeat(tied[group_starts] + 1, group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        starts = suffixes[tied]
        keys = ranks[starts].astype(np.int64) << 32 | ranks[starts + (1 << len(levels))]
        levels.append((ranks.copy(), tied[tied > 0].astype(np.int32)))

    lcp = np.zeros(size, np.int64)
    for level, (ranks, rows) in reversed(list(enumerate(levels))):
        is_match = (
            ranks[suffixes[rows] + lcp[rows]] == ranks[suffixes[rows - 1] + lcp[rows]]
        )
        lcp[rows[is_match]] += 1 << level
    return suffixes, lcp


def _find_maximal_repeats(words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one."""
    # Symbols are unique to each text, so all texts share one suffix array without cross-matching.
    suffixes, lcp = suffix_array(words.owners << 32 | words.codes)
    # A suffix's longest match is always with one of its neighbours in the suffix array.
    lengths = np.zeros(len(suffixes), np.int64)
    lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    starts = np.flatnonzero((lengths > 0) & (np.diff(lengths, prepend=0) >= 0))
    return starts, lengths[starts]


def _merge_repeat_spans(
    words: EncodedWords, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge repeats into disjoint spans, without merging across text boundaries."""
    packed_starts = words.owners[starts] << 32 | starts
    starts, ends = merge_spans(packed_starts, packed_starts + lengths)
    return starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> list:
    def sum_per_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    words = EncodedWords.between_spaces(texts)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    n_words = sum_per_text(words.owners)
    word_chars = sum_per_text(words.owners, word_lengths)
    repeat_starts, lengths = _find_maximal_repeats(words)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, words.owners[repeat_starts], lengths)

    window_mask = lengths >= rules.window_words
    starts, ends = _merge_repeat_spans(
        words, repeat_starts[window_mask], lengths[window_mask]
    )
    n_repeated = sum_per_text(words.owners[starts], ends - starts)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_window_percent * n_words
    )

    repeat_mask = lengths >= rules.min_repeat_words
    starts, ends = _merge_repeat_spans(
        words, repeat_starts[repeat_mask], lengths[repeat_mask]
    )
    text_indices = words.owners[starts]
    char_offsets = np.append(0, np.cumsum(word_lengths))
    coverage = sum_per_text(
        text_indices, char_offsets[ends] - char_offsets[starts]
    ) / word_chars.clip(1)
    passed = (
        ~base_failed
        & (coverage <= rules.max_covered_fraction)
        & (longest_repeat <= rules.max_repeat_words)
    )
    text_starts = (np.cumsum(n_words) - n_words)[text_indices]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )

    return [
        n_words,
        word_chars,
        _count_symbols(texts),
        sum_per_text(*_count_duplicate_lines(texts)),
        n_repeated,
        base_failed,
        passed,
        coverage,
        longest_repeat,
        group_by_parent_index(text_indices, spans, len(texts)),
    ]


def _count_symbols(texts: pa.Array) -> np.ndarray:
    content, offsets = flatten_to_bytes(texts)
    return np.diff(
        np.searchsorted(
            np.flatnonzero(np.isin(content, _SYMBOLS, kind="sort")), offsets
        )
    )


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and duplicate count (0 if blank) for each distinct line of a text."""
    lines, counts = EncodedWords.of(pc.split_pattern(texts, "\n")).counted()
    is_non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.vocabulary)).to_numpy() > 0
    )
    return lines.owners, (counts - 1) * is_non_blank[lines.codes]
