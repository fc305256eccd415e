"""External-memory Burrows-Wheeler transform (BWT) and LCP array of a string collection.

Implements the column-wise construction of Bauer, Cox, Rosone and Sciortino (2012). Each row
represents one suffix of one string, and stores the preceding symbol and the length of the longest
common prefix (LCP) with the previous row. Strings are processed right to left, and each pass
inserts one more suffix per string. A pass scans the previous pass's file, merges in the new rows
and writes the next file. The same scan collects the statistics that determine the positions and
LCP values of the next suffixes, so no pass needs random access or a whole file in memory. Shorter
strings start in later passes, so all strings complete in the final pass and the files stay small
for as long as possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa

from tunemart.llm.files import resolve_location

MAX_LCP = 255

# Marks the start of a string. Bytes are incremented by one, which is safe as UTF-8 never uses 0xFF.
_START_SENTINEL = 0
_ALPHABET = np.arange(256, dtype=np.uint8)
_ROW_DTYPE = np.dtype([("symbol", np.uint8), ("common", np.uint8)])


@dataclass(frozen=True)
class BwtIndex:
    """The BWT (``symbols``) and LCP array (``common``), with one entry per suffix in sorted order.

    Empty suffixes sort first, and ties are broken by string index. LCP values are capped at
    ``MAX_LCP``. String ``n`` spans offsets ``bounds[n]`` to ``bounds[n + 1]``.
    """

    symbols: np.ndarray
    common: np.ndarray
    bounds: np.ndarray

    def suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string index and suffix length by following the LF mapping."""
        lf_mapping = np.empty(len(self.symbols), np.intp)
        lf_mapping[np.argsort(self.symbols, kind="stable")] = np.arange(
            len(self.symbols)
        )
        string_ids, lengths = np.empty((2, len(self.symbols)), np.int64)
        rows = active_ids = np.arange(len(self.bounds) - 1)
        for length in range(np.diff(self.bounds).max(initial=0) + 1):
            string_ids[rows], lengths[rows] = active_ids, length
            can_extend = self.symbols[rows] != _START_SENTINEL
            rows = lf_mapping[rows[can_extend]]
            active_ids = active_ids[can_extend]
        return string_ids, lengths

    def first_occurrences(self, length: int) -> np.ndarray:
        """Return the offset of the first occurrence of each distinct substring of ``length``.

        Offsets refer to the concatenated strings. A substring's occurrences form a contiguous
        range of rows that share a prefix of at least ``length``.
        """
        string_ids, lengths = self.suffixes()
        long_enough = lengths >= length
        starts = (self.bounds[string_ids + 1] - lengths)[long_enough]
        return np.minimum.reduceat(
            starts, np.flatnonzero(self.common[long_enough] < length)
        )


def build(
    data: np.ndarray, offsets: np.ndarray, temp_dir: str, block_rows: int = 1 << 18
) -> BwtIndex:
    """Index the strings that ``offsets`` delimit in ``data``, using scratch files in ``temp_dir``.

    File names are unique per call, so multiple attempts of the same task can't collide.
    """
    filesystem, path = resolve_location(f"{temp_dir}/{uuid4().hex}")
    lengths = np.diff(offsets)
    max_length = int(lengths.max(initial=0))
    string_ids = np.zeros(0, np.intp)
    stats = _InsertionStats(_ALPHABET[:0])
    n_rows = 0
    filesystem.open_output_stream(f"{path}-{max_length + 1}").close()
    for column in range(max_length, -1, -1):
        active_ids = np.flatnonzero(lengths >= column)
        inserts = stats.next_insertions(
            string_ids, active_ids, np.flatnonzero(lengths[active_ids] == column)
        )
        string_ids = inserts.strings
        n_rows = n_rows + len(inserts.strings)
        if column:
            symbols = data[offsets[string_ids] + column - 1] + 1
        else:
            symbols = np.full(len(string_ids), _START_SENTINEL, np.uint8)
        stats = _InsertionStats(symbols)
        with (
            filesystem.open_input_stream(f"{path}-{column + 1}") as source,
            filesystem.open_output_stream(f"{path}-{column}") as target,
        ):
            for block, positions, insert_ids in _merge_insertions(
                source, inserts, symbols, n_rows, block_rows
            ):
                target.write(block.view(np.uint8))
                stats.read(block, positions, insert_ids)
        filesystem.delete_file(f"{path}-{column + 1}")
    with filesystem.open_input_stream(f"{path}-0") as source:
        rows = np.frombuffer(source.read(), _ROW_DTYPE)
    filesystem.delete_file(f"{path}-0")
    return BwtIndex(rows["symbol"].copy(), rows["common"].copy(), offsets)


@dataclass(frozen=True)
class _Insertions:
    """The suffixes to insert in one pass, one per entry of ``strings``, sorted by target ``rows``.

    ``above`` and ``below`` hold the LCP values with the previous and next rows.
    """

    strings: np.ndarray
    rows: np.ndarray
    above: np.ndarray
    below: np.ndarray


def _merge_insertions(
    source: pa.NativeFile,
    inserts: _Insertions,
    symbols: np.ndarray,
    n_rows: int,
    block_rows: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Merge ``inserts`` into the rows of ``source``, one block at a time.

    Yields each block with the positions of its inserted rows and their indices in ``inserts``.
    """
    for start in range(0, n_rows, block_rows):
        end = min(start + block_rows, n_rows)
        insert_ids = np.arange(*np.searchsorted(inserts.rows, [start, end]))
        positions = inserts.rows[insert_ids] - start
        is_existing = np.ones(end - start, bool)
        is_existing[positions] = False
        block = np.empty(end - start, _ROW_DTYPE)
        existing_bytes = source.read_buffer(
            (len(block) - len(positions)) * _ROW_DTYPE.itemsize
        )
        block.view(np.uint16)[is_existing] = np.frombuffer(existing_bytes, np.uint16)
        block["symbol"][positions], block["common"][positions] = (
            symbols[insert_ids],
            inserts.above[insert_ids],
        )
        predecessors = slice(*np.searchsorted(inserts.rows, [start - 1, end - 1]))
        block["common"][inserts.rows[predecessors] + 1 - start] = inserts.below[
            predecessors
        ]
        yield block, positions, insert_ids


class _InsertionStats:
    """Ranks and LCP values collected during a pass to extend each inserted suffix by one symbol.

    The extended suffix's position follows from the row's rank among rows with the same symbol. Its
    neighbours extend the nearest such rows, so its LCP with each is one plus the minimum LCP over
    the range between them. Only the last row per symbol is needed from earlier blocks, so those
    rows are carried over and prepended to the next block.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols
        self._ranks = np.zeros(len(symbols), np.int64)
        self._above, self._below = np.zeros((2, len(symbols)), np.uint8)
        self._passed = np.zeros(len(_ALPHABET), np.int64)
        self._carried = np.zeros(0, _ROW_DTYPE)
        self._carried_places = self._carried_numbers = np.zeros(0, np.int64)

    def read(
        self, block: np.ndarray, positions: np.ndarray, insert_ids: np.ndarray
    ) -> None:
        """Update the statistics from the next ``block``, with ``insert_ids`` at ``positions``."""
        symbols = np.append(self._carried["symbol"], block["symbol"])
        lcp = np.concatenate([self._carried["common"], block["common"], _ALPHABET[:1]])
        positions = np.append(self._carried_places, positions + len(self._carried))
        insert_ids = np.append(self._carried_numbers, insert_ids)

        order = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(symbols, _ALPHABET, sorter=order), len(order)
        )
        is_new = np.zeros(len(order), bool)
        is_new[positions] = True
        sorted_pos = np.empty(len(positions), np.intp)
        sorted_pos[np.argsort(symbols[positions], kind="stable")] = np.flatnonzero(
            is_new.take(order)
        )
        buckets = symbols[positions].astype(np.intp)
        self._ranks[insert_ids] = (
            self._passed[buckets] + sorted_pos - bucket_offsets[buckets]
        )

        has_prev = sorted_pos > bucket_offsets[buckets]
        has_next = sorted_pos + 1 < bucket_offsets[buckets + 1]
        self._above[insert_ids[has_prev]] = _extend_lcp(
            lcp, order[sorted_pos[has_prev] - 1], positions[has_prev]
        )
        self._below[insert_ids[has_next]] = _extend_lcp(
            lcp, positions[has_next], order[sorted_pos[has_next] + 1]
        )

        bucket_sizes = np.diff(bucket_offsets)
        self._passed += (bucket_sizes - 1).clip(0)
        last_rows = np.sort(order[bucket_offsets[1:][bucket_sizes > 0] - 1])
        self._carried = np.empty(len(last_rows), _ROW_DTYPE)
        self._carried["symbol"] = symbols[last_rows]
        self._carried["common"] = np.minimum.reduceat(
            lcp[:-1], np.append(0, last_rows[:-1] + 1)
        )
        self._carried_places = np.searchsorted(last_rows, positions[~has_next])
        self._carried_numbers = insert_ids[~has_next]

    def next_insertions(
        self,
        string_ids: np.ndarray,
        active_ids: np.ndarray,
        new_string_rows: np.ndarray,
    ) -> _Insertions:
        """Return the next pass's insertions, extending the suffixes of ``string_ids`` by one symbol.

        Call after the last block has been read. The empty suffixes of ``active_ids`` occupy the
        first rows. Those at ``new_string_rows`` belong to newly started strings and are inserted too.
        """
        totals = self._passed + np.bincount(
            self._carried["symbol"], minlength=len(_ALPHABET)
        )
        rows = (
            len(active_ids) + (np.cumsum(totals) - totals)[self._symbols] + self._ranks
        )
        order = np.argsort(self._symbols, kind="stable")
        zero_lcp = np.zeros(len(new_string_rows), np.uint8)
        return _Insertions(
            np.append(active_ids[new_string_rows], string_ids[order]),
            np.append(new_string_rows, rows[order]),
            np.append(zero_lcp, self._above[order]),
            np.append(zero_lcp, self._below[order]),
        )


def _extend_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of rows after prepending the same symbol to both suffixes."""
    bounds = np.column_stack([start_rows, end_rows]).ravel() + 1
    return np.minimum(np.minimum.reduceat(lcp, bounds)[::2], MAX_LCP - 1) + 1
