"""Content-defined chunking that gives identical windows the same anchor at any position.

A window's anchor is its minimizer (Roberts et al., 2004): the fixed-length substring with the
smallest hash. It depends only on the window's bytes. Consecutive windows usually share an anchor,
and each such run forms a chunk. A chunk never contains duplicate windows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BLOCK_WINDOWS = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Chunks:
    """Parallel arrays of each chunk's text index, offset in that text, window count and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray


class AnchorChunker(NamedTuple):
    """Chunker with fixed window and anchor sizes. Longer anchors give shorter, rarer chunks."""

    window_bytes: int
    anchor_bytes: int

    def cut(self, content: np.ndarray, text_offsets: np.ndarray) -> Chunks:
        """Assign each window to one chunk; ``text_offsets`` delimits the texts in ``content``."""
        window_bytes, anchor_bytes = self
        n_windows = len(content) - window_bytes + 1
        is_text_start = np.zeros(len(content) + 1, bool)
        is_text_start[text_offsets] = True
        cut_points = [np.zeros(0, np.int64)]
        anchor_hashes = [np.zeros(0, np.uint64)]
        prev_anchor_position = -1
        for block_start in range(0, n_windows, _BLOCK_WINDOWS):
            block = content[
                block_start : block_start + _BLOCK_WINDOWS + window_bytes - 1
            ]
            hashes = _reduce_sliding_windows(
                block.astype(np.uint64), anchor_bytes, _combine_hashes
            ) * np.uint64(_HASH_MULTIPLIER)
            # Pack the position into the low 32 bits so that ties resolve to the leftmost hash.
            packed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            minimizers = _reduce_sliding_windows(
                packed_hashes, window_bytes - anchor_bytes + 1, _combine_min
            )
            anchor_positions = (minimizers & _LOW_32_BITS_MASK).view(np.int64)
            anchor_changed = (
                np.diff(anchor_positions, prepend=prev_anchor_position - block_start)
                != 0
            )
            block_cut_points = np.flatnonzero(
                anchor_changed
                | is_text_start[block_start : block_start + len(anchor_positions)]
            )
            cut_points.append(block_start + block_cut_points)
            anchor_hashes.append(hashes[anchor_positions[block_cut_points]])
            prev_anchor_position = block_start + anchor_positions[-1]

        starts = np.concatenate(cut_points)
        text_indices = np.searchsorted(text_offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, n_windows)[1:],
            text_offsets[text_indices + 1] - window_bytes + 1,
        )
        hashes = np.concatenate(anchor_hashes).view(np.int64)
        columns = (
            text_indices,
            starts - text_offsets[text_indices],
            ends - starts,
            hashes,
        )
        return Chunks(*(column[ends > starts] for column in columns))


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], span)
        span += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    """Return the polynomial hash of two concatenated ``reach``-byte strings, given their hashes."""
    return left * np.uint64(pow(_HASH_MULTIPLIER, reach, 1 << 64)) + right


def _combine_min(left: np.ndarray, right: np.ndarray, _reach: int) -> np.ndarray:
    return np.minimum(left, right)
