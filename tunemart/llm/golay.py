"""Fuzzy keys for 64-bit fingerprints: any two within Hamming distance 4 share a key.

The binary Golay code is a perfect code: every 23-bit word is within distance 3 of exactly one of
its 4,096 codewords. A word has either one or six codewords within distance 4, and two words within
distance 2 share at least one of those. Codeword indices therefore act as fuzzy hashes of the word.

Each fingerprint is split into three segments. By the pigeonhole principle, with at most four
differing bits, either

* every segment differs in at most two bits, so all three share a codeword, or
* one segment differs in three or more, so another is identical and the third shares a codeword.

Each key encodes one of these cases. This gives about 180 keys of 33 to 36 bits per fingerprint,
and two unrelated fingerprints collide with a probability of about one in three million.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the code; a codeword's index is its top 12 bits.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_MAX_NEARBY_CODEWORDS = 6
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the codeword indices within distance 4 of each 23-bit word, padded to six with -1."""
    error_patterns = _build_syndrome_table()[_compute_syndromes(words)]
    return np.where(
        error_patterns < 0, -1, (words[:, None] ^ error_patterns) >> _CHECK_BITS
    )


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all fuzzy keys of the 64-bit ``fingerprints``, and the source fingerprint of each."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    # Keys built from the -1 padding are negative and are filtered out below.
    all_fuzzy_keys = (
        codewords[0][:, :, None, None] << 2 * _INDEX_BITS
        | codewords[1][:, None, :, None] << _INDEX_BITS
        | codewords[2][:, None, None, :]
    )
    exact_segment_keys = [
        case << 3 * _INDEX_BITS
        | segments[exact][:, None] << _INDEX_BITS
        | codewords[fuzzy]
        for case, (exact, fuzzy) in enumerate(permutations(range(3), 2), start=1)
    ]
    keys = np.hstack(
        [
            all_fuzzy_keys.reshape(len(fingerprints), _MAX_NEARBY_CODEWORDS**3),
            *exact_segment_keys,
        ]
    )
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word, as a polynomial, modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (words >> _CHECK_BITS + shift & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    """Build a lookup table from syndrome to error patterns of weight at most 4, padded with -1."""
    error_patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = np.full((1 << _CHECK_BITS, _MAX_NEARBY_CODEWORDS), -1)
    for pattern, syndrome in zip(
        error_patterns, _compute_syndromes(np.array(error_patterns))
    ):
        table[syndrome, table[syndrome].argmin()] = pattern
    return table
