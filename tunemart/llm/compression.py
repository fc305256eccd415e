"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. A text's margin
is the difference between its two compressed sizes divided by their sum, and Platt scaling converts
it to a probability. Texts are compressed in short blocks, because back-references within a long
text would otherwise outweigh the dictionary.

A margin near zero means a text is either too short to benefit from a dictionary or repetitive
enough to compress well without one. Calibration uses the compression ratio to distinguish the two.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tunemart.llm.batches import annotate, make_text_udf
from tunemart.llm.documents import (
    sample_by_hash,
    collect_feature,
    join_labels,
    resolve_labels,
)
from tunemart.llm.solvers import fit_platt_scaling, sigmoid
from tunemart.sinks.scratch import workspace

_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_EXAMPLE_SCHEMA = "blocks array<binary>, good boolean"

Blocks = Sequence[bytes]


@dataclass(frozen=True)
class CompressionModel:
    """Trained dictionaries, and coefficients mapping margin and ratio to log-odds of good quality."""

    good: bytes
    bad: bytes
    slopes: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``margin`` columns. Null or empty texts have a margin of 0."""
        return annotate(docs, self._scores, "score double, margin double")

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        features = _compute_features(
            self.good, self.bad, map(_split_into_blocks, texts.to_pylist())
        )
        return [
            sigmoid((features * self.slopes).sum(axis=1) + self.intercept),
            features[:, 0],
        ]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    blocks_per_example: int = 4,
    dictionary_bytes: int = 512 << 10,
) -> CompressionModel:
    """Train a model on the ``docs`` that ``labels`` (doc_id, quality) marks good (1) or bad (0).

    Training uses at most ``max_examples`` labelled rows and at most ``blocks_per_example``
    kilobytes of each, sampled evenly across the text. Examples are deduplicated, and calibration
    uses out-of-fold margins.

    Labels are resolved with ``resolve_labels``. If either class has no examples, every text gets
    the same score: the smoothed fraction of good examples, which is 0.5 for empty input.
    """
    spark = docs.sparkSession
    sample_udf = make_text_udf(
        spark, partial(_sample_blocks, blocks_per_example), _EXAMPLE_SCHEMA
    )
    with workspace(spark) as scratch:
        labelled = join_labels(docs, scratch.store(resolve_labels(labels, "quality")))
        sample = collect_feature(
            sample_by_hash(labelled, max_examples),
            max_examples,
            sample_udf("text", "label"),
        )
    rows = sample.to_pylist()
    examples = list(dict.fromkeys((tuple(row["blocks"]), row["good"]) for row in rows))
    n_good = sum(is_good for _, is_good in examples)
    if n_good in (0, len(examples)):
        odds = (n_good + 1) / (len(examples) - n_good + 1)
        return CompressionModel(b"", b"", np.zeros(2), float(np.log(odds)))

    examples.sort(key=lambda example: example[1])
    features = np.zeros((len(examples), 2))
    for fold in range(_NUM_FOLDS):
        train_set = [
            example for i, example in enumerate(examples) if i % _NUM_FOLDS != fold
        ]
        held_out = (blocks for blocks, _ in examples[fold::_NUM_FOLDS])
        features[fold::_NUM_FOLDS] = _compute_features(
            *_train_dictionaries(train_set, dictionary_bytes), held_out
        )
    calibration = fit_platt_scaling(
        features, np.array([is_good for _, is_good in examples])
    )
    return CompressionModel(
        *_train_dictionaries(examples, dictionary_bytes), *calibration
    )


def _split_into_blocks(text: str) -> Blocks:
    """Split the UTF-8 bytes of ``text`` into blocks of roughly equal length."""
    content = text.encode()
    count = -(-len(content) // _BLOCK_BYTES)
    return [
        content[len(content) * i // count : len(content) * (i + 1) // count]
        for i in range(count)
    ]


def _sample_blocks(limit: int, texts: pa.Array, labels: pa.Array) -> list:
    all_blocks = map(_split_into_blocks, texts.to_pylist())
    return [[blocks[:: -(-len(blocks) // limit) or 1] for blocks in all_blocks], labels]


def _train_dictionaries(
    examples: Sequence[tuple[Blocks, bool]], size: int
) -> list[bytes]:
    """Train one dictionary per class and return them as ``[good, bad]``."""
    blocks_by_label: dict[bool, list[bytes]] = {True: [], False: []}
    for blocks, is_good in examples:
        blocks_by_label[is_good] += blocks
    return [_train_dictionary(blocks, size) for blocks in blocks_by_label.values()]


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples, so fall back to a raw-content dictionary.
        return b"".join(blocks)[:size]


def _compute_features(
    good_dict: bytes, bad_dict: bytes, texts: Iterable[Blocks]
) -> np.ndarray:
    """Return the margin and compression ratio (capped at 1) of each text.

    The margin is between -1 and 1, and is positive if the good dictionary compresses better.
    """
    compressors = [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (good_dict, bad_dict)
    ]
    features = []
    for blocks in texts:
        good_size, bad_size = (
            sum(len(c.compress(block)) for block in blocks) for c in compressors
        )
        margin = (bad_size - good_size) / max(bad_size + good_size, 1)
        features.append((margin, min((good_size + 1) / (sum(map(len, blocks)) + 1), 1)))
    return np.array(features).reshape(-1, 2)
