"""Utilities for vectorized text processing on Arrow batches, in bounded-size slices."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tunemart.llm.documents import sanitized_text, with_fields
from tunemart.shipping import ship_package

SLICE_BYTES = 4 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a text array plus any additional columns, and returns one array per result field.
TextFunction = Callable[..., Sequence]


def make_text_udf(
    spark: SparkSession,
    func: TextFunction,
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that returns a struct matching ``schema_ddl``."""
    _configure_session(spark)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_slices(columns[0], slice_bytes):
            results = func(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type) for values, field in zip(results, fields)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        _release_memory()
        return pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()

    # Mark as nondeterministic so Spark doesn't push down a result filter and run the UDF twice.
    return arrow_udf(apply, schema).asNondeterministic()


def annotate(
    docs: DataFrame, func: TextFunction, schema_ddl: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``func`` to each sanitized text and add the results as columns, without a shuffle."""
    text_udf = make_text_udf(docs.sparkSession, func, schema_ddl, slice_bytes)
    return with_fields(docs, text_udf(sanitized_text()))


def map_batches(df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, shipping this package to the executors first."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(_iter_with_memory_release(batches))
        _release_memory()

    _configure_session(df.sparkSession)
    return df.mapInArrow(apply, schema_ddl)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for inherently sequential processing."""
    schema = to_arrow_type(StructType.fromDDL(schema_ddl))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffer_bytes += sum(map(sys.getsizeof, result))
            if buffer_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, schema))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, schema))

    return map_batches(df, apply, schema_ddl)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of up to roughly ``slice_bytes``, not counting each slice's first text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    total_bytes = end_offsets.max(initial=0) + 1
    slice_ids = end_offsets * round(total_bytes / slice_bytes) // total_bytes
    for start, end in pairwise([*find_run_starts(slice_ids), len(texts)]):
        yield slice(start, end)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans. The input must be sorted by start."""
    if not len(starts):
        return starts, ends
    max_ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def group_by_parent_index(
    parents: np.ndarray, values: pa.Array, n_parents: int
) -> pa.ListArray:
    """Group ``values`` into one list per parent index. The input must be sorted by ``parents``."""
    offsets = np.searchsorted(parents, np.arange(n_parents + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, so each distinct word is processed once.

    Word order is preserved. Word ``i`` is ``vocabulary[codes[i]]`` and belongs to the text at
    index ``owners[i]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> EncodedWords:
        """Encode one list of tokens per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> EncodedWords:
        """Tokenize ``texts`` on ASCII whitespace, without normalization."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lower_case(cls, texts: pa.Array, separators: str) -> EncodedWords:
        """Lowercase ``texts`` and tokenize on whitespace and the ``separators`` regex."""
        raw_words = cls.between_spaces(texts)
        tokens = cls.of(
            pc.split_pattern_regex(pc.utf8_lower(raw_words.vocabulary), separators)
        )
        return raw_words.translated(tokens)

    def translated(self, tokens: EncodedWords) -> EncodedWords:
        """Replace each word with its ``tokens``, which must be a tokenization of this vocabulary."""
        lookup = group_by_parent_index(
            tokens.owners, pa.array(tokens.codes), len(self.vocabulary)
        )
        replaced = lookup.take(self.codes)
        text_indices = self.owners[pc.list_parent_indices(replaced).to_numpy()]
        return EncodedWords(
            tokens.vocabulary, replaced.flatten().to_numpy(), text_indices
        )

    def counted(self) -> tuple[EncodedWords, np.ndarray]:
        """Return the distinct words of each text and their term frequencies."""
        pairs, counts = np.unique(self.owners << 32 | self.codes, return_counts=True)
        return (
            EncodedWords(self.vocabulary, pairs.astype(np.int32), pairs >> 32),
            counts,
        )


def _configure_session(spark: SparkSession) -> None:
    """Ship the package and cap Arrow batches at ``SLICE_BYTES`` unless a limit is already set.

    With Spark's default, the JVM and Python hold several off-heap copies of each 64 MB batch.
    """
    ship_package(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES)


def _iter_with_memory_release(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield ``batches`` unchanged, releasing unused memory before each large batch."""
    for batch in batches:
        if batch.nbytes > SLICE_BYTES // 4:
            _release_memory()
        yield batch


def _release_memory() -> None:
    """Release unused Arrow memory and switch Arrow to the system allocator.

    Python workers are reused, so each allocator would otherwise retain its peak memory from
    earlier steps. The system allocator is shared with numpy and the other libraries.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
