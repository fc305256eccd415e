"""Tokenize documents into chunks of token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tunemart.llm.batches import EncodedWords, map_batches, iter_slices
from tunemart.llm.documents import sanitized_text

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_CACHE_BYTES = 32 << 20
# The tokenizers library uses a few hundred bytes of memory per input byte in a single call.
_BYTES_PER_ENCODE_CALL = 1 << 12
_PROBE_TEXT = "It's 12  o'clock,\tand\x0b\x0cthé\r\n ... The END, at last. "
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-z]*)([.,]?)")


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split into ``max_length`` chunks plus a remainder.

    Each chunk has its ``doc_id``, ``start`` offset and ``length`` in tokens, the document's token
    count (``doc_tokens``), and its ``ids`` packed as little-endian uint32. Null or empty text
    yields only ``end_id``. Duplicate rows yield duplicate chunks, and other columns are dropped.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return map_batches(
        texts, partial(_tokenize_batches, definition, end_id, max_length), _CHUNK_SCHEMA
    )


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when words are encoded independently.

    Independence is assumed if the model has an end-of-word suffix, no added token can occur inside
    a plain word, and a probe text of edge cases encodes identically as a whole and word by word.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and not any(
                _PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added_tokens
            )
            and self._encode_each([_PROBE_TEXT])
            == [list(chain(*self._encode_words(_PROBE_TEXT.split())))]
        )
        id_type = pa.from_numpy_dtype(
            np.min_scalar_type(self._tokenizer.get_vocab_size())
        )
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(id_type))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if not self._by_word:
            text_batches = (
                texts[rows].to_pylist()
                for rows in iter_slices(texts, _BYTES_PER_ENCODE_CALL)
            )
            return pa.array(
                chain(*map(self._encode_each, text_batches)), self._known_ids.type
            )
        words = EncodedWords.between_spaces(texts)
        ids = self._word_ids(words.vocabulary.cast(pa.string())).take(words.codes)
        word_offsets = np.searchsorted(words.owners, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _word_ids(self, vocabulary: pa.Array) -> pa.ListArray:
        while self._known_words.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        vocab_indices = (
            pc.index_in(self._known_words, vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        word_batches = (
            new_words[rows].to_pylist()
            for rows in iter_slices(new_words, _BYTES_PER_ENCODE_CALL)
        )
        new_ids = (
            pa.array(self._encode_words(words), self._known_ids.type)
            for words in word_batches
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return self._known_ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode each word, passing plain words directly to the model.

        This fast path skips normalisation and pre-tokenization, which cost three times as much.
        """
        matches = list(map(_PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = iter(
            self._encode_each(
                [word for word, match in zip(words, matches) if not match]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [token.id for token in tokenize(match[1].lower()) + tokenize(match[2])]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _tokenize_batches(
    definition: Broadcast[str],
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = _get_worker_encoder(definition.value)
        for rows in iter_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][rows])
            token_offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy().astype("<u4"), token_offsets[1:], end_id
            )
            doc_tokens = np.diff(token_offsets) + 1
            n_chunks = -(-doc_tokens // max_length)
            doc_indices = np.repeat(np.arange(len(doc_tokens)), n_chunks)
            starts = (
                np.arange(len(doc_indices))
                - (np.cumsum(n_chunks) - n_chunks)[doc_indices]
            ) * max_length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, max_length)
            byte_offsets = np.append(0, np.cumsum(lengths) * ids.itemsize)
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": packed_ids.cast(pa.binary()),
                }
            )
