"""Language identification for multilingual documents.

Each language is modelled as a distribution over the byte n-grams of its words, counted over all
labelled text. A document is a bag of words, each drawn from one language. Expectation-maximisation
(EM) estimates the mixture weights. Languages are added greedily, largest weight first, as long as
each improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunemart.llm.batches import (
    SLICE_BYTES,
    EncodedWords,
    annotate,
    flatten_to_bytes,
    group_by_parent_index,
    map_batches,
    iter_slices,
)
from tunemart.llm.documents import sanitized_text

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_SEPARATORS = r"[^\pL\pM]+"
_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
# Interpolation weight of the average distribution across languages, to smooth unseen n-grams.
_SMOOTHING = 0.01
# Floor on a word's relative likelihood, since names and loan words can appear in any language.
_MIN_LIKELIHOOD = 1e-4
_ITERATIONS = 12


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram model storing ``log_probabilities[language, bucket]``, 256 KB per language."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame, penalty: float = 2.0) -> DataFrame:
        """Add a ``languages`` column with each detected language's share of words, largest first.

        ``lang_pred`` and ``score`` hold the top language and its share; ties are broken by name.
        Each additional language must improve the log-likelihood by more than
        ``penalty * log(1 + word count)``. Texts that are null or have no letters get ``und``, a
        score of 0 and no languages, as do all texts if the model has no languages.

        Rows are processed independently, without a shuffle. Other columns are preserved unless an
        output column of the same name overwrites them.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        slice_bytes = SLICE_BYTES * 4 // max(len(self.languages), 4)
        return annotate(
            docs,
            lambda texts: broadcast_model.value.mixtures(texts, penalty),
            _RESULT_SCHEMA,
            slice_bytes,
        )

    def mixtures(self, texts: pa.Array, penalty: float) -> list:
        """Compute the three output columns of ``identify`` for an array of texts."""
        # The last column represents the undetermined language.
        shares = np.zeros((len(texts), len(self.languages) + 1))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            words, counts = EncodedWords.lower_case(
                texts.filter(has_letters), _SEPARATORS
            ).counted()
            likelihoods = self._likelihoods(words.vocabulary).take(words.codes, axis=1)
            text_indices, sizes = np.unique(words.owners, return_counts=True)
            bags = WordBags(likelihoods, counts.astype(np.float32), sizes)
            shares[np.flatnonzero(has_letters)[text_indices], :-1] = select_mixtures(
                bags, penalty
            ).T

        names = pa.array([*self.languages, UNDETERMINED])
        sort_order = np.argsort(-shares, axis=1, kind="stable")
        shares = np.take_along_axis(shares, sort_order, axis=1)
        is_detected = shares > 0
        fields = [names.take(sort_order[is_detected]), shares[is_detected]]
        mixture = pa.StructArray.from_arrays(fields, ["lang", "share"])
        return [
            names.take(
                np.where(is_detected[:, 0], sort_order[:, 0], len(self.languages))
            ),
            shares[:, 0],
            group_by_parent_index(np.nonzero(is_detected)[0], mixture, len(texts)),
        ]

    def _likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return ``likelihoods[language, word]``, relative to each word's most likely language."""
        log_likelihoods = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for word_indices, buckets in _hash_ngrams(vocabulary):
            for sums, log_probs in zip(log_likelihoods, self.log_probabilities):
                sums += np.bincount(word_indices, log_probs[buckets], len(vocabulary))
        # Average over n-gram orders, since each order covers all of the word's bytes.
        return np.exp(
            (log_likelihoods - log_likelihoods.max(axis=0)) / _MAX_NGRAM_ORDER
        ).clip(_MIN_LIKELIHOOD)


def fit(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit an n-gram model on the full text of every row with a non-null ``lang``, without sampling.

    Duplicate rows are all counted. Languages whose texts have no letters are skipped, and an empty
    table produces a model with no languages. To bound the model size, raises ``ValueError`` if
    there are more than ``max_languages`` languages.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    if labelled_df.select("lang").distinct().count() > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket long, n double"
    )
    totals = counts_df.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()

    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    frequencies = np.zeros((len(languages), _NUM_BUCKETS))
    lang_indices = pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    frequencies[lang_indices.to_numpy(), totals["bucket"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / _NUM_BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background
    return LanguageModel(tuple(languages), np.log(smoothed).astype(np.float32))


@dataclass(frozen=True)
class WordBags:
    """Concatenated bags of words, where text ``t`` has the next ``sizes[t]`` words (at least one).

    Word ``w`` occurs ``counts[w]`` times in its text, with likelihood ``likelihoods[language, w]``.
    """

    likelihoods: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray

    def only(self, text_mask: np.ndarray) -> WordBags:
        """Filter the texts by a boolean mask."""
        word_mask = np.repeat(text_mask, self.sizes)
        return WordBags(
            self.likelihoods.compress(word_mask, 1),
            self.counts[word_mask],
            self.sizes[text_mask],
        )

    def total(self, values: np.ndarray | float) -> np.ndarray:
        """Sum ``values[..., word]`` per text, weighted by word count."""
        return np.add.reduceat(
            values * self.counts, np.cumsum(self.sizes) - self.sizes, axis=-1
        )

    def estimate(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM with the mask ``allowed[language, text]``; return shares and log-likelihoods."""
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        for _ in range(_ITERATIONS):
            joint = self._joint(shares)
            shares = self.total(joint / joint.sum(axis=0))
            shares /= shares.sum(axis=0)
        return shares, self.total(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return np.repeat(shares, self.sizes, axis=1) * self.likelihoods


def select_mixtures(bags: WordBags, penalty: float) -> np.ndarray:
    """Greedily select languages and return ``shares[language, text]``, with 0 where unselected."""
    monolingual_scores = bags.total(np.log(bags.likelihoods))
    shares = np.zeros(monolingual_scores.shape)
    active_texts = np.arange(monolingual_scores.shape[1])
    shares[monolingual_scores.argmax(axis=0), active_texts] = 1
    best_scores = monolingual_scores.max(axis=0)
    min_gain = penalty * np.log1p(bags.total(1.0))
    unconstrained_shares, _ = bags.estimate(np.ones(monolingual_scores.shape, bool))
    for _ in range(len(monolingual_scores) - 1):
        allowed = shares[:, active_texts] > 0
        candidates = np.where(
            allowed, -1, unconstrained_shares[:, active_texts]
        ).argmax(axis=0)
        allowed[candidates, np.arange(len(active_texts))] = True
        new_shares, scores = bags.estimate(allowed)
        improved = scores - best_scores[active_texts] > min_gain[active_texts]
        if not improved.any():
            break
        active_texts = active_texts[improved]
        bags = bags.only(improved)
        shares[:, active_texts], best_scores[active_texts] = (
            new_shares[:, improved],
            scores[improved],
        )
    return shares


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for the byte n-grams of space-padded words, per order."""
    padded = pc.binary_join_element_wise(" ", vocabulary.cast(pa.string()), " ", "")
    content, offsets = flatten_to_bytes(padded)
    word_indices = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    hashes = np.ones(len(content), np.uint32)
    for shift in range(min(_MAX_NGRAM_ORDER, len(content))):
        size = len(content) - shift
        hashes = (hashes[:size] ^ content[shift:]) * np.uint32(0x9E3779B1)
        same_word = word_indices[:size] == word_indices[shift:]
        yield word_indices[:size][same_word], (
            hashes[same_word] >> (32 - _BUCKET_BITS)
        ).astype(np.intp)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_NUM_BUCKETS))
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for row_slice in iter_slices(texts):
                words = EncodedWords.lower_case(texts[row_slice], _SEPARATORS)
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                for word_indices, buckets in _hash_ngrams(words.vocabulary):
                    totals[lang.as_py()] += np.bincount(
                        buckets, counts[word_indices], _NUM_BUCKETS
                    )
    for lang, counts in totals.items():
        buckets = np.flatnonzero(counts)
        lang_column = pa.repeat(lang, len(buckets))
        yield pa.record_batch(
            {"lang": lang_column, "bucket": buckets, "n": counts[buckets]}
        )
