"""Toxicity classifier trained only on confirmed toxic examples and unlabelled text.

Moderation confirms some toxic documents but leaves most of the corpus unlabelled. Non-negative
positive-unlabelled (PU) learning (Kiryo et al., 2017) needs no negative examples: the loss on clean
text is estimated as the loss on all text minus the toxic contribution, clipped at zero.

1. Count every term (a word or a prefix stem) over the deduplicated corpus in Spark, and select
   all terms that are significantly over-represented in the confirmed examples.
2. Fit a linear model on these terms in numpy, using bounded confirmed and unlabelled samples.
3. Score every full text within its partition, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    length,
    lit,
    log,
    substring,
    when,
    xxhash64,
)

from tunemart.llm.batches import (
    EncodedWords,
    annotate,
    group_by_parent_index,
    map_batches,
    iter_slices,
    make_text_udf,
)
from tunemart.llm.documents import (
    sample_by_hash,
    collect_feature,
    join_labels,
    resolve_labels,
    sanitized_text,
)
from tunemart.llm.solvers import sigmoid
from tunemart.operators.joins import broadcast_if_small
from tunemart.sinks.scratch import Workspace, workspace

_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Suffix that distinguishes a whole-word term from a stem with the same letters.
_WORD_END = "$"
# Log-likelihood ratio (G-test) threshold; about 1 term in 10,000 reaches it by chance.
_MIN_EVIDENCE = 15.0

_EPOCHS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 2e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose features indicate which ``terms`` occur in a text."""

    terms: pa.Array
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1. Null and empty texts score like texts with no known term."""
        return annotate(docs, self._scores, "score double")

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        prediction = make_text_udf(docs.sparkSession, self._scores, "score double")(
            sanitized_text()
        )
        return docs.filter(prediction["score"] < threshold)

    def _scores(self, texts: pa.Array) -> list[np.ndarray]:
        (term_ids,) = _extract_term_ids(self.terms, texts)
        return [sigmoid(TermMatrix(term_ids).times(self.weights) + self.bias)]


def fit(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 40_000,
) -> ToxicityModel:
    """Train on the ``docs`` marked 1 in ``labels`` (doc_id, toxic), with all docs as unlabelled.

    ``prior`` is the toxic fraction of the corpus. It defaults to the positive rate of the labels,
    which is the only use of the negative labels. Terms are selected from all texts and all
    confirmed examples. Only their weights are fitted on samples, of ``max_confirmed`` and
    ``max_unlabelled`` texts.

    Duplicate texts count once throughout, including in the prior. Labels are handled as in
    ``resolve_labels``, and a text whose duplicates have conflicting labels is unlabelled. With no
    confirmed examples (e.g. empty tables), the model scores every text near 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    with workspace(docs.sparkSession) as scratch:
        texts, text_labels = _deduplicate_texts(scratch, docs, labels)
        positives = scratch.store(join_labels(texts, text_labels.filter("label")))
        if not (n_positives := positives.count()):
            return ToxicityModel(pa.array([], pa.string()), np.zeros(0), -np.inf)
        prior = (
            prior
            or text_labels.selectExpr("(count_if(label) + 1) / (count(*) + 2)").first()[
                0
            ]
        )
        terms = _select_toxic_terms(
            positives, texts, n_positives / (texts.count() + 1), prior
        )
        term_ids_udf = make_text_udf(
            docs.sparkSession, partial(_extract_term_ids, terms), "terms array<int>"
        )
        term_ids = term_ids_udf("text")["terms"]
        confirmed = TermMatrix(
            collect_feature(
                sample_by_hash(positives, max_confirmed), max_confirmed, term_ids
            )
        )
        unlabelled = TermMatrix(
            collect_feature(
                sample_by_hash(texts, max_unlabelled), max_unlabelled, term_ids
            )
        )
    return ToxicityModel(
        terms, *minimise_risk(confirmed, unlabelled, prior, len(terms))
    )


class TermMatrix:
    """Sparse binary document-term matrix, built from each text's list of term ids."""

    def __init__(self, term_ids: pa.ListArray) -> None:
        self.n_texts = len(term_ids)
        self._texts = pc.list_parent_indices(term_ids).to_numpy()
        self._terms = term_ids.flatten().to_numpy().astype(np.intp)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``weights``, giving the sum of term weights for each text."""
        return np.bincount(self._texts, weights[self._terms], self.n_texts)

    def mean_score(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score and its gradient. The last of the ``parameters`` is the bias."""
        scores = sigmoid(self.times(parameters) + parameters[-1])
        derivatives = scores * (1 - scores)
        term_gradients = np.bincount(
            self._terms, derivatives[self._texts], len(parameters) - 1
        )
        n_texts = max(self.n_texts, 1)
        return (
            scores.sum() / n_texts,
            np.append(term_gradients, derivatives.sum()) / n_texts,
        )


def minimise_risk(
    confirmed: TermMatrix, unlabelled: TermMatrix, prior: float, n_terms: int
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk (sigmoid loss) with Adam and return the weights and bias.

    With ``p`` and ``u`` the mean scores of the confirmed and unlabelled texts, the risk is
    ``prior * (1 - p) + max(0, u - prior * p)``: false negatives plus false positives.
    Weights are constrained to be non-negative, so adding a word can never lower a text's score.
    """
    parameters = np.append(np.zeros(n_terms), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, n_terms + 1))
    for epoch in range(1, _EPOCHS + 1):
        confirmed_mean, confirmed_grad = confirmed.mean_score(parameters)
        unlabelled_mean, unlabelled_grad = unlabelled.mean_score(parameters)
        gradient = -prior * confirmed_grad
        if unlabelled_mean - prior * confirmed_mean >= 0:
            gradient += unlabelled_grad - prior * confirmed_grad
        gradient[:-1] += _WEIGHT_DECAY * parameters[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**epoch)) + 1e-8
        parameters -= _LEARNING_RATE * first_moment / (1 - 0.9**epoch) / scale
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])


def _deduplicate_texts(
    scratch: Workspace, docs: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts and their resolved labels, with the text hash as ``doc_id``.

    Duplicates are detected by hash, so only texts that have duplicates need to be grouped.
    """
    digest = xxhash64(sanitized_text())
    digests = scratch.store(docs.select("doc_id", digest.alias("digest")))
    doc_labels = digests.join(resolve_labels(labels, "toxic"), "doc_id")
    text_labels = scratch.store(
        resolve_labels(doc_labels.selectExpr("digest AS doc_id", "label"), "label")
    )

    digest_counts = digests.groupBy(col("digest").alias("doc_id")).count()
    duplicate_ids = broadcast_if_small(
        scratch.store(digest_counts.filter("count > 1").select("doc_id"))
    )
    texts = docs.select(digest.alias("doc_id"), sanitized_text().alias("text"))
    deduplicated = scratch.store(
        texts.join(duplicate_ids, "doc_id", "left_semi").distinct()
    )
    return (
        texts.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated),
        text_labels,
    )


def _select_toxic_terms(
    positives: DataFrame, texts: DataFrame, confirmed_rate: float, prior: float
) -> pa.Array:
    """Return, sorted, all terms for which the matching ``texts`` are estimated mostly toxic."""
    positive_counts, corpus_counts = (
        map_batches(df.select("text"), _count_words, "word string, n long")
        for df in (positives, texts)
    )
    counts = positive_counts.selectExpr(
        "word", "n AS confirmed", "0L AS total"
    ).unionByName(corpus_counts.selectExpr("word", "0L AS confirmed", "n AS total"))
    sums = [F.sum(name).alias(name) for name in ("confirmed", "total")]
    stems = [when(length("word") >= n, substring("word", 1, n)) for n in _STEM_LENGTHS]
    word_forms = array(concat("word", lit(_WORD_END)), *stems)
    terms = counts.groupBy("word").agg(*sums).withColumn("term", explode(word_forms))
    terms = terms.filter("term IS NOT NULL").groupBy("term").agg(*sums)

    confirmed = col("confirmed")
    total = col("total")
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / (total * rate))).otherwise(0.0)
        for observed, rate in (
            (confirmed, confirmed_rate),
            (total - confirmed, 1 - confirmed_rate),
        )
    )
    toxic_rate = confirmed / total * (prior / confirmed_rate)
    selected = terms.filter(
        (toxic_rate > max(0.5, prior)) & (g_statistic >= _MIN_EVIDENCE)
    )
    return (
        selected.select("term")
        .toArrow()["term"]
        .combine_chunks()
        .cast(pa.string())
        .sort()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the document frequency of each word, per slice of texts."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words, _ = EncodedWords.lower_case(
                batch["text"][row_slice], _SEPARATOR_PATTERN
            ).counted()
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )


def _extract_term_ids(terms: pa.Array, texts: pa.Array) -> list[pa.ListArray]:
    """Return the indices of the ``terms`` that occur in each text."""
    words = EncodedWords.lower_case(texts, _SEPARATOR_PATTERN)
    whole_words = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), _WORD_END, ""
    )
    word_forms = [
        whole_words,
        *(pc.utf8_slice_codeunits(whole_words, 0, n) for n in _STEM_LENGTHS),
    ]
    term_ids = np.column_stack(
        [pc.index_in(form, terms).fill_null(-1) for form in word_forms]
    )
    is_term = term_ids >= 0
    matches, _ = words.translated(
        EncodedWords(terms, term_ids[is_term], np.nonzero(is_term)[0])
    ).counted()
    return [group_by_parent_index(matches.owners, pa.array(matches.codes), len(texts))]
