"""Tests for toxicity and quality scoring. The toxic terms and low-quality text are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    create_labels_df,
    prose,
    records,
)
from tunemart.llm import compression, queries, toxicity
from tunemart.llm.solvers import fit_platt_scaling, sigmoid
from tunemart.llm.toxicity import TermMatrix

EDGE_CASE_LABELS = [
    (None, 1),
    (9001, 1),
    (9002, 0),
    (9004, None),
    (9008, 0),
    (9008, 1),
    (77_777, 1),
]
INSULTS = ["zorgle", "ZORGLING!", "quazzock", "you,quazzock"]


def score_texts(model, spark, texts) -> list[float]:
    scored = model.score(create_documents_df(spark, enumerate(texts))).orderBy("doc_id")
    return [row.score for row in scored.collect()]


def junk(seed: int, n_words: int) -> str:
    return prose(seed, n_words).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def toxicity_model(spark):
    """Fit a model on a corpus that is 20% toxic, with only a third of the toxic texts labelled."""
    rows = [
        (n, f"{prose(n, 40)} {INSULTS[n % 4] * (n % 5 == 0)}") for n in range(1_500)
    ]
    labels = create_labels_df(
        spark, "toxic", [(n, 1) for n in range(0, 1_500, 15)] + EDGE_CASE_LABELS
    )
    docs = corpus.with_clashing_columns(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    )
    return toxicity.fit(docs, labels, prior=0.2, max_unlabelled=1_000)


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [(n, (prose if n % 4 else junk)(n, 150)) for n in range(400)]
    labels = create_labels_df(
        spark, "quality", [(n, int(n % 4 > 0)) for n in range(400)] + EDGE_CASE_LABELS
    )
    docs = corpus.with_clashing_columns(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    )
    return compression.fit(docs, labels, max_examples=300)


def test_learns_toxicity_without_negative_examples(spark, toxicity_model):
    clean = [prose(5_000 + n, 10**n) for n in range(5)] + ["", None]
    toxic = [f"{text} {insult}" for text in clean for insult in INSULTS]
    assert max(score_texts(toxicity_model, spark, clean)) < 0.5
    assert min(score_texts(toxicity_model, spark, toxic)) > 0.5


def test_heavily_duplicated_toxic_text_counts_once(spark):
    rows = [(n, f"{prose(n, 40)} {INSULTS[n % 4] * (n % 5 == 0)}") for n in range(900)]
    long_toxic_text = f"{prose(9_000, 2_000)} zorgle"

    def fit_with_copies(n_copies: int) -> toxicity.ToxicityModel:
        docs = create_documents_df(
            spark, rows + [(900 + n, long_toxic_text) for n in range(n_copies)]
        )
        labels = [(n, int(n % 5 == 0 or n >= 900)) for n in range(0, 900 + n_copies, 3)]
        return toxicity.fit(
            docs, create_labels_df(spark, "toxic", labels), max_unlabelled=800
        )

    baseline = fit_with_copies(1)
    with_duplicates = fit_with_copies(450)
    clean = [prose(5_000 + n, 40) for n in range(4)]
    assert (
        min(score_texts(with_duplicates, spark, map(" ".join, zip(clean, INSULTS))))
        > 0.5
    )
    assert max(score_texts(with_duplicates, spark, clean)) < 0.5
    assert with_duplicates.terms == baseline.terms
    assert (*with_duplicates.weights, with_duplicates.bias) == (
        *baseline.weights,
        baseline.bias,
    )


def test_weights_all_predictive_terms_in_large_vocabulary(spark):
    insults = [f"zq{n}" for n in range(20_000)]
    rows = [(n, f"{prose(n, 20)} {' '.join(insults) * (n < 10)}") for n in range(200)]
    labels = create_labels_df(spark, "toxic", [(n, int(n < 10)) for n in range(200)])
    model = toxicity.fit(create_documents_df(spark, rows), labels)
    weights = dict(zip(model.terms.to_pylist(), model.weights))
    assert len(weights) > 2**15
    assert all(weights[f"{insult}$"] > 0 for insult in insults)


def test_term_selection_uses_all_positives_despite_sampling(spark):
    insults = [f"{letter}zorgle" for letter in "abcdefghijklmnopqrst"]
    rows = [(n, f"{prose(n, 20)} {insults[n % 20] * (n < 200)}") for n in range(1_000)]
    docs = create_documents_df(spark, rows)
    labels = create_labels_df(spark, "toxic", [(n, int(n < 200)) for n in range(1_000)])
    sampled_model = toxicity.fit(docs, labels, max_confirmed=40)
    assert {f"{insult}$" for insult in insults} <= set(sampled_model.terms.to_pylist())
    assert sampled_model.terms == toxicity.fit(docs, labels).terms


def test_class_prior_determines_whether_term_is_toxic():
    # The term appears in all positive examples and in 30% of the unlabelled ones.
    positives, unlabelled = (
        TermMatrix(pa.array(term_ids)) for term_ids in ([[0]], [[0]] * 3 + [[]] * 7)
    )
    for prior, is_toxic in ((0.25, True), (0.05, False)):
        weights, bias = toxicity.minimise_risk(positives, unlabelled, prior, n_terms=1)
        assert bias < 0 and (weights[0] + bias > 0) == is_toxic


def test_drop_toxic_preserves_existing_score_column(spark, toxicity_model):
    docs = create_documents_df(spark, [(1, "zorgle"), (2, None)]).selectExpr(
        "*", "'mine' AS score"
    )
    assert toxicity_model.drop_toxic(docs).collect() == [(2, None, "mine")]


def test_quality_score_reflects_full_text_at_any_length(spark, quality_model):
    word_counts = (30, 300, 30_000)
    assert (
        min(score_texts(quality_model, spark, [prose(n, n) for n in word_counts])) > 0.7
    )
    low_quality = [junk(n, n) for n in word_counts] + [
        prose(1, 2_000) + junk(2, 30_000)
    ]
    assert max(score_texts(quality_model, spark, low_quality)) < 0.3


def test_platt_scaling_recovers_coefficients_from_noisy_labels():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.02, 50_000)
    noisy_labels = rng.random(len(margins)) < sigmoid(100 * margins - 1)
    slopes, intercept = fit_platt_scaling(margins[:, None], noisy_labels)
    assert (*slopes, intercept) == pytest.approx((100, -1), rel=0.05)


@pytest.mark.parametrize("model", ["toxicity_model", "quality_model"])
def test_edge_case_scores_depend_only_on_text(spark, request, model):
    docs = corpus.with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    results = records(request.getfixturevalue(model).score(docs))
    corpus.assert_conflicting_columns_preserved(results)
    assert len(results) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row["score"] <= 1 for row in results
    )
    text_score_pairs = {(row["text"] or "", row["score"]) for row in results}
    assert len(text_score_pairs) == len(dict(text_score_pairs))


@pytest.mark.parametrize(
    ("module", "column"), [(toxicity, "toxic"), (compression, "quality")]
)
@pytest.mark.parametrize("values", [[], [1], [0, 1]])
def test_fit_handles_empty_and_tiny_training_sets(spark, module, column, values):
    docs = create_documents_df(spark, [(n, "word" * n) for n in range(len(values))])
    model = module.fit(docs, create_labels_df(spark, column, enumerate(values)))
    assert model.score(docs).count() == len(values)
    assert all(
        0 <= score <= 1 for score in score_texts(model, spark, ["some words", None])
    )


@pytest.mark.parametrize(
    ("job", "column", "rare_label", "bar"),
    [
        (queries.toxicity_scores, "toxic", 1, 0.9),
        (queries.quality_scores, "quality", 0, 0.95),
    ],
)
def test_held_out_f1_exceeds_threshold(spark, data_dir, job, column, rare_label, bar):
    sf_dir = str(data_dir / "sf0.1")
    assert (
        corpus.held_out_f1(records(job(spark, sf_dir)), sf_dir, column, rare_label)
        > bar
    )


@pytest.mark.parametrize(
    ("job", "column"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, ordinary, tmp_path, job, column
):
    baseline = sorted(job(spark, ordinary).collect())
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    flipped_labels = [
        row | {column: row[column] ^ (row["doc_id"] in held_out_ids)}
        for row in corpus.read_sample_table(ordinary, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{ordinary}/documents.parquet")
    assert sorted(job(spark, str(tmp_path)).collect()) == baseline
