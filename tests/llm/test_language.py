"""Tests for mixed-language identification, using three small synthetic languages."""

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose, records
from tunemart.llm import language, queries

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu".split(),
    "bb": "str sch pf ung ein ach tz na".split(),
    "cc": "да не по ро ви ст ка".split(),
}


def text(lang: str, n_words: int) -> str:
    return prose(n_words, n_words, SYLLABLES[lang]) + "\n"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, text(lang, n_words)) for lang in SYLLABLES for n_words in (999, 2_001)
    ]
    rows += [(None, text("aa", 50)), ("aa", None), ("digits", "12 34")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    return language.fit(corpus.with_clashing_columns(docs))


def test_fit_skips_languages_without_letters(model):
    assert model.languages == tuple(SYLLABLES)


@pytest.mark.parametrize(
    "sizes",
    [{"bb": 3}, {"aa": 5_000}, {"bb": 70, "aa": 30}, {"cc": 500, "aa": 300, "bb": 200}],
)
def test_identifies_languages_and_proportions_in_mixed_text(spark, model, sizes):
    mixed_text = "".join(text(lang, size) for lang, size in reversed(sizes.items()))
    result = model.identify(create_documents_df(spark, [(1, mixed_text)])).first()
    expected_proportions = {
        lang: size / sum(sizes.values()) for lang, size in sizes.items()
    }
    assert dict(result.languages) == pytest.approx(expected_proportions, abs=0.03)
    assert [entry.lang for entry in result.languages] == list(sizes)
    assert (result.lang_pred, result.score) == result.languages[0]


def test_em_proportions_match_grid_search():
    likelihoods = np.random.default_rng(0).random((2, 60), np.float32) ** 6
    bags = language.WordBags(likelihoods, np.ones(60, np.float32), np.array([60]))
    proportions, _ = bags.estimate(np.ones((2, 1), bool))
    grid = np.linspace(0, 1, 1_001)
    expected = grid[
        np.log(np.column_stack([grid, 1 - grid]) @ likelihoods).sum(axis=1).argmax()
    ]
    assert proportions[0, 0] == pytest.approx(expected, abs=0.005)


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 3 = 😀"), (2, "́"), (3, "漢")]
    results = records(
        model.identify(corpus.with_clashing_columns(create_documents_df(spark, rows)))
    )
    assert len(results) == len(rows)
    corpus.assert_conflicting_columns_preserved(results)
    for row in results:
        has_letters = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letters else ["und"])
        assert 0 < row["score"] <= 1 if has_letters else row["score"] == 0


def test_empty_model_predicts_undetermined(spark):
    empty_docs = create_documents_df(spark, []).selectExpr("*", "'aa' AS lang")
    empty_model = language.fit(empty_docs)
    assert empty_model.identify(empty_docs).isEmpty()
    assert empty_model.identify(create_documents_df(spark, [(1, "words")])).first()[
        2:
    ] == ("und", 0, [])


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2"):
        language.fit(
            spark.range(3).selectExpr("id AS lang", "'a' AS text"), max_languages=2
        )


def test_job_held_out_accuracy_exceeds_threshold(spark, ordinary):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in corpus.read_sample_table(ordinary, "documents")
    }
    results = records(queries.document_languages(spark, ordinary))
    correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in results
        if row["held_out"]
    ]
    assert len(results) == len(true_labels) and np.mean(correct) > 0.98
