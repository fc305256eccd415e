import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose, records
from tunemart.llm import queries, repetition


def flag_repeated_words(words: list[str], ngram_size: int) -> list[bool]:
    """Flag each word covered by an n-gram that occurs more than once."""
    ngrams = [
        " ".join(words[n : n + ngram_size]) for n in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    flags = [False] * len(words)
    for n, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            flags[n : n + ngram_size] = [True] * ngram_size
    return flags


def assert_matches_brute_force(row: dict, text: str | None) -> None:
    content = (text or "").encode()
    words = [word.decode() for word in content.split()]
    lines = [line for line in content.split(b"\n") if line.split()]
    n_repeated = sum(flag_repeated_words(words, 8))
    longest_repeat = row["longest_repeat"]
    word_chars = sum(map(len, words))
    covered_fraction = sum(
        len(word) for word, flag in zip(words, flag_repeated_words(words, 5)) if flag
    ) / max(word_chars, 1)
    base_failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    expected = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(map(content.count, b"#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
        "kept": not base_failed and covered_fraction <= 0.3 and longest_repeat <= 200,
        "covered_fraction": pytest.approx(covered_fraction),
        "repeated_spans": corpus.find_true_spans(flag_repeated_words(words, 5)),
    }
    assert {name: row[name] for name in expected} == expected
    assert (
        longest_repeat == 0 or any(flag_repeated_words(words, longest_repeat))
    ) and not any(flag_repeated_words(words, longest_repeat + 1))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    order, lcp = repetition.suffix_array(np.array(symbols, np.int64))
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert order.tolist() == expected
    pairs = zip(expected, expected[1:])
    assert lcp.tolist()[1:] == [
        len(commonprefix([symbols[a:], symbols[b:]])) for a, b in pairs
    ]


def test_edge_cases_and_repetitive_texts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b\n", "a\n", " \n", "<é> "]
    rows = [
        (n, "".join(rng.choices(fragments[: 1 + n % 5], k=3 * n))) for n in range(80)
    ]
    docs = corpus.with_clashing_columns(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS)
    )
    results = records(
        repetition.apply_repetition_rules(docs.selectExpr("*", "'stale' AS kept"))
    )
    assert len(results) == len(rows + EDGE_CASE_DOCUMENTS)
    corpus.assert_conflicting_columns_preserved(results)
    for row in results:
        assert_matches_brute_force(row, row["text"])


def test_repetition_thresholds_reject_texts_that_pass_base_rules(spark):
    short_repeats = " ".join(
        f"{prose(n, 6)} buy the best pills online now" for n in range(20)
    )
    long_repeat = f"{prose(1, 250)} {prose(2, 2_000)} {prose(1, 250)}"
    scored = repetition.apply_repetition_rules(
        create_documents_df(
            spark, [(1, short_repeats), (2, long_repeat), (3, prose(3, 500))]
        )
    )
    results = scored.select("doc_id", "base_failed", "kept").collect()
    assert sorted(results) == [(1, False, False), (2, False, False), (3, False, True)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    results = records(
        repetition.apply_repetition_rules(create_documents_df(spark, rows))
    )
    assert [row["kept"] for row in results] == [False] * len(rows)


def test_job_matches_brute_force_on_sample_data(spark, ordinary):
    results = {
        row["doc_id"]: row
        for row in records(queries.repetition_verdicts(spark, ordinary))
    }
    for doc_id, text in corpus.read_sample_documents(ordinary):
        assert_matches_brute_force(results[doc_id], text)
