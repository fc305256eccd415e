import random
import re
from fractions import Fraction

import pytest

from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df, prose, records
from tests.support import bag
from tunemart.llm import decontamination, queries, sql


def extract_shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


def collect_matches(spark, rows, items, **options) -> set[tuple]:
    dfs = create_documents_df(spark, rows), create_documents_df(spark, items, "item_id")
    matches = decontamination.find_contamination(
        *map(corpus.with_clashing_columns, dfs), **options
    )
    match_rows = [row[:4] for row in matches.collect()]
    assert len(match_rows) == len(set(match_rows))
    return set(match_rows)


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "1"])
def test_partial_overlaps_match_brute_force_across_item_sizes(spark, threshold):
    rng = random.Random(0)
    boilerplate = "which of the following statements is true"
    items = [
        (n, f"{boilerplate * (n % 2)} {prose(n, 4 + n * n // 12)}") for n in range(50)
    ]
    rows = []
    for n in range(300):
        words = rng.choice(items)[1].split()
        excerpt = words[: round(len(words) * rng.uniform(0.6, 1.1))]
        rows.append(
            (
                n,
                " ".join(
                    [prose(100 + n, rng.choice([0, 5, 400])), *excerpt, boilerplate]
                ),
            )
        )

    shingled_items = [(item_id, extract_shingles(text)) for item_id, text in items]
    expected = {
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, doc_shingles in (
            (doc_id, extract_shingles(text)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles)
        >= Fraction(threshold) * len(item_shingles)
    }
    assert (
        collect_matches(spark, rows, items, threshold=float(threshold))
        == expected
        != set()
    )


def test_matches_at_exact_threshold_ignoring_case_and_punctuation(spark):
    words = [f"w{n}" for n in range(39)]
    rows = [(1, ",\n".join(words[:32]).upper()), (2, " ".join(words[:31]))]
    assert collect_matches(spark, rows, [(7, " ".join(words))]) == {(1, 7, 35, 28)}


def test_matches_very_long_benchmark_item(spark):
    text = " ".join(f"w{n}" for n in range(50_004))
    assert collect_matches(spark, [(1, f"see {text} above")], [(7, text)]) == {
        (1, 7, 50_000, 50_000)
    }


def test_handles_edge_case_documents_and_benchmark_items(spark):
    text = prose(9008, 20)
    items = [
        (1, text),
        (1, text),
        (None, text),
        (2, None),
        (3, "x"),
        (4, prose(9007, 30)),
    ]
    assert {row[:2] for row in collect_matches(spark, EDGE_CASE_DOCUMENTS, items)} == {
        (9008, 1),
        (9008, None),
        (None, 1),
        (None, None),
        (9007, 4),
    }


def test_drop_contaminated_distinguishes_texts_with_same_id(spark):
    docs = corpus.with_clashing_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    items = create_documents_df(spark, [(1, prose(9010, 20))], "item_id")
    clean_docs = decontamination.drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    remaining = [(row["doc_id"], row["text"]) for row in records(clean_docs)]
    assert (
        len(remaining) == len(EDGE_CASE_DOCUMENTS) - 1
        and (9009, prose(9010, 60)) not in remaining
    )


@pytest.mark.parametrize(("n_rows", "n_items"), [(0, 1), (1, 0)])
def test_no_matches_when_either_input_is_empty(spark, n_rows, n_items):
    assert (
        collect_matches(
            spark, [(1, prose(1, 9))] * n_rows, [(1, prose(1, 9))] * n_items
        )
        == set()
    )


def test_job_matches_reference_sql(spark, ordinary):
    expected = corpus.run_sql(ordinary, sql.CONTAINED_BENCHMARK_ITEMS)
    assert bag(queries.benchmark_leaks(spark, ordinary)) == bag(expected) != {}
