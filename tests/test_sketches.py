"""Test the approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import as_tuples, run_sql
from tunemart.analytics import queries, sketches, sql


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, data_dir, datasets) -> str:
    return datasets.get(request.param) or str(data_dir / "sf0.1")


def index_by_key(rows, num_key_columns: int) -> dict[tuple, tuple]:
    return {row[:num_key_columns]: row[num_key_columns:] for row in as_tuples(rows)}


@pytest.mark.parametrize(
    ("job", "statement", "key_columns"),
    [
        (queries.approx_artist_listeners, sql.EXACT_ARTIST_LISTENERS, 1),
        (queries.approx_active_users, sql.EXACT_AUDIENCES, 2),
    ],
    ids=["per artist", "per period"],
)
def test_row_counts_are_exact_and_distinct_users_within_five_percent(
    spark, folder, job, statement, key_columns
):
    actual = index_by_key(job(spark, folder), key_columns)
    exact = index_by_key(run_sql(folder, statement), key_columns)
    assert actual == {
        key: (row_count, pytest.approx(user_count, rel=0.05))
        for key, (row_count, user_count) in exact.items()
    }


def test_length_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    groups = index_by_key(run_sql(folder, sql.SORTED_LENGTHS), 2)
    actual = index_by_key(queries.approx_length_quantiles(spark, folder), 3)
    assert set(actual) == {
        (*key, percentile) for key in groups for percentile in (5, 25, 50, 75, 95, 99)
    }
    for (month, level, percentile), (play_count, seconds) in actual.items():
        (lengths,) = groups[month, level]
        min_rank = bisect_left(lengths, seconds) + 1
        max_rank = bisect_right(lengths, seconds)
        tolerance = 0.001 * play_count + 1
        assert play_count == len(lengths) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= play_count * percentile / 100
            <= max_rank + tolerance
        )


def test_finds_heavy_hitter_among_rare_keys_and_nulls(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(50_000).selectExpr(f"{key_expr} AS key")
    assert as_tuples(sketches.find_heavy_hitters(df, ("key",))) == [
        ("key", "-1", 500, 50_000)
    ]


def test_similar_listeners_has_high_recall_and_no_false_positives(spark, folder):
    actual = as_tuples(queries.approx_similar_listeners(spark, folder))
    exact = set(as_tuples(run_sql(folder, sql.SIMILAR_LISTENERS)))
    assert set(actual) <= exact and len(set(actual)) == len(actual) >= 0.95 * len(exact)
