"""Test the generic operators against brute-force Python implementations."""

import random
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import as_tuples, run_sql, create_df_from_tuples
from tunemart.analytics import sql
from tunemart.analytics.queries import artist_pagerank
from tunemart.operators import sequences
from tunemart.operators.cooccurrence import find_frequent_pairs
from tunemart.operators.edit_distance import edit_distance_join
from tunemart.operators.graphs import find_connected_components
from tunemart.operators.joins import lookup_join, anti_join_history
from tunemart.operators.sequences import SequencePartitioner, exact_median
from tunemart.operators.similarity import find_similar_sets


@pytest.fixture
def chance():
    return random.Random(11)


def create_memberships_df(spark, sets, *column_names):
    pairs = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    return create_df_from_tuples(spark, pairs, *column_names)


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(
                    previous_row[j] + (char_a != char_b),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = create_df_from_tuples(spark, [(1,), (2,), (None,)], "key")
    lookup_df = create_df_from_tuples(
        spark, [(1, "one"), (None, "none")], "key", "word"
    )
    assert dict(as_tuples(lookup_join(df, lookup_df, ["key"]))) == {
        1: "one",
        2: None,
        None: None,
    }
    assert (
        dict(as_tuples(lookup_join(df, lookup_df, ["key"], nulls_match=True)))[None]
        == "none"
    )
    assert as_tuples(anti_join_history(df, lookup_df, ["key"])) == [(2,)]


@pytest.mark.parametrize("longest", [2, 100, 10_000])
def test_sequence_results_are_independent_of_partitioning(
    spark, chance, monkeypatch, longest
):
    monkeypatch.setattr(sequences, "LONGEST_UNCUT", longest)
    sort_keys = list(product(range(100), [None, "", "a", "é"]))
    lengths = {"hot": len(sort_keys), "short": 3, "single": 1}
    values_by_key = {
        key: [chance.randrange(-9, 9) for _ in range(n)] for key, n in lengths.items()
    }
    expected = {
        (key, *sort_key, *window_values)
        for key, values in values_by_key.items()
        for sort_key, *window_values in zip(
            sort_keys, values, [None, *values], [*values[1:], None], accumulate(values)
        )
    }
    df = create_df_from_tuples(
        spark, [row[:4] for row in expected], "key", "major", "minor", "value"
    )

    partitioner = SequencePartitioner.of(df, ["key"], ["major", "minor"])
    lag_lead_df = partitioner.with_next(
        partitioner.with_previous(df, ["value"]), ["value"]
    )
    running_sum_df = partitioner.with_running_sum(lag_lead_df, "total", col("value"))
    actual = as_tuples(
        running_sum_df.select(*df.columns, "previous.value", "next.value", "total")
    )
    assert Counter(actual) == Counter(expected)
    assert (partitioner.cuts is None) == (longest > len(sort_keys))


def test_exact_medians(spark, chance, monkeypatch):
    monkeypatch.setattr(sequences, "LONGEST_UNCUT", 20)
    groups = {
        size: [chance.randrange(40) for _ in range(size)]
        for size in (1, 2, 3, 4, 150, 151)
    }
    pairs = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    medians_df = exact_median(
        create_df_from_tuples(spark, [*pairs, (0, None)], "key", "x"), ["key"], "x"
    )
    assert dict(as_tuples(medians_df)) == {
        key: statistics.median(v) for key, v in groups.items()
    }


@pytest.mark.parametrize(("min_baskets", "tile_size"), [(3, 100), (3, 4), (1, 4)])
def test_frequent_pairs_in_small_and_large_baskets(
    spark, chance, min_baskets, tile_size
):
    sizes = [30, 30, 25, 12, 9, 5, 1] + [4, 3, 2] * 10
    baskets = [sorted(chance.sample(range(32), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    support = Counter(sum(baskets, []))
    actual_df = find_frequent_pairs(
        create_memberships_df(spark, baskets, "basket", "item"), min_baskets, tile_size
    )
    assert sorted(as_tuples(actual_df)) == sorted(
        (a, b, n, support[a], support[b])
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_lsh_banding_has_high_recall_at_similarity_threshold(spark):
    starts = [100 * pair + shift for pair in range(500) for shift in (0, 4)]
    sets = [range(start, start + 12) for start in starts] + [range(-20, 0)] * 9
    df = create_memberships_df(spark, sets, "owner", "item")
    actual = set(as_tuples(find_similar_sets(df, Fraction(1, 2), tile_size=2)))
    threshold_pairs = {(n, n + 1, 8, 0.5) for n in range(0, 1000, 2)}
    identical_pairs = {(a, b, 20, 1.0) for a, b in combinations(range(1000, 1009), 2)}
    assert identical_pairs <= actual <= identical_pairs | threshold_pairs
    assert len(actual & threshold_pairs) >= 0.98 * len(threshold_pairs)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)], ids=str)
def test_similar_sets_match_brute_force_across_set_sizes(spark, chance, threshold):
    item_pools = [range(6), range(14), range(8, 40), range(900)]
    sets = [
        {item for item in chance.choice(item_pools) if chance.random() < sample_rate}
        for sample_rate in [0.6, 0.7, 0.9, 1.0] * 12
    ]
    expected = [
        (i, j, len(a & b), len(a & b) / len(a | b))
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if min(len(a), len(b)) >= 5 and len(a & b) >= threshold * len(a | b)
    ]
    actual_df = find_similar_sets(
        create_memberships_df(spark, sets, "owner", "item"), threshold, 5, tile_size=7
    )
    assert expected and sorted(as_tuples(actual_df)) == expected


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_edit_distance_join_matches_brute_force(spark, chance, limit):
    def generate_rows() -> list[tuple[int, str]]:
        words = ["".join(chance.choices("ab \U0001f3b5", k=n % 9)) for n in range(150)]
        return list({(chance.randrange(2), word) for word in words})

    left, right = generate_rows(), generate_rows()
    pairs = [
        (m, a, b, edit_distance(a, b))
        for (m, a), (n, b) in product(left, right)
        if m == n
    ]
    input_dfs = create_df_from_tuples(spark, left, "block", "a"), create_df_from_tuples(
        spark, right, "block", "b"
    )
    actual_df = edit_distance_join(*input_dfs, "block", "a", "b", limit)
    assert sorted(as_tuples(actual_df)) == sorted(
        pair for pair in pairs if pair[-1] <= limit
    )


def test_connected_components_of_path_star_and_cycle_graphs(spark, chance):
    path_nodes = chance.sample(range(100), 100)
    star_edges = [(150, leaf) for leaf in range(100, 150)]
    cycle_edges = [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    components_df = find_connected_components(
        create_df_from_tuples(
            spark,
            [*zip(path_nodes, path_nodes[1:]), *star_edges, *cycle_edges],
            "a",
            "b",
        )
    )
    non_root_nodes = [*range(1, 100), *range(101, 151), 201, 202]
    assert sorted(as_tuples(components_df)) == [
        (node, node // 100 * 100) for node in non_root_nodes
    ]


@pytest.mark.parametrize("dataset", ["ordinary", "odd", "empty"])
def test_artist_pagerank_matches_dense_power_iteration(spark, datasets, dataset):
    folder = datasets[dataset]
    transitions = as_tuples(
        run_sql(
            folder,
            f"SELECT artist, next_artist FROM ({sql.consecutive_plays_sql('artist')})",
        )
    )
    index = {
        artist: n for n, artist in enumerate({artist for artist, _ in transitions})
    }
    weights = np.zeros((len(index), len(index)))
    for artist, next_artist in transitions:
        if next_artist not in (artist, None):
            weights[index[artist], index[next_artist]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    scores = uniform = np.ones(len(index)) / len(index)
    for _ in range(20):
        scores = 0.15 * uniform + 0.85 * (scores / weights.sum(axis=1)) @ weights

    actual = dict(as_tuples(artist_pagerank(spark, folder)))
    assert actual == pytest.approx(dict(zip(index, scores)), rel=1e-9)
