"""Tests for the shuffle size, write volume and memory usage of warehouse jobs."""

import random
from collections import Counter
from contextlib import contextmanager
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.support import (
    as_tuples,
    bag,
    create_events_df,
    get_final_plan,
    make_play_event,
    settings,
    create_df_from_tuples,
    write_files,
)
from tunemart.analytics import sessions
from tunemart.dataset import Dataset
from tunemart.models import embeddings
from tunemart.operators import bloom, codebook, cooccurrence
from tunemart.plans import history, layout, queries, star
from tunemart.sources.files import read_json_documents
from tunemart.tables import SONGS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffling_less_than(spark, limit: int):
    """Assert that the block leaves fewer than ``limit`` bytes of new shuffle files."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    # Disable cleanup so a workspace doesn't delete the shuffle files before they are measured.
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "false")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_KEY)
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - existing_files
            if file.exists()
        )
        < limit
    )


def create_wide_songs_df(spark, start_id: int, end_id: int):
    """Create songs with 512-byte titles that resist shuffle compression."""
    title_expr = " || ".join(f"sha2(string(id * 4 + {part}), 512)" for part in range(4))
    return spark.range(start_id, end_id, numPartitions=2).selectExpr(
        "string(id) song_id",
        f"{title_expr} title",
        "'a' artist_id",
        "1999 year",
        "1.5D duration",
    )


def test_large_catalogue_join_dictionary_encodes_repeated_strings(
    spark, ordinary, monkeypatch
):
    dataset = Dataset(spark, ordinary)
    expected = bag(star.songplays(dataset.events(), dataset.songs()))
    monkeypatch.setattr(star, "SMALL_CATALOGUE", 0)
    monkeypatch.setattr(codebook, "MOST_CODES", 20)
    with settings(spark, NO_BROADCAST_CONF):
        facts_df = star.songplays(dataset.events(), dataset.songs())
        assert bag(facts_df) == expected
        assert "_user_agent_code" in get_final_plan(facts_df.select("user_agent"))
        assert "_code" not in get_final_plan(facts_df.select("song_id"))


def with_read_counter(df):
    """Return an instrumented DataFrame and an accumulator that counts every row read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize("count", [None, 0, 500])
def test_bloom_filter_computes_hashes_once_and_has_no_false_negatives(spark, count):
    hashes_df, rows_read = with_read_counter(spark.range(500).select(xxhash64("id")))
    filtered_df = bloom.BloomFilter.of(hashes_df, count).passing(
        spark.range(500), xxhash64("id")
    )
    assert filtered_df.count() == rows_read.value == 500


def test_saturated_bloom_filter_misses_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MOST_PAGES", 1)
    df = spark.range(4_000).union(spark.range(1_000))
    unique_rows, duplicate_candidates = map(
        bag, bloom.split_duplicate_candidates(df, xxhash64("id"))
    )
    assert min(unique_rows) >= (1_000,)
    assert unique_rows + duplicate_candidates == bag(df)


@pytest.mark.parametrize(
    "baskets, size, tile_size", [(300, 12, 20), (900, 12, 20), (12, 150, 8)]
)
def test_pairs_per_task_stay_bounded_as_basket_count_or_size_grows(
    spark, monkeypatch, baskets, size, tile_size
):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 1_500, raising=False)
    original_count = cooccurrence._count
    partition_sizes = []

    def record_sizes_and_count(pairs_df):
        partition_sizes.extend(bag(pairs_df.select(spark_partition_id())).values())
        return original_count(pairs_df)

    monkeypatch.setattr(cooccurrence, "_count", record_sizes_and_count)
    rng = random.Random(3)
    # Skew the data by putting the same two popular items in every basket.
    itemsets = [
        [0, 1, *sorted(rng.sample(range(2, 200), size - 2))] for _ in range(baskets)
    ]
    rows = [(basket, item) for basket, items in enumerate(itemsets) for item in items]
    with settings(spark, NO_BROADCAST_CONF):
        basket_items_df = create_df_from_tuples(spark, rows, "basket", "item")
        actual = as_tuples(
            cooccurrence.find_frequent_pairs(basket_items_df, 3, tile_size)
        )
    pair_counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [(*pair, n) for pair, n in pair_counts.items() if n >= 3]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(partition_sizes) < 2 * 1_500


def test_pairs_are_counted_without_an_extra_shuffle(spark):
    basket_items_df = spark.range(60).selectExpr("id div 3 AS basket", "id % 3 AS item")
    item_lists_df = cooccurrence._collect_item_lists(
        cooccurrence._repartition_with_task_id(basket_items_df, 4, "basket"),
        "task",
        "basket",
    )
    counts_df = cooccurrence._count(cooccurrence._explode_pairs(item_lists_df))
    assert get_final_plan(counts_df).count("Exchange") == 1
    assert counts_df.count() <= 3 * 4


def test_artist_pairs_skip_nulls_and_duplicates_and_use_binary_ordering(spark):
    artists = ["", "Z", "a", "\uff5e", "\U0001f3b5"]
    events = [
        make_play_event(session_id=n, artist=artist)
        for n in range(3)
        for artist in [*artists, None]
    ]
    events += [
        make_play_event(session_id=3, artist="a"),
        make_play_event(session_id=4, artist="a", page="Home"),
    ]
    events += [
        make_play_event(user_id=None, artist="a"),
        make_play_event(session_id=None, artist="Z"),
        {},
    ]
    assert sorted(
        as_tuples(sessions.find_artist_pairs(create_events_df(spark, events * 2)))
    ) == [
        (a, b, 3, 3 + (a == "a"), 3 + (b == "a"), 1.0 if "a" in (a, b) else 4 / 3)
        for a, b in combinations(artists, 2)
    ]
    assert sessions.find_artist_pairs(create_events_df(spark, [])).isEmpty()


def test_small_files_are_packed_into_one_partition_per_core(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    contents_by_path = {
        f"{n % 3}/{n}.json": f'{{"year": {n}}}' for n in range(100 * num_cores)
    }
    documents_df = read_json_documents(spark, write_files(tmp_path, contents_by_path))
    assert documents_df.rdd.getNumPartitions() == num_cores
    assert sorted(row.content for row in documents_df.collect()) == sorted(
        contents_by_path.values()
    )


@pytest.fixture
def small_buckets(spark, odd, monkeypatch) -> int:
    """Make the edge-case events span more buckets than cores; return the minimum bucket count."""
    min_buckets = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        layout, "ROWS_PER_BUCKET", Dataset(spark, odd).events().count() // min_buckets
    )
    return min_buckets


@pytest.fixture
def fact_write(spark, odd, monkeypatch):
    """Provide a runner that stops a job after its fact table write and returns that final plan."""
    original_sql = SparkSession.sql

    def stop_after_fact_write(session, statement, **kwargs):
        result_df = original_sql(session, statement, **kwargs)
        if statement.startswith("INSERT") and "`songplays__" in statement:
            raise EOFError(get_final_plan(result_df))
        return result_df

    def get_write_plan(job) -> str:
        with settings(spark, NO_BROADCAST_CONF), pytest.raises(
            EOFError, match="Join"
        ) as exc_info:
            job(spark, odd)
        return str(exc_info.value)

    monkeypatch.setattr(SparkSession, "sql", stop_after_fact_write)
    return get_write_plan


def test_standalone_fact_table_write_has_no_sort(fact_write):
    assert "Sort" not in fact_write(queries.fact_songplays)


def test_facts_are_not_sorted_before_clustering(fact_write):
    assert "Sort" not in fact_write(queries.songplays_interleaved_sort)


def test_broadcasting_popular_title_vectors_does_not_change_embeddings(
    spark, ordinary, monkeypatch
):
    def compute_vectors(max_popular_titles: int) -> list[list[float]]:
        monkeypatch.setattr(embeddings, "MOST_HITS", max_popular_titles)
        embeddings_df = embeddings.compute_title_embeddings(
            Dataset(spark, ordinary).events(), passes=1
        )
        return [vector for _, _, vector in sorted(as_tuples(embeddings_df))]

    assert np.allclose(
        compute_vectors(max_popular_titles=50),
        compute_vectors(max_popular_titles=0),
        atol=1e-6,
    )


def test_event_dedup_aggregates_only_after_a_single_shuffle(spark, odd):
    post_shuffle, pre_shuffle = get_final_plan(
        history.deduplicate_events(Dataset(spark, odd).events())
    ).split("Exchange")
    assert "Aggregate" in post_shuffle and "Aggregate" not in pre_shuffle
