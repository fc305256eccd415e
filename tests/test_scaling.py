"""Test the physical plan properties that determine whether a job scales to a large cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import get_final_plan, settings
from tunemart.dataset import Dataset
from tunemart.operators import sequences
from tunemart.operators.fanout import fanout_join
from tunemart.operators.frames import rebalance_scan
from tunemart.operators.joins import skewed_join
from tunemart.operators.ranking import top_n_per_key
from tunemart.operators.sequences import SequencePartitioner
from tunemart.plans import star
from tunemart.quality.staged import find_item_gaps

# Lower the thresholds so that Spark plans small tables as it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "48",
}


@pytest.fixture
def data(spark, ordinary):
    return Dataset(spark, ordinary)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows share one key, with broadcast joins disabled."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(60_000, numPartitions=12).selectExpr(
            "if(id % 3 = 0, 0, id) AS key", "id"
        )


def get_max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_songplays_uses_column_pruning_and_predicate_pushdown(data):
    plan = get_final_plan(star.songplays(data.events(), data.songs()))
    scanned_columns = [
        re.sub(r"#\d+L?", "", names) for names in re.findall(r"parquet \[(.*?)\]", plan)
    ]
    assert scanned_columns == [
        "level,location,page,session_id,song,ts,user_agent,user_id",
        "artist_id,song_id,title",
    ]
    assert "EqualTo(page,NextSong)" in plan


def test_catalogue_is_broadcast_only_below_threshold(spark, data):
    assert "hashpartitioning" not in get_final_plan(
        star.songplays(data.events(), data.songs())
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_final_plan(
            star.songplays(data.events(), data.songs())
        )


def test_json_is_parsed_once_without_python_udfs_or_shuffles(spark, data):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_final_plan(data.song_feed().rows().filter("year > 0"))
    assert plan.count("from_json") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_skewed_join_splits_hot_key_between_aggregations_on_join_key(skewed):
    joined_df = skewed_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert get_max_partition_share(joined_df) < 0.1
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max("count"), F.max("id"))
    )


def test_fanout_join_splits_hot_key_in_lookup_table(spark, skewed):
    df = spark.range(-5, 60_000, numPartitions=12).toDF("sought")
    assert get_max_partition_share(fanout_join(df, skewed, {"sought": "key"})) < 0.1


def test_hot_window_key_is_split_across_partitions(skewed, monkeypatch):
    monkeypatch.setattr(sequences, "LONGEST_UNCUT", 2_000)
    lead_df = SequencePartitioner.of(skewed, ["key"], ["id"]).with_next(skewed, ["id"])
    assert get_max_partition_share(lead_df) < 0.1


def test_unskewed_sessions_are_deduplicated_and_sorted_in_one_shuffle(data):
    assert get_final_plan(find_item_gaps(data.events())).count("Exchange") == 1


def test_latest_and_top_n_rows_are_preselected_before_shuffle(data):
    assert (
        "partial_max" in get_final_plan(star.users(data.events())).split("Exchange")[1]
    )
    top_n_df = top_n_per_key(data.events(), ["user_id"], ["ts"], 3)
    assert "WindowGroupLimit" in get_final_plan(top_n_df).split("Exchange")[1]


def test_scan_with_enough_partitions_is_not_rebalanced(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert rebalance_scan(df) is df
