"""Test streaming jobs with multiple out-of-order input files and crash recovery."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_data
from tests.support import (
    write_part_file,
    settings,
    create_df_from_tuples,
    write_dataset,
)
from tunemart.dataset import Dataset
from tunemart.plans.staging import get_rejects_table
from tunemart.quality.sql import DUPLICATE_SONGPLAY_IDS
from tunemart.sources.delivery import event_feed
from tunemart.sources.sql import DELIVERED_EVENTS, REJECTED_RECORDS
from tunemart.streaming import loads, sql
from tunemart.streaming.dedup import deduplicate_stream
from tunemart.tables import USERS


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    """Return a dataset with the edge-case song catalogue and no events yet."""
    tables = {"staging_songs": odd_data.generate_dataset(seed=2)["staging_songs"]}
    return Dataset(spark, write_dataset(tmp_path / "input", tables))


@pytest.fixture
def run_with_a_crash(tmp_path):
    """Run a job on three input files, crashing between the second batch's write and its commit."""

    def run_job(job, table="staging_events"):
        def store_and_crash(batch_df, label):
            job.store(batch_df, label)
            raise InterruptedError("crash")

        rows = odd_data.generate_dataset(seed=2)[table]
        write_part_file(tmp_path / "input", table, rows[0::3])
        job.drain()
        write_part_file(tmp_path / "input", table, rows[1::3])
        with pytest.raises(StreamingQueryException, match="crash"):
            replace(job, store=store_and_crash).drain()
        write_part_file(tmp_path / "input", table, rows[2::3])
        job.drain()

    return run_job


def test_deduplicates_rows_only_when_all_columns_match(spark):
    string_pairs = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("", None),
        (None, ""),
        (None, None),
        ("-1", None),
    ]
    rows = [(*pair, value) for pair in string_pairs for value in (0.0, -0.0, None)]
    assert deduplicate_stream(
        create_df_from_tuples(spark, rows, "x", "y", "z")
    ).count() == 2 * len(string_pairs)


def test_event_stream_raises_when_input_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="staging_events.parquet"):
        Dataset(spark, str(tmp_path)).event_stream()
