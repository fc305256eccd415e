"""Tests for small-file compaction of the fact table's daily partitions."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
)
from tunemart.functions.clock import DAY
from tunemart.plans import queries, sql
from tunemart.plans.incremental import SONGPLAYS_BY_DAY, build_songplays_by_day
from tunemart.sources.sql import DELIVERED_EVENTS


@pytest.mark.parametrize("dataset", ["ordinary", "odd", "empty"])
def test_compaction_preserves_rows_and_writes_one_file_per_date(
    spark, datasets, dataset
):
    report = queries.songplays_compact(spark, datasets[dataset]).toArrow()
    counts_query = f"""SELECT start_time::date AS play_date, count(*) AS row_count,
                       count(DISTINCT songplay_id) AS songplay_ids
                FROM ({sql.FACTS}) GROUP BY ALL"""
    events_query = f"FROM staging_events UNION ALL {DELIVERED_EVENTS}"
    actual_counts = report.select(["play_date", "row_count", "songplay_ids"])
    assert_matches_sql(
        actual_counts,
        datasets[dataset],
        sql.over(events_query, "FROM staging_songs", counts_query),
    )
    for partition in report.to_pylist():
        assert (
            partition["files_before"]
            >= partition["loads"]
            >= partition["files_after"]
            == 1
        )
