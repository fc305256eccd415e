"""Tests for table state after incremental merges, including interrupted runs and reruns."""

import pytest

from tests.support import (
    START_MILLIS,
    create_events_df,
    get_final_plan,
    make_play_event,
    settings,
)
from tunemart.dataset import Dataset
from tunemart.functions.clock import DAY
from tunemart.operators.days import build_day_filter
from tunemart.plans import incremental, sql
from tunemart.plans.incremental import SONGPLAYS_BY_DAY
from tunemart.quality.constraints import check_star_foreign_keys
from tunemart.sinks.scratch import materialize
from tunemart.tables import ARTISTS, SONGS, USERS


@pytest.fixture(scope="module")
def staged(spark, odd):
    dataset = Dataset(spark, odd)
    return {"events": dataset.events(), "catalogue": dataset.songs()}


@pytest.fixture(scope="module")
def delivered(spark, odd):
    dataset = Dataset(spark, odd)
    feeds = {"events": dataset.event_feed(), "catalogue": dataset.song_feed()}
    return {name: materialize(feed.rows()) for name, feed in feeds.items()}


def test_reload_pushes_down_filter_for_incoming_days(spark, staged):
    incoming_df = create_events_df(
        spark, [make_play_event(ts=START_MILLIS + 5), make_play_event(ts=None)]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(
            incremental.filter_plays_to_delivered_days(staged["events"], incoming_df)
        )
    pushed_filters = plan.partition("PushedFilters")[2]
    assert (
        f"LessThan(ts,{START_MILLIS + DAY})" in pushed_filters
        and "IsNull(ts)" in pushed_filters
    )


@pytest.mark.parametrize("n_days", [3, 100, 3_000])
def test_day_filter_matches_all_non_contiguous_days(spark, n_days):
    sparse_days_df = spark.range(n_days).selectExpr(f"id * id * {DAY} - 5 AS ts")
    df = sparse_days_df.union(spark.sql(f"VALUES (NULL), ({2**63 - 1})"))
    assert df.filter(build_day_filter(df, "ts")).count() == n_days + 2
