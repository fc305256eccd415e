"""Test the data quality checks on a valid star schema and on deliberately corrupted copies."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    START_MILLIS,
    as_tuples,
    create_events_df,
    make_play_event,
    create_songs_df,
)
from tunemart.functions.clock import DAY
from tunemart.plans import star
from tunemart.quality import constraints
from tunemart.quality.staged import check_daily_volumes
from tunemart.sinks.scratch import materialize_concurrently
from tunemart.tables import SONGS, STAR_TABLES


@pytest.fixture(scope="module")
def sound(spark):
    catalogue_df = create_songs_df(
        spark, [{"title": "Rain", "song_id": "S1", "artist_id": ""}]
    )
    tables = star.build_unconstrained_star(
        create_events_df(spark, [make_play_event()]), catalogue_df
    )
    return dict(zip(tables, materialize_concurrently(*tables.values())))


def collect_failed_checks(tables) -> set[tuple]:
    report_df = constraints.unpivot_key_summary(constraints.summarize_keys(tables))
    return set(as_tuples(report_df.filter("NOT passed").drop("passed")))


def songs(spark, *rows):
    return star.songs(
        create_songs_df(
            spark, [{"song_id": song_id, "year": year} for song_id, year in rows]
        )
    )


def test_valid_star_schema_passes_key_checks(sound):
    assert collect_failed_checks(sound) == set()


@pytest.mark.parametrize("table", STAR_TABLES, ids=lambda table: table.name)
def test_counts_duplicate_and_null_keys(sound, table):
    valid_df = sound[table]
    null_key_df = valid_df.withColumn(table.key, lit(None))
    invalid_df = (
        valid_df.union(valid_df)
        .union(valid_df)
        .union(null_key_df)
        .union(null_key_df)
        .union(null_key_df)
    )
    assert collect_failed_checks({table: invalid_df}) == {
        (table.name, "id uniqueness", 2),
        (table.name, "id not null", 3),
    }


def test_volume_check_flags_missing_day_and_spike(spark):
    days = [*range(8), 9, 9, 9, 10]
    volumes_df = check_daily_volumes(
        create_events_df(
            spark, [make_play_event(ts=START_MILLIS + day * DAY) for day in days]
        )
    )
    assert set(as_tuples(volumes_df.filter("NOT passed"))) == {
        (date(2024, 10, 22), 0, 1.0, False),
        (date(2024, 10, 23), 3, 1.0, False),
    }
