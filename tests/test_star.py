"""Test the star schema transformations against hand-computed results."""

import hashlib
import math
from datetime import datetime

import pytest

from tests.support import (
    as_tuples,
    bag,
    create_events_df,
    make_play_event,
    settings,
    create_songs_df,
)
from tunemart.plans import star

NOVEMBER_2_MILLIS = 1_730_535_334_000


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles"])
def test_songplay_id_hashes_user_song_and_utc_timestamp(spark, zone):
    events = [
        make_play_event(user_id=7, ts=NOVEMBER_2_MILLIS + 700),
        make_play_event(user_id=7, ts=NOVEMBER_2_MILLIS, song="Unlisted"),
        make_play_event(user_id=None, ts=-1),
        make_play_event(user_id=None, ts=None, song=None),
    ]
    catalogue_df = create_songs_df(
        spark, [{"title": "Rain", "song_id": "S1"}, {"song_id": "S2"}]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        songplays = star.songplays(
            create_events_df(spark, events), catalogue_df
        ).collect()
    hash_inputs = [
        "7S12024-11-02 08:15:34.7",
        "72024-11-02 08:15:34",
        "S11969-12-31 23:59:59.999",
        "",
    ]
    assert sorted(row.songplay_id for row in songplays) == sorted(map(md5, hash_inputs))


def test_play_joins_to_every_catalogue_row_with_exact_title_match(spark):
    events = [
        make_play_event(),
        make_play_event(),
        make_play_event(song="rain"),
        make_play_event(page="Home"),
        make_play_event(page=None),
    ]
    catalogue = [
        {"title": "Rain", "song_id": song_id} for song_id in ("S1", "S1", "S2")
    ]
    songplays_df = star.songplays(
        create_events_df(spark, events), create_songs_df(spark, catalogue)
    )
    assert bag(songplays_df.select("song_id")) == {("S1",): 4, ("S2",): 2, (None,): 1}


def test_out_of_range_timestamps_become_null(spark):
    events_df = create_events_df(
        spark, [make_play_event(ts=2**63 - 1), make_play_event(ts=-(2**63))]
    )
    songplays_df = star.songplays(events_df, create_songs_df(spark, []))
    assert bag(songplays_df.select("songplay_id", "start_time")) == {
        (md5("1"), None): 2
    }


def test_match_recordings_selects_nearest_duration_within_one_second(spark):
    durations = {"far": 201.0, "near": 200.25, "other": 199.75, "endless": math.inf}
    catalogue = [
        {
            "title": "Rain",
            "artist_name": "Ana",
            "song_id": song_id,
            "duration": duration,
        }
        for song_id, duration in durations.items()
    ]
    expected = {200.0: "near", 202.0: "far", 202.01: None, math.inf: None}
    events_df = create_events_df(
        spark, [make_play_event(artist="Ana", length=length) for length in expected]
    )
    matched_df = star.match_recordings(events_df, create_songs_df(spark, catalogue))
    assert dict(as_tuples(matched_df.select("length", "song_id"))) == expected


def test_user_dimension_uses_latest_event_from_any_page(spark):
    events = [
        make_play_event(ts=5, level="free", first_name="Old"),
        make_play_event(ts=9, session_id=9, level="free", first_name="Tied"),
        make_play_event(ts=9, session_id=10, level="paid", page="Home"),
        make_play_event(ts=None, session_id=99, level="undated"),
        make_play_event(user_id=None),
    ]
    users_df = star.users(create_events_df(spark, events))
    assert as_tuples(users_df.select("user_id", "first_name", "level")) == [
        ("1", None, "paid")
    ]


def test_artist_dimension_uses_lexicographic_max_of_each_attribute(spark):
    catalogue = [
        {"artist_name": "Ana", "artist_latitude": "9.0", "artist_location": ""},
        {"artist_name": "ana", "artist_latitude": "10.0"},
    ]
    artists_df = star.artists(create_songs_df(spark, catalogue))
    assert as_tuples(artists_df) == [(None, "ana", "", "9.0", None)]


def test_time_dimension_uses_utc_iso_weeks_and_sunday_as_zero(spark):
    monday_millis = 1_735_516_800_000
    events_df = create_events_df(
        spark,
        [
            make_play_event(ts=ts)
            for ts in (monday_millis - 1, monday_millis, monday_millis, None, None)
        ],
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        actual = bag(star.build_time_dimension_from_events(events_df))
    assert actual == {
        (datetime(2024, 12, 29, 23, 59, 59, 999_000), 23, 29, 52, 12, 2024, "0"): 1,
        (datetime(2024, 12, 30), 0, 30, 1, 12, 2024, "1"): 1,
        (None,) * 7: 1,
    }
