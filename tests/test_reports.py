"""Test the optimized report queries against small, hand-computed cases."""

from datetime import date, datetime

import pytest

from tests.support import START_MILLIS, as_tuples, make_play_event, write_dataset
from tunemart.analytics import queries
from tunemart.functions.clock import DAY, SECOND


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given events and songs and collects its rows."""

    def run_report(job, events, songs=()) -> set[tuple]:
        folder = write_dataset(
            tmp_path, {"staging_events": events, "staging_songs": songs}
        )
        rows = as_tuples(job(spark, folder))
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_report


def october_date(day: int) -> date:
    return date(2024, 10, day)


def song_by(name: str) -> dict:
    song = {"song_id": f"S{name}", "artist_id": name, "artist_name": name}
    return song | {"title": "Rain", "duration": 100.0}


def make_artist_play(name: str, **columns) -> dict:
    return make_play_event(artist=name, length=100.0, **columns)


def test_top_songs_credits_each_title_match_and_deduplicates_plays(report):
    song_rows = [
        ("S1", "Rain", 1),
        ("S2", "Rain", 1),
        ("S2", "Snow", 2),
        ("S3", "Rain", 1),
    ]
    songs = [
        {"song_id": song_id, "title": title, "year": year}
        for song_id, title, year in song_rows
    ]
    # The first Snow play shares a user and timestamp with a Rain play, so their keys match for S2.
    events = [
        make_play_event(),
        make_play_event(),
        make_play_event(user_id=None),
        make_play_event(song="Snow"),
        make_play_event(song="Snow", user_id=2),
    ]
    assert report(queries.top_songs, events, songs) == {
        (1, "S2", "Snow", None, 3, 2),
        (2, "S1", "Rain", None, 2, 1),
        (3, "S3", "Rain", None, 2, 1),
    }


def test_previous_week_rank_is_tracked_outside_top_20_but_null_after_gap(report):
    names = [f"A{i:02d}" for i in range(1, 23)]
    events = [make_artist_play(name) for name in names] + [
        make_artist_play("A22", ts=START_MILLIS + 7 * DAY)
    ] * 2
    events.append(make_artist_play("A22", ts=START_MILLIS + 21 * DAY))
    assert report(queries.weekly_artist_chart, events, list(map(song_by, names))) == {
        *(
            (october_date(14), n + 1, name, name, 1, None, 0)
            for n, name in enumerate(names[:20])
        ),
        (october_date(21), 1, "A22", "A22", 2, 22, 1),
        (date(2024, 11, 4), 1, "A22", "A22", 1, None, 0),
    }


def test_peak_concurrency_includes_plays_spanning_midnight_and_excludes_ended_plays(
    report,
):
    intervals = [(-10, 14.5), (-10, 14.5), (-5, 5.0), (0, 9.0), (4, 1.0), (5, 1.0)]
    events = [
        make_play_event(ts=START_MILLIS + DAY + offset * SECOND, length=length)
        for offset, length in intervals
    ]
    assert report(queries.peak_concurrent_plays, events) == {
        (october_date(14), 2, 2, datetime(2024, 10, 14, 23, 59, 55)),
        (october_date(15), 3, 3, datetime(2024, 10, 15, 0, 0, 4)),
    }


def test_subscribers_are_counted_on_their_inactive_days(report):
    levels = ["free", "paid", "free", "paid"]
    events = [
        make_play_event(ts=START_MILLIS + n, level=level)
        for n, level in enumerate(levels)
    ]
    events += [
        make_play_event(user_id=2, level="PAID"),
        make_play_event(user_id=2, ts=START_MILLIS + 2 * DAY, level="free"),
    ]
    assert report(queries.subscribers_daily, events) == {
        (october_date(14), 1, 0, 1, 2, 1),
        (october_date(16), 1, 1, 0, 0, 0),
    }


def test_funnel_counts_only_stages_completed_in_order(report):
    events = [make_play_event(user_id=user, level="free") for user in (1, 2, 3, 4)]
    visits = [
        (1, "Upgrade", 0),
        (2, "Upgrade", 3),
        (3, "Upgrade", -1),
        (2, "SubmitUpgrade", 2),
    ]
    visits += [(1, "SubmitUpgrade", 7), (3, "SubmitUpgrade", 9)]
    events += [
        make_play_event(user_id=user, page=page, ts=START_MILLIS + offset * SECOND)
        for user, page, offset in visits
    ]
    assert report(queries.upgrade_funnel, events) == {
        (1, "free_play", 4, None, None),
        (2, "offer", 2, 0.5, 1.5),
        (3, "submit", 1, 0.5, 7.0),
        (4, "paid_play", 0, 0.0, None),
    }


def test_rolling_windows_span_exactly_7_and_28_calendar_days(report):
    visits = [(1, 0), (2, 6), (2, 7), (3, 27), (3, 28)]
    events = [
        make_play_event(user_id=user, ts=START_MILLIS + day * DAY)
        for user, day in visits
    ]
    assert report(queries.active_users_rolling, events) == {
        (october_date(14), 1, 1, 1, 1),
        (october_date(20), 1, 2, 2, 1),
        (october_date(21), 1, 1, 2, 0),
        (date(2024, 11, 10), 1, 1, 3, 1),
        (date(2024, 11, 11), 1, 1, 2, 0),
    }


def test_cube_distinguishes_null_values_from_subtotals(report):
    events = [
        make_play_event(level="free", gender="M", length=10.0),
        make_play_event(
            level=None, gender="F", length=float("inf"), ts=START_MILLIS + 1
        ),
    ]
    expected_by_level = [(0, "free", 1, 10), (0, None, 1, 0), (2, None, 2, 10)]
    assert report(queries.plays_cube, events) == {
        (
            4 * (month is None) + level_grouping_bit + (gender is None),
            month,
            level,
            gender,
            plays,
            1,
            seconds,
        )
        for month in (october_date(1), None)
        for gender in ("F", None)
        for level_grouping_bit, level, plays, seconds in expected_by_level
    }


def test_heavy_listener_skews_pro_rata_but_not_user_centric_payout(report):
    events = [
        make_artist_play("A", level="paid", ts=START_MILLIS + n) for n in (0, 0, 1, 2)
    ]
    events += [
        make_artist_play("?", level="paid", user_id=2),
        make_artist_play("A", level="free", user_id=3),
    ]
    assert report(queries.artist_payout_shares, events, [song_by("A")]) == {
        (october_date(1), "A", "A", 3, 1, 0.75, 0.5),
        (october_date(1), None, None, 1, 1, 0.25, 0.5),
    }


def test_account_sharing_requires_overlapping_plays_from_different_locations(report):
    intervals = [(1, "a", 0, 6), (1, "a", 2, 8), (1, "b", 4, 2.5), (1, "c", 6, 9)]
    intervals += [(2, "a", 0, 5), (2, "b", 5, 5)]
    events = [
        make_play_event(
            user_id=user,
            location=location,
            ts=START_MILLIS + offset * SECOND,
            length=float(length),
        )
        for user, location, offset, length in intervals
    ]
    first_overlap_at = datetime(2024, 10, 14, 0, 0, 4)
    assert report(queries.shared_accounts, events) == {(1, 6_000, 3, first_overlap_at)}
