"""Incremental loads into the star schema. Each job is safe to rerun, including after a failure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, unix_millis

from tunemart.functions.clock import utc_date
from tunemart.operators.days import build_day_filter
from tunemart.operators.frames import upsert, with_action
from tunemart.operators.joins import (
    broadcast_if_small,
    lookup_join,
    anti_join_history,
    semi_join,
    anti_join,
)
from tunemart.operators.ranking import max_row_per_key, min_row_per_key, max_per_key
from tunemart.plans import star
from tunemart.plans.staging import Growth
from tunemart.sinks.scratch import materialize, materialize_concurrently, workspace
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
    Table,
)

SONGPLAYS_BY_DAY = SONGPLAYS.plain(
    name="songplays_by_day",
    columns=f"{SONGPLAYS.columns}, play_date date",
    distribute_by=None,
    partition_by=("play_date",),
)

_SONG_LOOKUP_COLUMNS = ("title", "song_id", "artist_id")


def merged_users(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Merge events into the users dimension. Late-arriving events never overwrite newer state."""
    incoming = star.extract_user_states(events).withColumn(
        "user_id", col("user_id").cast("string")
    )
    return max_row_per_key(
        stored.unionByName(incoming), ["user_id"], star.USER_RECENCY_COLUMNS
    )


def merged_artists(stored: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Merge catalogue rows into the artists dimension. The result matches a full rebuild."""
    combined = stored.unionByName(star.artists(catalogue))
    return max_per_key(
        combined, "artist_id", {name: name for name in star.ARTIST_ATTRIBUTES}
    )


def insert_new_times(warehouse: Warehouse, times: DataFrame) -> None:
    """Append the ``times`` missing from the time dimension, scanning only the days they cover.

    ``times`` must already be deduplicated.
    """
    with workspace(warehouse.spark) as work:
        times = work.store(times)
        stored = warehouse.read(TIME).filter(build_day_filter(times, TIME.key))
        new_times = lookup_join(
            times, stored.select(TIME.key), [TIME.key], "left_anti", nulls_match=True
        )
        warehouse.append(TIME, new_times)


def extend_facts(warehouse: Warehouse, events: Growth, catalogue: Growth) -> None:
    """Incrementally update ``songplays`` to match a full rebuild from the old and new staging rows.

    Only the partition of unmatched plays (``was_unlisted``) is rewritten. Everything else is
    appended: the new plays, and an extra row for each old play whose title gained another
    catalogue entry.
    """
    new_facts = star.repairable_songplays(
        events.new, catalogue.old.unionByName(catalogue.new)
    )
    with workspace(warehouse.spark) as work:
        new_songs = work.store(catalogue.new.select(*_SONG_LOOKUP_COLUMNS))
        if not new_songs.isEmpty():
            backfill_songs(warehouse, new_songs)
            existing_matches = semi_join(catalogue.old, new_songs, ["title"])
            same_title_songs = work.store(
                semi_join(new_songs, existing_matches, ["title"])
            )
            matched_plays = lookup_join(
                star.plays(events.old), same_title_songs, star.TITLE_JOIN_KEYS, "inner"
            )
            new_facts = new_facts.unionByName(
                star.fact_rows(matched_plays), allowMissingColumns=True
            )
        warehouse.append(SONGPLAYS, new_facts)


def upsert_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert ``users`` from incoming events; return its rows with ``last_ts`` and ``action``."""
    merged = merged_users(warehouse.read_stored(USERS), events)
    return _publish_merge(warehouse, USERS, merged).select(
        *USERS.names, "last_ts", "action"
    )


def upsert_songs(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Upsert ``songs`` from incoming catalogue rows; return its rows with an ``action``."""
    merged = upsert(warehouse.read(SONGS), star.unique_songs(catalogue), ["song_id"])
    return _publish_merge(warehouse, SONGS, merged)


def upsert_artists(warehouse: Warehouse, catalogue: DataFrame) -> DataFrame:
    """Upsert ``artists`` from incoming catalogue rows; return its rows with an ``action``."""
    return _publish_merge(
        warehouse, ARTISTS, merged_artists(warehouse.read(ARTISTS), catalogue)
    )


def _publish_merge(warehouse: Warehouse, table: Table, merged: DataFrame) -> DataFrame:
    before = warehouse.read(table)
    warehouse.replace(table, merged)
    return with_action(warehouse.read_stored(table), before, table.key)


def insert_new_plays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Append one row to ``songplays`` for each incoming play key that is not already present.

    In a bucketed warehouse, the existing keys are not shuffled. Start times are inserted into
    ``time`` first, so a failure never leaves a fact without its time dimension row. Returns the
    inserted rows.
    """
    incoming = star.repairable_songplays(events, catalogue)
    key, *attributes = incoming.columns
    candidates = materialize(min_row_per_key(incoming, [key], attributes), compact=True)
    new_facts = materialize(filter_new_facts(warehouse, candidates), compact=True)
    insert_new_times(warehouse, star.build_time_dimension(new_facts))
    # Clear the stamp so that the table is no longer treated as derived from the staging tables.
    with warehouse.updating(SONGPLAYS):
        warehouse.append(SONGPLAYS, new_facts)
    return new_facts.select(*SONGPLAYS.names)


def filter_new_facts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return the ``facts`` whose key is not yet in ``songplays``."""
    existing_keys = warehouse.read(SONGPLAYS).select(SONGPLAYS.key).distinct()
    return lookup_join(facts, existing_keys, existing_keys.columns, "left_anti")


def backfill_songs(warehouse: Warehouse, new_songs: DataFrame) -> DataFrame:
    """Backfill song and artist IDs for stored plays whose ``unlisted_title`` is in ``new_songs``.

    Only the ``was_unlisted`` partition is read and overwritten. Backfilled rows stay in it until
    the next full rebuild, so a single write is enough and a rerun is a no-op. Returns one row per
    backfilled play and song, with its old and new keys.
    """
    unlisted = warehouse.read_stored(SONGPLAYS).filter("was_unlisted")
    join_keys = {"unlisted_title": "title"}
    plays = unlisted.drop(*_SONG_LOOKUP_COLUMNS).withColumns(
        {"old_songplay_id": col("songplay_id"), "ts": unix_millis("start_time")}
    )
    matched_plays = lookup_join(
        plays, new_songs.select(*_SONG_LOOKUP_COLUMNS), join_keys, "inner"
    )
    backfilled = materialize(
        star.fact_rows(matched_plays, "was_unlisted", "old_songplay_id")
    )
    if not backfilled.isEmpty():
        unchanged = anti_join(unlisted, new_songs, join_keys)
        merged = unchanged.unionByName(backfilled, allowMissingColumns=True)
        with warehouse.updating(SONGPLAYS):
            warehouse.replace_partitions(SONGPLAYS, merged)
    play_cols = ("start_time", "user_id", "session_id")
    return backfilled.select(
        "old_songplay_id", "songplay_id", *play_cols, "song_id", "artist_id"
    )


def build_songplays_by_day(
    events: DataFrame, catalogue: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the fact table with its UTC ``play_date`` partition column and any ``extra_cols``."""
    return star.fact_rows(
        star.join_songs_by_title(_get_plays_with_date(events), catalogue),
        "play_date",
        *extra_cols,
    )


def reload_days(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Rebuild the ``songplays_by_day`` partitions that have ``incoming`` plays not yet in staging.

    ``events`` must contain all plays from earlier deliveries. Returns each partition date with its
    row counts before and after, and whether it was rewritten.
    """

    def count_rows_by_day(alias: str) -> DataFrame:
        return (
            warehouse.read(SONGPLAYS_BY_DAY)
            .groupBy("play_date")
            .agg(count("*").alias(alias))
        )

    staged = filter_plays_to_delivered_days(events, incoming)
    new_plays, counts_before = materialize_concurrently(
        anti_join_history(_get_plays_with_date(incoming), staged, STAGING_EVENTS.names),
        count_rows_by_day("rows_before"),
    )
    affected_dates = broadcast_if_small(
        new_plays.select("play_date", lit(True).alias("rewritten")).distinct()
    )
    existing_plays = lookup_join(
        staged, affected_dates, ["play_date"], "left_semi", nulls_match=True
    )
    warehouse.replace_partitions(
        SONGPLAYS_BY_DAY,
        build_songplays_by_day(existing_plays.unionByName(new_plays), catalogue),
    )

    report = count_rows_by_day("rows_after")
    for lookup in (counts_before, affected_dates):
        report = lookup_join(report, lookup, ["play_date"], nulls_match=True)
    filled = report.fillna({"rows_before": 0, "rewritten": False})
    return filled.select("play_date", "rows_before", "rows_after", "rewritten")


def filter_plays_to_delivered_days(events: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return plays with ``play_date``, pushing down a filter on the dates of ``incoming`` plays."""
    return _get_plays_with_date(events).filter(
        build_day_filter(star.plays(incoming), "ts")
    )


def _get_plays_with_date(events: DataFrame) -> DataFrame:
    return star.plays(events).withColumn("play_date", utc_date("ts"))
