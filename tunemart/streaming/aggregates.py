"""Streaming aggregations that incrementally maintain warehouse tables.

Each job aggregates map-side before updating state and emits running totals rather than deltas.
Counts per key only increase, so the row with the highest count is the latest and batch writes are
idempotent.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, struct, window

from tunemart.functions.clock import HOUR, millis_to_timestamp, period_number
from tunemart.functions.events import has_time, is_error, is_play, played_seconds
from tunemart.operators.ranking import max_row_per_key, max_per_key, top_n_per_key
from tunemart.plans import star
from tunemart.quality.constraints import find_duplicate_keys
from tunemart.sinks.warehouse import Warehouse
from tunemart.streaming.job import IntermediateStream, StreamJob
from tunemart.tables import USERS, Table

STREAMED_USERS = replace(USERS, bookkeeping=f"{USERS.bookkeeping}, events bigint")
USER_CHANGES = replace(STREAMED_USERS, name="user_changes", batched=True)

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    """hour_start timestamp, level string, events bigint, plays bigint, errors bigint,
       seconds double""",
)

TRENDING_TITLES = Table(
    "trending_titles", "window_start timestamp, place int, song string, plays bigint"
)

KEY_VIOLATIONS = Table(
    "songplay_key_violations", "songplay_id string, n bigint", batched=True
)


def upsert_users(
    warehouse: Warehouse, events_df: DataFrame, compaction_ratio: float = 0.25
) -> StreamJob:
    """Upsert each user's latest state into ``users`` by event time, regardless of arrival order.

    Each micro-batch writes only the changed users to ``user_changes``. That table is compacted into
    ``users`` when it reaches ``compaction_ratio`` times the size of ``users``, and after a drain,
    keeping the cost proportional to the changes. Use ``read_current_users`` for up-to-date results
    between compactions.
    """
    warehouse.create(STREAMED_USERS)
    warehouse.create(USER_CHANGES)
    latest_users_df = (
        star.extract_user_states(events_df)
        .groupBy("user_id")
        .agg(
            F.max(struct(*star.USER_RECENCY_COLUMNS)).alias("state"),
            count("*").alias("events"),
        )
        .select(col("user_id").cast("string"), "state.*", "events")
    )

    def compact_changes() -> None:
        changes_df = warehouse.read_stored(USER_CHANGES)
        if not changes_df.isEmpty():
            replacements = {
                STREAMED_USERS: read_current_users(warehouse),
                USER_CHANGES: changes_df.limit(0),
            }
            warehouse.replace_together(replacements)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.write_batch(USER_CHANGES, batch_df, batch_label)
        if (
            warehouse.read(USER_CHANGES).count()
            >= compaction_ratio * warehouse.read(STREAMED_USERS).count()
        ):
            compact_changes()

    return StreamJob(
        warehouse,
        "upsert_users",
        latest_users_df,
        write_batch,
        "update",
        settle=compact_changes,
    )


def read_current_users(warehouse: Warehouse) -> DataFrame:
    """Return users as of the last ``upsert_users`` micro-batch, including metadata columns."""
    changes_df = warehouse.read_stored(USER_CHANGES).select(
        *STREAMED_USERS.stored_types
    )
    combined_df = warehouse.read_stored(STREAMED_USERS).unionByName(changes_df)
    return max_row_per_key(combined_df, ["user_id"], ["events"])


def aggregate_hourly_traffic(warehouse: Warehouse, events_df: DataFrame) -> StreamJob:
    """Maintain ``hourly_traffic``: events, plays, errors and seconds per UTC hour and level."""
    hour_start = millis_to_timestamp(period_number("ts", HOUR) * HOUR).alias(
        "hour_start"
    )
    totals_df = (
        events_df.filter(has_time())
        .groupBy(hour_start, "level")
        .agg(
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_if(is_error()).alias("errors"),
            F.sum(played_seconds()).alias("seconds"),
        )
    )
    warehouse.create(HOURLY_TRAFFIC)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        combined_df = warehouse.read(HOURLY_TRAFFIC).unionByName(batch_df)
        latest_df = max_row_per_key(combined_df, ["hour_start", "level"], ["events"])
        warehouse.replace(HOURLY_TRAFFIC, latest_df)

    return StreamJob(
        warehouse, "upsert_hourly_traffic", totals_df, write_batch, "update"
    )


def rank_trending_titles(
    warehouse: Warehouse, events_df: DataFrame, top_n: int = 10
) -> StreamJob:
    """Maintain ``trending_titles``: the most played titles per 24-hour window, sliding by 6 hours.

    A title can only enter the top N in a micro-batch that increases its count, so the new ranking
    can be computed from the stored ranking and the batch's counts.
    """
    warehouse.create(TRENDING_TITLES)
    plays_df = star.plays(events_df).filter(has_time()).dropna(subset=["song"])
    window_start = window(millis_to_timestamp("ts"), "24 hours", "6 hours")[
        "start"
    ].alias("window_start")
    play_counts_df = (
        plays_df.select(window_start, "song")
        .groupBy("window_start", "song")
        .agg(count("*").alias("plays"))
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        candidates_df = (
            warehouse.read(TRENDING_TITLES).drop("place").unionByName(batch_df)
        )
        latest_df = max_row_per_key(candidates_df, ["window_start", "song"], ["plays"])
        top_titles_df = top_n_per_key(
            latest_df, ["window_start"], [desc("plays"), "song"], top_n
        )
        warehouse.replace(TRENDING_TITLES, top_titles_df)

    return StreamJob(warehouse, "chart_titles", play_counts_df, write_batch, "update")


def monitor_duplicate_keys(
    warehouse: Warehouse, events_df: DataFrame, catalogue_df: DataFrame
) -> StreamJob:
    """Record the duplicate keys updated by each micro-batch in ``songplay_key_violations``.

    The table grows with the fact table, so each batch appends to it instead of overwriting it.
    """
    warehouse.create(KEY_VIOLATIONS)
    key_stream = IntermediateStream(
        warehouse,
        "fact_keys",
        star.songplays(events_df, catalogue_df).select("songplay_id"),
    )
    duplicates_df = find_duplicate_keys(key_stream.relayed(), "songplay_id")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        warehouse.write_batch(KEY_VIOLATIONS, batch_df, batch_label)

    return StreamJob(
        warehouse, "monitor_keys", duplicates_df, write_batch, "update", key_stream
    )


def read_key_violations(warehouse: Warehouse) -> DataFrame:
    """Return the latest count for each songplay_id flagged by ``monitor_duplicate_keys``."""
    return max_per_key(warehouse.read(KEY_VIOLATIONS), "songplay_id", {"n": "n"})
