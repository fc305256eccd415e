"""Run each streaming job to completion on a dataset folder, using its own scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.dataset import Dataset
from tunemart.sinks.scratch import create_scratch_warehouse
from tunemart.sources.delivery import event_feed
from tunemart.streaming import aggregates, loads, sessions
from tunemart.tables import STAGING_EVENTS, USERS


def stream_load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream log lines into staging and return the rows with their file paths and line numbers."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    loads.load_events(
        warehouse, event_feed(dataset.log_line_stream(), dataset.path_file())
    ).drain()
    stored_df = warehouse.read_stored(loads.STREAMED_EVENTS)
    return stored_df.select("file_path", "line_no", *STAGING_EVENTS.names)


def stream_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table from the deduplicated event stream."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    loads.load_songplays(warehouse, dataset.event_stream(), dataset.songs()).drain()
    return warehouse.read(loads.STREAMED_SONGPLAYS)


def stream_play_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Join likes and dislikes, which have no song title, to the preceding play."""
    warehouse = create_scratch_warehouse(spark)
    loads.join_play_feedback(warehouse, Dataset(spark, folder).event_stream()).drain()
    return warehouse.read(loads.PLAY_FEEDBACK)


def stream_users_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the users dimension; return it with each user's latest timestamp and event count."""
    warehouse = create_scratch_warehouse(spark)
    aggregates.upsert_users(warehouse, Dataset(spark, folder).event_stream()).drain()
    stored_df = warehouse.read_stored(aggregates.STREAMED_USERS)
    return stored_df.select(*USERS.names, "last_ts", "events")


def stream_hourly_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Count events, plays and errors by hour and level, including all late events."""
    warehouse = create_scratch_warehouse(spark)
    aggregates.aggregate_hourly_traffic(
        warehouse, Dataset(spark, folder).event_stream()
    ).drain()
    return warehouse.read(aggregates.HOURLY_TRAFFIC)


def stream_trending_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten most played titles in each sliding 24-hour window."""
    warehouse = create_scratch_warehouse(spark)
    aggregates.rank_trending_titles(
        warehouse, Dataset(spark, folder).event_stream()
    ).drain()
    return warehouse.read(aggregates.TRENDING_TITLES)


def stream_duplicate_key_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the fact table's uniqueness check as a stream and return the duplicate keys found."""
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    aggregates.monitor_duplicate_keys(
        warehouse, dataset.event_stream(), dataset.songs()
    ).drain()
    return aggregates.read_key_violations(warehouse)


def stream_listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's plays by a 30-minute inactivity gap, as session IDs are reused."""
    warehouse = create_scratch_warehouse(spark)
    sessions.sessionize_plays(warehouse, Dataset(spark, folder).event_stream()).drain()
    return sessions.read_listening_sessions(warehouse)
