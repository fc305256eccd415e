"""Warehouse jobs that each read a dataset folder and write to their own scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, regexp_extract

from tunemart.dataset import Dataset
from tunemart.functions.clock import SECOND, millis_to_timestamp, utc_date
from tunemart.operators.frames import rebalance_scan
from tunemart.operators.joins import lookup_join
from tunemart.plans import (
    changes,
    compaction,
    etl,
    history,
    incremental,
    layout,
    removal,
    staging,
    star,
)
from tunemart.plans.staging import Staged
from tunemart.plans.star import Rules
from tunemart.quality.audits import count_table_differences
from tunemart.session import run_concurrently
from tunemart.settings import Settings
from tunemart.sinks.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_warehouse,
)
from tunemart.sources.delivery import Feed, Field
from tunemart.sources.records import get_accepted_records
from tunemart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)

# Retention cutoff in epoch milliseconds. Users with no activity since then are not retained.
RETENTION_CUTOFF = int(datetime(2024, 12, 1, tzinfo=UTC).timestamp()) * SECOND

# Fields logged by newer clients that are not in the JSONPaths file.
NEWER_FIELDS = (
    Field("test_group", "string", "$['testGroup']"),
    Field("client_build", "int", "$['client']['build']"),
)


def load_staging_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered log lines into the typed events table using the JSONPaths file.

    Lines that aren't a single JSON object, or whose values don't match the schema, are
    quarantined. Returns the stored table.
    """
    warehouse = create_scratch_warehouse(spark)
    staging.load(warehouse, [Dataset(spark, folder).event_feed()])
    return warehouse.read(STAGING_EVENTS)


def load_staging_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered song files into the typed songs table, mapping JSON keys by name.

    Each file holds one record; invalid records are quarantined. Returns the stored table.
    """
    warehouse = create_scratch_warehouse(spark)
    staging.load(warehouse, [Dataset(spark, folder).song_feed()])
    return warehouse.read(STAGING_SONGS)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every delivered line and file that fails validation, so it can be fixed upstream.

    Returns the file path, line number, reason and raw text of each rejected record.
    """
    dataset = Dataset(spark, folder)
    return staging.validate(
        create_scratch_warehouse(spark), [dataset.event_feed(), dataset.song_feed()]
    )


def load_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivered log file atomically, so that a corrected file can be redelivered.

    Returns the ledger, with each file's blank and bad line counts and its load status.
    """
    warehouse = create_scratch_warehouse(spark)
    staging.append(warehouse, [Dataset(spark, folder).event_feed()], whole_files=True)
    return warehouse.read(staging.get_ledger_table(STAGING_EVENTS))


def staging_add_columns(
    spark: SparkSession, folder: str, fields: Sequence[Field] = NEWER_FIELDS
) -> DataFrame:
    """Evolve the populated events table's schema with ``fields``, then append the delivery.

    No existing file is rewritten. Returns the stored table, with nulls in the new columns for
    existing rows.
    """
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(STAGING_EVENTS, dataset.events())
    staging.append(warehouse, [dataset.event_feed().with_fields(fields)])
    return warehouse.read(STAGING_EVENTS)


def etl_json_to_star(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main ETL job: stage the raw JSON, then write the fact and dimension tables.

    Returns the stored facts, each with one value looked up from every stored dimension.
    """
    return etl.join_facts_to_dimensions(
        etl.load_and_transform(spark, _build_settings(spark, folder))
    )


def warehouse_full_run(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a warehouse, run the main ETL job, and validate the star schema's keys.

    Returns row counts for all seven tables, and key violation counts for the star tables.
    """
    return etl.run_full_pipeline(spark, _build_settings(spark, folder))


def fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table: plays joined to the catalogue, with a timestamp and surrogate key.

    Each play produces one row per exact title match, or one row with a null song if unmatched.
    """
    return create_scratch_warehouse(spark).replace(
        SONGPLAYS, _build_facts_from_staging(Dataset(spark, folder))
    )


def fact_songplays_strict_match(spark: SparkSession, folder: str) -> DataFrame:
    """Write a fact table with exactly one row per play, so reports don't overcount.

    Each play is matched on title and artist to the song closest in duration, within one second.
    """
    dataset = Dataset(spark, folder)
    facts = star.strict_songplays(dataset.events(), dataset.songs())
    return create_scratch_warehouse(spark).replace(SONGPLAYS, facts)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write the users dimension from each user's latest event, as names and levels can change."""
    return create_scratch_warehouse(spark).replace(
        USERS, star.users(Dataset(spark, folder).events())
    )


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the songs dimension with one row per catalogue row, keeping duplicate IDs."""
    return create_scratch_warehouse(spark).replace(
        SONGS, star.songs(Dataset(spark, folder).songs())
    )


def dim_songs_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Write a songs dimension deduplicated by primary key, keeping each song's latest release."""
    songs = star.unique_songs(Dataset(spark, folder).songs())
    return create_scratch_warehouse(spark).replace(SONGS, songs)


def dim_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Write the artists dimension with each attribute's maximum string value per artist_id."""
    return create_scratch_warehouse(spark).replace(
        ARTISTS, star.artists(Dataset(spark, folder).songs())
    )


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table, then a time dimension with the UTC date parts of each fact row."""
    warehouse = create_scratch_warehouse(spark)
    facts = warehouse.replace(
        SONGPLAYS.plain(), _build_facts_from_staging(Dataset(spark, folder))
    )
    return warehouse.replace(TIME, star.times(facts))


def dim_time_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Write a time dimension of distinct play timestamps, so joins to it don't fan out."""
    return create_scratch_warehouse(spark).replace(
        TIME, star.build_time_dimension_from_events(Dataset(spark, folder).events())
    )


def filter_page(spark: SparkSession, folder: str) -> DataFrame:
    """Filter events to song plays (first step of the fact table build)."""
    return star.plays(Dataset(spark, folder).events())


def epoch_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Convert epoch milliseconds to timestamps (second step of the fact table build)."""
    plays = filter_page(spark, folder)
    return plays.select(
        "user_id", "session_id", "ts", millis_to_timestamp("ts").alias("start_time")
    )


def title_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join plays to the catalogue on title (third step of the fact table build)."""
    plays = filter_page(spark, folder).select("user_id", "session_id", "ts", "song")
    return star.join_songs_by_title(plays, Dataset(spark, folder).songs())


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each surrogate key and its three hash inputs (last step of the fact table build)."""
    facts = _build_facts_from_staging(Dataset(spark, folder))
    return facts.select("songplay_id", "user_id", "song_id", "start_time")


def filter_known_users(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to events with a non-null user_id (first step of the users dimension build)."""
    return star.filter_signed_in_events(Dataset(spark, folder).events())


def latest_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's latest state, with the timestamp, session and item of its source event."""
    return star.get_latest_user_states(Dataset(spark, folder).events())


def distribution_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure bucket skew for each fact table key, to help choose a distribution key.

    Returns, per key, the row count of the largest of 64 buckets and its ratio to the mean.
    """
    keys = (SONGPLAYS.key, *SONGPLAYS.foreign_keys)
    return layout.measure_bucket_skew(
        _build_facts_from_staging(Dataset(spark, folder)), keys, buckets=64
    )


def songplays_interleaved_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Z-order the fact table by time, user, song and artist, for data skipping on any of them.

    Returns every stored row with ``file_no``, the number of the file that contains it.
    """
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(SONGPLAYS, _build_facts_from_staging(Dataset(spark, folder)))
    layout.write_z_ordered(warehouse, SONGPLAYS)
    clustered_facts = warehouse.read_stored(layout.get_z_ordered_table(SONGPLAYS))
    file_no = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return clustered_facts.select(*SONGPLAYS.names, file_no.alias("file_no"))


def songplays_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the denormalized fact table for analysts, partitioned by year and month."""
    dataset = Dataset(spark, folder)
    wide_facts = layout.build_wide_songplays(dataset.events(), dataset.songs())
    return create_scratch_warehouse(spark).replace(layout.WIDE_SONGPLAYS, wide_facts)


def songplays_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact and re-sort the small files left by daily loads in a date-partitioned fact table.

    Returns each partition's load, row and distinct key counts, and its file counts before and
    after compaction.
    """
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    daily_table = incremental.SONGPLAYS_BY_DAY
    warehouse.replace(
        daily_table,
        incremental.build_songplays_by_day(dataset.events(), dataset.songs()),
    )
    delivered_plays = materialize(
        star.plays(get_accepted_records(dataset.event_feed().parsed()))
    )
    compaction.append_loads(warehouse, delivered_plays, dataset.songs())
    stats_before = materialize(compaction.get_partition_stats(warehouse))
    compaction.compact(warehouse)

    lineage = delivered_plays.select(
        "ts", compaction.extract_load_name().alias("load")
    ).unionByName(star.plays(dataset.events()).select("ts"), allowMissingColumns=True)
    loads = lineage.select(utc_date("ts").alias("play_date"), "load").distinct()
    report = loads.groupBy("play_date").agg(count("*").alias("loads"))
    count_exprs = count("*").alias("row_count"), count_distinct("songplay_id").alias(
        "songplay_ids"
    )
    for metrics in (
        warehouse.read(daily_table).groupBy("play_date").agg(*count_exprs),
        stats_before.selectExpr("play_date", "files AS files_before"),
        compaction.get_partition_stats(warehouse).selectExpr(
            "play_date", "files AS files_after"
        ),
    ):
        report = lookup_join(report, metrics, ["play_date"], nulls_match=True)
    return report


def users_level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write each user's subscription level history (SCD Type 2) for point-in-time lookups."""
    periods = history.build_level_history(Dataset(spark, folder).events())
    return create_scratch_warehouse(spark).replace(history.LEVEL_HISTORY, periods)


def events_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write deduplicated staged events, so redeliveries and retries don't inflate the fact table.

    Returns one row per event, with its earliest timestamp and its number of ``copies``.
    """
    events = history.deduplicate_events(Dataset(spark, folder).events())
    return create_scratch_warehouse(spark).replace(history.CLEAN_EVENTS, events)


def _build_facts_from_staging(dataset: Dataset) -> DataFrame:
    return star.repairable_songplays(rebalance_scan(dataset.events()), dataset.songs())


def _build_settings(spark: SparkSession, folder: str) -> Settings:
    dataset = Dataset(spark, folder)
    return Settings(
        log_data=dataset.location("event_log_lines"),
        log_jsonpaths=dataset.location("log_jsonpaths"),
        song_data=dataset.location("song_files"),
        warehouse=create_scratch_folder(spark),
    )
