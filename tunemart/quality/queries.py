"""Entry points that run data quality checks, audits and profiling on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.dataset import Dataset
from tunemart.operators.frames import rebalance_scan
from tunemart.plans import star
from tunemart.quality import audits, constraints, deliveries, staged
from tunemart.sinks.scratch import materialize_concurrently, create_scratch_warehouse
from tunemart.sources.records import get_accepted_records
from tunemart.tables import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
)


def quality_check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unconstrained star schema, then run and log its ten primary key checks.

    Parquet does not enforce keys, so each one is checked for duplicates and nulls. Returns every
    check with its violation count; violations do not fail the job.
    """
    dataset = Dataset(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    events = dataset.events()
    catalogue = dataset.songs()
    warehouse.replace_each(
        {
            SONGPLAYS.plain(): star.songplays(rebalance_scan(events), catalogue),
            USERS: star.users(events),
            SONGS: star.songs(catalogue),
            ARTISTS: star.artists(catalogue),
        }
    )
    warehouse.replace(TIME, star.times(warehouse.read(SONGPLAYS)))
    return constraints.unpivot_key_summary(
        constraints.check_star_primary_keys(warehouse)
    )


def check_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten primary key checks on the main job's star schema without writing it."""
    tables = _build_star_from_staging(spark, folder) | {
        TIME: star.build_time_dimension_from_events(Dataset(spark, folder).events())
    }
    return constraints.unpivot_key_summary(constraints.summarize_keys(tables))


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List the keys that would be duplicated by appending the incoming batch to the star schema.

    This simulates a second insert-only run. Returns the table, key value and row count for each
    duplicate key.
    """
    existing_tables = _build_star_from_staging(spark, folder)
    incoming_tables = star.build_unconstrained_star(*_load_delivery(spark, folder))
    return constraints.find_all_duplicate_keys(
        {
            table: df.unionByName(incoming_tables[table])
            for table, df in existing_tables.items()
        }
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Check incoming facts and songs against the existing dimensions before appending.

    Returns the counts of checked rows, orphan rows and orphan values for each of the five
    foreign keys.
    """
    events, catalogue = _load_delivery(spark, folder)
    child_tables = {
        SONGPLAYS: star.songplays(events, catalogue),
        SONGS: star.songs(catalogue),
    }
    parent_tables = _build_star_from_staging(spark, folder) | {
        TIME: star.build_time_dimension_from_events(Dataset(spark, folder).events())
    }
    return constraints.build_foreign_key_report(child_tables, parent_tables)


def star_key_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema with primary keys enforced, and quarantine violating rows.

    Returns per-table counts of rows published, dropped as exact duplicates, quarantined for
    conflicting attributes and quarantined for a null key.
    """
    return constraints.publish_with_key_constraints(
        create_scratch_warehouse(spark), _build_star_from_staging(spark, folder)
    )


def staging_event_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of seven validation rules in the staged events before the transforms run.

    The rules require a unique position within the session, a timestamp, a session, a user ID when
    logged in, a title and a length for plays, and a known subscription level.
    """
    return staged.check_event_rules(Dataset(spark, folder).events())


def daily_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days below half or above twice the baseline volume to catch lost or duplicate batches.

    Returns each date's event count and its baseline: that weekday's mean over the prior four weeks.
    """
    return staged.check_daily_volumes(Dataset(spark, folder).events())


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every staging column to detect drift in the source data.

    Returns null and exact distinct counts, plus empty counts and max byte length or numeric range.
    """
    dataset = Dataset(spark, folder)
    return staged.profile_columns(
        {STAGING_EVENTS: dataset.events(), STAGING_SONGS: dataset.songs()}
    )


def session_item_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Detect missing events from gaps in each session's item numbers; returns one row per gap."""
    return staged.find_item_gaps(Dataset(spark, folder).events())


def log_key_drift(spark: SparkSession, folder: str) -> DataFrame:
    """List keys and value types in the incoming logs, flagging any not in the JSONPaths file.

    Clients add keys, rename them and change their types without notice. Returns each key and type
    with its line count, file count and first file.
    """
    dataset = Dataset(spark, folder)
    return deliveries.detect_schema_drift(dataset.log_lines(), dataset.path_file())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many days late events arrive, which determines the lookback window for reloads.

    Returns event and play counts by delivery date (parsed from the file path) and days late.
    """
    return deliveries.count_late_arrivals(
        get_accepted_records(Dataset(spark, folder).event_feed().parsed())
    )


def songplay_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find fact keys shared by distinct plays; exact duplicates do not count as collisions.

    The key hashes only user, song and timestamp. Returns each colliding key with its fact row
    count and its counts of distinct events, titles and sessions.
    """
    dataset = Dataset(spark, folder)
    return audits.find_key_collisions(dataset.events(), dataset.songs())


def artist_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List artists whose catalogue records conflict on name, location or coordinates.

    ``blended`` indicates whether the artist's dimension row combines values from multiple records.
    """
    return audits.find_artist_conflicts(Dataset(spark, folder).songs())


def title_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate catalogue titles and the number of extra fact rows each one produces."""
    dataset = Dataset(spark, folder)
    return audits.find_title_fanout(dataset.events(), dataset.songs())


def fact_reconciliation_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile staged plays with fact rows by day and report the song match rate."""
    dataset = Dataset(spark, folder)
    return audits.reconcile_daily_plays(dataset.events(), dataset.songs())


def _build_star_from_staging(
    spark: SparkSession, folder: str
) -> dict[Table, DataFrame]:
    dataset = Dataset(spark, folder)
    return star.build_unconstrained_star(dataset.events(), dataset.songs())


def _load_delivery(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Materialize the incoming events and songs so they are parsed once for all derived tables."""
    dataset = Dataset(spark, folder)
    return materialize_concurrently(
        dataset.event_feed().rows(), dataset.song_feed().rows()
    )
