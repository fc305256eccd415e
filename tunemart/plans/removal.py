"""Delete warehouse rows to roll back corrupt files or erase users.

Both operations delete from staging in a single commit and then refresh the star schema, so the
result matches a full rebuild. If a job is interrupted, rerun it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunemart.operators.joins import semi_join
from tunemart.plans import etl, staging, star
from tunemart.plans.staging import Staged
from tunemart.plans.star import Rules
from tunemart.sinks.scratch import workspace
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import SONGPLAYS, STAGING_EVENTS, TIME, USERS

_EVENT_TABLES = (STAGING_EVENTS, SONGPLAYS, USERS, TIME)


def roll_back_files(
    warehouse: Warehouse, files: DataFrame, options: Rules = Rules()
) -> None:
    """Roll back the load of the log ``files`` (file_path), so corrected versions can be loaded.

    Identical events from other files are kept. Users revert to their latest remaining event.
    """
    _delete_and_refresh(warehouse, files.select("file_path"), options)


def erase_users(
    warehouse: Warehouse, users: DataFrame, options: Rules = Rules()
) -> list[str]:
    """Erase all events for ``users`` (user_id) from staging, the star schema and earlier builds.

    A run only deletes files it wrote itself. Returns the dropped folders from other runs, which
    must be deleted to complete the erasure. Rejected lines have no user_id and aren't searched.
    """
    _delete_and_refresh(warehouse, users.select(col("user_id").cast("bigint")), options)
    for table in _EVENT_TABLES:
        warehouse.drop_earlier_builds(table)
    return [folder for table in _EVENT_TABLES for folder in warehouse.leftovers(table)]


def find_files_with_rejects(warehouse: Warehouse) -> DataFrame:
    """Return the loaded log files that have at least one rejected line."""
    ledger = warehouse.read(staging.get_ledger_table(STAGING_EVENTS))
    return ledger.filter("loaded AND bad_lines > 0").select("file_path")


def get_events_from_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return the staged events loaded from the log ``files`` (file_path)."""
    # This predicate is pushed down to Parquet to skip rows staged without a source file.
    events = Staged.stored(warehouse, STAGING_EVENTS).rows.filter(
        "file_path IS NOT NULL"
    )
    return semi_join(events, files, ["file_path"])


def find_inactive_users(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Return users whose latest ``ts`` is positive and before ``cutoff_ms`` (epoch millis)."""
    last_seen = (
        star.filter_signed_in_events(events)
        .groupBy("user_id")
        .agg(F.max("ts").alias("ts"))
    )
    return last_seen.filter(col("ts").between(1, cutoff_ms - 1)).select("user_id")


def _delete_and_refresh(warehouse: Warehouse, keys: DataFrame, options: Rules) -> None:
    with workspace(warehouse.spark) as scratch:
        # Materialize the keys so their size is known and a small key set doesn't shuffle staging.
        staging.delete_by_keys(warehouse, STAGING_EVENTS, scratch.store(keys))
    etl.refresh_star(warehouse, options)
