"""Tables that refine the staged events: the events without repeats, and level histories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tunemart.functions.clock import millis_to_timestamp
from tunemart.functions.events import has_time
from tunemart.operators.ranking import max_row_per_key
from tunemart.operators.sequences import SequencePartitioner
from tunemart.sinks.scratch import materialize
from tunemart.tables import STAGING_EVENTS, Table

CLEAN_EVENTS = Table("clean_events", f"{STAGING_EVENTS.columns}, copies bigint")

LEVEL_HISTORY = Table(
    "users_level_history",
    """user_id bigint, version int, level string, valid_from timestamp, valid_to timestamp,
       is_current boolean""",
    sort_by=("user_id", "version"),
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Each event once, at its earliest time, with the number of ``copies`` that were staged.

    A retry differs from its original only in ``ts``. That proves nothing for an event without a
    place in a session, so there ``ts`` must be equal too.

    Few events repeat, so they are shuffled before they are grouped. Grouping them first would
    save nothing, and would hold a whole split of the input in memory, uncompressed.
    """
    unplaced = col("session_id").isNull() | col("item_in_session").isNull()
    identity = [name for name in STAGING_EVENTS.names if name != "ts"]
    # Doubles are normalised for grouping, so rows placed by them would be shuffled again.
    placement = [name for name in identity if STAGING_EVENTS.types[name] != "double"]
    return (
        events.withColumn("_unplaced_ts", when(unplaced, col("ts")))
        .repartition(*placement, "_unplaced_ts")
        .groupBy(*identity, "_unplaced_ts")
        .agg(F.min("ts").alias("ts"), count("*").alias("copies"))
        .select(*CLEAN_EVENTS.names)
    )


def filter_level_events(events: DataFrame) -> DataFrame:
    """The events that tell a known user's level at a known time."""
    return events.filter(has_time()).dropna(subset=["user_id", "level"])


def detect_level_changes(events: DataFrame) -> DataFrame:
    """Each user's first ``level`` and every change of it: its ``ts``, ``version`` and ``next``.

    Of several readings at one time, that of the latest item of the latest session counts.
    """
    precedence = ["session_id", "item_in_session", "level"]
    readings = filter_level_events(events).select("user_id", "ts", *precedence)
    timelines = SequencePartitioner.of(readings, ["user_id"], ["ts"])
    settled = max_row_per_key(
        timelines.gathered(readings), ["user_id", "ts"], precedence
    )
    changes = materialize(
        timelines.with_previous(settled.select("user_id", "ts", "level"), ["level"])
        .filter("level IS DISTINCT FROM previous.level")
        .drop("previous")
    )
    numbered = timelines.with_running_sum(changes, "version", lit(1))
    return timelines.with_next(numbered, ["ts", "level"])


def build_level_history(events: DataFrame) -> DataFrame:
    """Each user's subscription level as gapless periods of validity (a type 2 dimension)."""
    return detect_level_changes(events).select(
        "user_id",
        col("version").cast("int"),
        "level",
        millis_to_timestamp("ts").alias("valid_from"),
        millis_to_timestamp("next.ts").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
