"""Gap-based sessionization in which arbitrarily late plays can extend or merge sessions.

Spark's ``session_window`` either drops late rows or emits all sessions in every batch, and shuffles
all of a user's plays to one task. This module stores session state in a changelog table instead:
each batch appends its new sessions and retracts the ones they supersede.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tunemart.functions.clock import MINUTE, millis_to_timestamp
from tunemart.functions.events import has_time
from tunemart.operators.joins import skewed_join
from tunemart.plans import star
from tunemart.sinks.warehouse import BATCH, Warehouse
from tunemart.streaming.job import StreamJob
from tunemart.tables import Table

SESSION_CHANGES = Table(
    "listening_session_changes",
    "user_id bigint, first_ts bigint, last_ts bigint, plays bigint",
    batched=True,
)


def sessionize_plays(
    warehouse: Warehouse, events_df: DataFrame, gap_ms: int = 30 * MINUTE
) -> StreamJob:
    """Build a job that sessionizes each user's plays, splitting on gaps longer than ``gap_ms``."""
    warehouse.create(SESSION_CHANGES)
    plays_df = star.plays(star.filter_signed_in_events(events_df)).filter(has_time())
    play_spans_df = plays_df.selectExpr(
        "user_id", "ts AS first_ts", "ts AS last_ts", "1 AS plays"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # A user's plays in the same ``gap_ms`` time bucket always share a session. Map-side
        # aggregation limits skew by reducing even the most active user to one row per bucket.
        spans_df = _aggregate_spans(
            batch_df.withColumn("part", expr(f"first_ts DIV {gap_ms}"))
        ).persist()
        try:
            prior_changes_df = warehouse.read_stored(SESSION_CHANGES).filter(
                col(BATCH) != label
            )
            adjacent_df = _find_adjacent_sessions(prior_changes_df, spans_df, gap_ms)
            merged_df = _merge_adjacent_spans(spans_df.unionByName(adjacent_df), gap_ms)
            retractions_df = adjacent_df.withColumn("plays", -col("plays"))
            warehouse.write_batch(
                SESSION_CHANGES, merged_df.unionByName(retractions_df), label
            )
        finally:
            spans_df.unpersist()

    return StreamJob(warehouse, "cut_sessions", play_spans_df, write_batch)


def read_listening_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the current sessions from the changelog written by ``sessionize_plays``."""
    return _get_current_sessions(warehouse.read(SESSION_CHANGES)).select(
        "user_id",
        millis_to_timestamp("first_ts").alias("started_at"),
        millis_to_timestamp("last_ts").alias("ended_at"),
        "plays",
    )


def _get_current_sessions(changes_df: DataFrame) -> DataFrame:
    net_plays_df = changes_df.groupBy("user_id", "first_ts", "last_ts").agg(
        F.sum("plays").alias("plays")
    )
    return net_plays_df.filter("plays > 0")


def _find_adjacent_sessions(
    changes_df: DataFrame, spans_df: DataFrame, gap_ms: int
) -> DataFrame:
    """Return current sessions within ``gap_ms`` of the time range of each user's new spans.

    The ``last_ts`` filter lets the scan skip older files using Parquet statistics.
    """
    cutoff_ts = spans_df.agg(F.min("first_ts") - gap_ms).first()[0]
    bounds_df = spans_df.groupBy("user_id").agg(
        F.min("first_ts").alias("new_from"), F.max("last_ts").alias("new_to")
    )
    recent_df = skewed_join(
        changes_df.filter(col("last_ts") >= cutoff_ts), bounds_df, ["user_id"], "inner"
    )
    return _get_current_sessions(
        recent_df.filter(f"greatest(new_from - last_ts, first_ts - new_to) <= {gap_ms}")
    )


def _merge_adjacent_spans(spans_df: DataFrame, gap_ms: int) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn("opens", col("first_ts") - prev_max_ts > gap_ms)
    return _aggregate_spans(
        flagged_df.withColumn("part", count_if("opens").over(user_window))
    )


def _aggregate_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate spans into one row per ``user_id`` and ``part``."""
    merged_df = spans_df.groupBy("user_id", "part").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("plays").alias("plays"),
    )
    return merged_df.drop("part")
