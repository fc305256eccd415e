"""Subscription analytics: artist revenue shares and shared account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tunemart.functions import clock
from tunemart.functions.events import has_time
from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.operators.sequences import SequencePartitioner
from tunemart.plans import star
from tunemart.sinks.scratch import materialize, workspace


def compute_payout_shares(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each artist's share of paid plays per UTC month under two payout models.

    ``pooled_share`` (pro rata) weights all plays equally. ``subscriber_share`` (user-centric)
    splits each subscriber's fee across their own plays, so all subscribers have equal weight.
    Plays are deduplicated. Unmatched plays form the unclaimed share, a row with a null artist.
    """
    has_valid_ts = has_time() & clock.millis_to_timestamp("ts").isNotNull()
    paid_plays = star.filter_signed_in_events(star.plays(events)).filter(
        has_valid_ts & (col("level") == "paid")
    )
    dedup_columns = (
        "user_id",
        "ts",
        "song_id",
        "artist_id",
        "session_id",
        "location",
        "user_agent",
    )
    user_artist_plays = materialize(
        star.match_recordings(paid_plays, catalogue)
        .select(*dedup_columns)
        .distinct()
        .groupBy(clock.month_start("ts").alias("month_start"), "user_id", "artist_id")
        .agg(count("*").alias("plays"))
    )
    subscriber_totals = user_artist_plays.groupBy("month_start", "user_id").agg(
        F.sum("plays").alias("own")
    )
    monthly_totals = subscriber_totals.groupBy("month_start").agg(
        F.sum("own").alias("all_plays"), count("*").alias("subscribers")
    )
    artist_totals = (
        skewed_join(user_artist_plays, subscriber_totals, ["month_start", "user_id"])
        .groupBy("month_start", "artist_id")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            expr("sum(plays / own)").alias("fees"),
        )
    )
    totals_with_names = lookup_join(
        artist_totals,
        star.artists(catalogue).select("artist_id", "name"),
        ["artist_id"],
    )
    return skewed_join(totals_with_names, monthly_totals, ["month_start"]).selectExpr(
        "month_start",
        "artist_id",
        "name",
        "plays",
        "listeners",
        "plays / all_plays AS pooled_share",
        "fees / subscribers AS subscriber_share",
    )


def detect_shared_accounts(events: DataFrame) -> DataFrame:
    """Find users with concurrent plays in two or more locations.

    Returns each user's total overlap duration, peak location count and first overlap time.
    One sweep-line pass over play starts and ends finds the active intervals per user and
    location, and a second counts the active locations. This avoids a self-join on plays.
    """
    has_valid_length = (col("length") > 0) & (col("length") <= clock.DAY / clock.SECOND)
    valid_plays = (
        star.filter_signed_in_events(star.plays(events))
        .filter(has_time() & has_valid_length)
        .filter("location != ''")
    )
    # Cast to decimal so that extreme timestamps can't overflow.
    start_expr = "CAST(ts AS decimal(20))"
    endpoints_expr = f"stack(2, {start_expr}, 1, CAST({start_expr} + ceil(length) * 1000 AS decimal(20)), -1)"
    location_keys = ["user_id", "location"]
    with workspace(events.sparkSession) as scratch:
        play_deltas = valid_plays.selectExpr(
            *location_keys, f"{endpoints_expr} AS (moment, change)"
        )
        active_plays = _with_threshold_crossings(
            scratch.store(_sum_deltas(play_deltas, location_keys)),
            location_keys,
            least=1,
        )
        location_deltas = active_plays.filter("crossed != 0").withColumn(
            "change", col("crossed")
        )
        active_locations = _with_threshold_crossings(
            materialize(_sum_deltas(location_deltas, ["user_id"])), ["user_id"], least=2
        )
    first_shared_millis = F.min(when(col("level") >= 2, col("moment"))).cast("bigint")
    accounts = active_locations.groupBy("user_id").agg(
        expr("bigint(sum(-crossed * moment))").alias("shared_millis"),
        F.max("level").alias("peak_locations"),
        clock.millis_to_timestamp(first_shared_millis).alias("first_shared_at"),
    )
    return accounts.filter("peak_locations >= 2")


def _sum_deltas(deltas: DataFrame, keys: list[str]) -> DataFrame:
    return deltas.groupBy(*keys, "moment").agg(F.sum("change").alias("change"))


def _with_threshold_crossings(
    deltas: DataFrame, keys: list[str], least: int
) -> DataFrame:
    """Add the running sum ``level`` and the threshold crossing indicator ``crossed``.

    ``crossed`` is 1 when the sum reaches ``least``, -1 when it drops below it, and 0 otherwise.
    """
    partitioner = SequencePartitioner.of(deltas, keys, ["moment"])
    crossed_expr = f"int(level >= {least}) - int(level - change >= {least}) AS crossed"
    return partitioner.with_running_sum(deltas, "level", col("change")).selectExpr(
        "*", crossed_expr
    )
