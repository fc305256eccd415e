"""Traffic analytics: listening activity by time and platform, and peak concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping_id,
    try_divide,
)

from tunemart.functions import clock
from tunemart.functions.events import has_time, is_error, is_play, played_seconds
from tunemart.functions.text import platform
from tunemart.operators.joins import lookup_join
from tunemart.operators.sequences import SequencePartitioner
from tunemart.plans import star


def aggregate_by_weekday_hour(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count plays, matched plays and listeners by UTC weekday, hour and level."""
    date_parts = clock.calendar_parts(clock.millis_to_timestamp("ts"))
    return (
        star.match_recordings(star.plays(events).dropna(subset=["ts"]), catalogue)
        .groupBy(
            date_parts["weekday"].alias("weekday"),
            date_parts["hour"].alias("hour"),
            "level",
        )
        .agg(
            count("*").alias("plays"),
            count("song_id").alias("matched_plays"),
            count_distinct("user_id").alias("listeners"),
        )
    )


def build_listening_cube(events: DataFrame) -> DataFrame:
    """Build a cube of plays, listeners and seconds over month, level and user gender.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month = 4, level = 2, gender = 1).
    Plays are pre-aggregated by user, month and level because the cube expands each row into eight.
    """
    dimensions = ["month_start", "level", "gender"]
    user_totals = (
        star.plays(events)
        .groupBy("user_id", clock.month_start("ts").alias("month_start"), "level")
        .agg(count("*").alias("plays"), F.sum(played_seconds()).alias("seconds"))
        .withColumn("user_id", col("user_id").cast("string"))
    )
    cube = (
        lookup_join(
            user_totals, star.users(events).select("user_id", "gender"), ["user_id"]
        )
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("plays").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.sum("seconds").alias("seconds"),
        )
    )
    return cube.select("rolled_up", *dimensions, "plays", "listeners", "seconds")


def aggregate_platform_errors(events: DataFrame) -> DataFrame:
    """Aggregate traffic and failed requests by the operating system in the user agent."""
    return events.groupBy(platform(col("user_agent")).alias("platform")).agg(
        count("*").alias("events"),
        count_if(is_play()).alias("plays"),
        count_distinct("user_id").alias("users"),
        count_if(is_error()).alias("errors"),
        try_divide(count_if(is_error()), count("status")).alias("error_rate"),
    )


def compute_daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent plays per UTC date and when it is first reached.

    A sweep-line pass adds 1 at each start and subtracts 1 at each end. Plays longer than a day
    are excluded, and those spanning midnight get another +1 at midnight, so each date can be
    processed independently.
    """
    has_valid_length = (col("length") > 0) & (col("length") <= clock.DAY / clock.SECOND)
    valid_plays = star.plays(events).filter(
        has_time() & has_valid_length & clock.millis_to_timestamp("ts").isNotNull()
    )
    intervals = (
        valid_plays.distinct()
        .selectExpr("ts", f"ts + ceil(length) * {clock.SECOND} AS until")
        .withColumn("midnight", expr(f"until - until % {clock.DAY}"))
    )
    endpoints_expr = (
        "stack(3, ts, 1, 1, until, -1, 0, if(midnight > ts, midnight, NULL), 1, 0)"
    )
    deltas = (
        intervals.selectExpr(f"{endpoints_expr} AS (moment, change, starts)")
        .dropna(subset=["moment"])
        .groupBy("moment")
        .agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
        .withColumn("play_date", clock.utc_date("moment"))
    )
    start_times = valid_plays.select(
        clock.utc_date("ts").alias("play_date"), col("ts").alias("moment")
    )
    return (
        SequencePartitioner.of(start_times, ["play_date"], ["moment"])
        .with_running_sum(deltas, "load", col("change"))
        .filter("starts > 0")
        .groupBy("play_date")
        .agg(
            F.sum("starts").alias("plays"),
            F.max("load").alias("peak"),
            clock.millis_to_timestamp(
                expr("min_by(moment, struct(-load, moment))")
            ).alias("peak_at"),
        )
    )
