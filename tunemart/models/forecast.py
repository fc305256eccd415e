"""Forecast hourly plays from weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    nullifzero,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from tunemart.functions.clock import HOUR, millis_to_timestamp
from tunemart.functions.events import has_time
from tunemart.plans import star
from tunemart.sinks.scratch import materialize

_HOURS_PER_WEEK = 7 * 24
_WEEKLY_DECAY = 0.9
# History starts at the hour when cumulative weighted plays reach this fraction of the total, so
# a few erroneously early timestamps don't add a long run of zero-play weeks.
_OUTLIER_FRACTION = 0.001


def hourly_forecast(
    events: DataFrame, cutoff: int, horizon: int = 2 * _HOURS_PER_WEEK
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` play counts for ``horizon`` hours from the cutoff.

    The forecast uses all plays before the cutoff, with exponentially lower weights for older weeks.
    Plays are counted per hour in a single pass; later steps only process hours that have plays.
    """
    hourly_counts = materialize(
        star.plays(events)
        .filter(has_time() & (col("ts") < cutoff + horizon * HOUR))
        .groupBy(floor((col("ts") - cutoff) / HOUR).alias("hour"))
        .agg(count("*").alias("plays"))
    )
    slots = _with_forecast(_aggregate_by_hour_of_week(hourly_counts.filter("hour < 0")))
    hours = events.sparkSession.range(horizon, numPartitions=1).toDF("hour")
    return (
        hours.join(hourly_counts, "hour", "left")
        .join(slots, col("hour") % _HOURS_PER_WEEK == col("slot"))
        .select(
            millis_to_timestamp(cutoff + col("hour") * HOUR).alias("hour_start"),
            zeroifnull("plays").alias("actual"),
            "forecast",
        )
    )


def _aggregate_by_hour_of_week(history: DataFrame) -> DataFrame:
    """Compute ``weeks`` of history, their ``weight`` and weighted play sums per hour of the week.

    Hours without plays only contribute weight, which is computed as a geometric series.
    """
    weighted_plays = F.pow(_WEEKLY_DECAY, ceil(-col("hour") / _HOURS_PER_WEEK)) * col(
        "plays"
    )
    global_window = Window.partitionBy()
    running_total = F.sum(weighted_plays).over(Window.orderBy("hour"))
    sums = (
        history.withColumn(
            "kept",
            running_total
            >= _OUTLIER_FRACTION * F.sum(weighted_plays).over(global_window),
        )
        .groupBy(pmod("hour", lit(_HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.sum(weighted_plays).alias("total"),
            F.sum(weighted_plays * col("plays")).alias("squares"),
            F.min(when(col("kept"), col("hour"))).alias("since"),
        )
    )
    slots = history.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF("slot")
    weeks = floor((col("slot") - F.min("since").over(global_window)) / _HOURS_PER_WEEK)
    weight = (
        _WEEKLY_DECAY
        * (1 - F.pow(_WEEKLY_DECAY, nullifzero("weeks")))
        / (1 - _WEEKLY_DECAY)
    )
    zero_filled = slots.join(sums, "slot", "left").fillna(0, ["total", "squares"])
    return zero_filled.withColumn("weeks", weeks).withColumn("weight", weight)


def _with_forecast(slots: DataFrame) -> DataFrame:
    """Forecast each hour of the week by shrinking its mean towards a smoothed estimate.

    The per-hour mean captures any pattern but is noisy. The smoothed estimate (daily level times
    hour-of-day share) is stable but may underfit. The per-hour mean is weighted by how much the
    difference between the two exceeds what noise explains.
    """

    def weighted_mean(weighted_sum: str, *partition_exprs: str) -> Column:
        window = Window.partitionBy(*map(expr, partition_exprs))
        return F.sum(expr(weighted_sum)).over(window) / F.sum("weight").over(window)

    day_hour_product = weighted_mean("total", "slot DIV 24") * weighted_mean(
        "total", "slot % 24"
    )
    estimates = slots.withColumns(
        {
            "own": expr("total / weight"),
            "smooth": coalesce(
                day_hour_product / weighted_mean("total"),
                weighted_mean("total", "slot % 24"),
            ),
        }
    )
    noise = weighted_mean("greatest(squares - total * own, 0) / nullif(weeks - 1, 0)")
    blend_weight = greatest(
        1 - try_divide(noise, weighted_mean("weight * pow(own - smooth, 2)")), lit(0.0)
    )
    blended = col("smooth") + blend_weight * zeroifnull(col("own") - col("smooth"))
    return estimates.select("slot", greatest(blended, lit(0.0)).alias("forecast"))
