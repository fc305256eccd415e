"""Approximate aggregations that shuffle mergeable, bounded-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tunemart.functions.clock import month_start, utc_date
from tunemart.functions.events import has_length, has_time
from tunemart.plans import star
from tunemart.tables import Table

DAILY_AUDIENCES = Table(
    "daily_audiences", "event_date date, events bigint, user_sketch binary"
)

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
_HLL_LG_CONFIG_K = 14
_QUANTILE_RELATIVE_ERROR = 0.0001


def estimate_artist_listeners(events: DataFrame) -> DataFrame:
    """Compute exact plays and estimated distinct listeners per artist, for signed-in users."""
    listeners = hll_sketch_estimate(hll_sketch_agg("user_id", _HLL_LG_CONFIG_K))
    return (
        star.plays(events)
        .dropna(subset=["artist", "user_id"])
        .groupBy("artist")
        .agg(count("*").alias("plays"), listeners.alias("listeners"))
    )


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Count signed-in events and build a HyperLogLog user sketch (up to 16 kB) per UTC date."""
    return (
        star.filter_signed_in_events(events)
        .filter(has_time())
        .groupBy(utc_date("ts").alias("event_date"))
        .agg(
            count("*").alias("events"),
            hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("user_sketch"),
        )
    )


def estimate_period_audiences(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and estimated users by day, week, month and overall."""
    stack_expr = """stack(4, 'day', event_date, 'week', trunc(event_date, 'week'),
                       'month', trunc(event_date, 'month'), 'all', date(NULL))"""
    return (
        daily_sketches.selectExpr(
            f"{stack_expr} AS (grain, period_start)", "events", "user_sketch"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("user_sketch")).alias("users"),
        )
    )


def estimate_length_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate percentiles of played song length per month and level."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx(
        "length", probabilities, int(1 / _QUANTILE_RELATIVE_ERROR)
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "quantiles")
    return (
        star.plays(events)
        .filter(has_time() & has_length())
        .groupBy(month_start("ts").alias("month_start"), "level")
        .agg(count("*").alias("plays"), quantiles.alias("quantiles"))
        .select("*", explode(percentile_map).alias("percent", "seconds"))
        .select("month_start", "level", "percent", "plays", "seconds")
    )


def find_heavy_hitters(
    df: DataFrame,
    columns: tuple[str, ...] = ("user_id", "song", "artist"),
    inverse_support: int = 100,
) -> DataFrame:
    """Find the values of ``columns`` that occur in at least ``1 / inverse_support`` of all rows.

    A Misra-Gries pass yields at most ``2 * inverse_support`` candidates per column, with no false
    negatives. A second pass counts only those candidates, so the returned counts are exact.
    """
    candidates = df.freqItems(list(columns), 1 / (2 * inverse_support)).first()
    candidate_cols = [
        when(col(name).isin(values or []), col(name)).cast("string").alias(name)
        for name, values in zip(columns, candidates)
    ]
    return (
        df.select(*candidate_cols)
        .unpivot([], list(columns), "column_name", "key_value")
        .dropna()
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(df.count()).cast("bigint"))
        .filter(col("estimated_rows") * inverse_support >= col("total_rows"))
    )
