"""Audience metrics: activity, subscriptions, retention and listening preferences.

Events are reduced to one row per user and day or week before any window function runs, so each
user's window partition is bounded by the date range rather than by their event count.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
)

from tunemart.functions import clock
from tunemart.functions.events import has_time
from tunemart.operators.similarity import find_similar_sets
from tunemart.plans import history, star


def compute_rolling_active_users(
    events: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute exact rolling active users and new users for each date with activity.

    Each active day counts a user until their next active day. User-days are aggregated by that
    gap, so only the small aggregate is exploded over the following dates.
    """
    valid_events = star.filter_signed_in_events(events).filter(has_time())
    user_days = valid_events.select(
        "user_id", clock.utc_date("ts").alias("date")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("date")
    gap_days = datediff(lead("date").over(user_window), "date")
    gap_counts = (
        user_days.select(
            "date",
            least(gap_days, lit(max(window_days))).alias("counts_for"),
            lag("date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("date", "counts_for", "is_first")
        .agg(count("*").alias("users"))
    )
    return (
        gap_counts.selectExpr("*", "explode(sequence(0, counts_for - 1)) AS age")
        .groupBy(date_add("date", "age").alias("event_date"))
        .agg(
            *[
                _sum_users_if(f"age < {days}").alias(f"users_{days}d")
                for days in window_days
            ],
            _sum_users_if("age = 0 AND is_first").alias("new_users"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def compute_daily_subscribers(events: DataFrame) -> DataFrame:
    """Count end-of-day users by level, upgrades and downgrades for each date with activity.

    Each subscription period emits a +1 delta on its start date and a -1 delta on its end date.
    The running total is then computed over one row per date.
    """
    periods = history.detect_level_changes(events).select(
        "level",
        col("next.level").alias("next_level"),
        clock.utc_date("ts").alias("since"),
        clock.utc_date("next.ts").alias("until"),
    )
    deltas = periods.selectExpr(
        "level", "next_level", "stack(2, since, 1, until, -1) AS (event_date, users)"
    )
    dates = history.filter_level_events(events).select(
        clock.utc_date("ts").alias("event_date")
    )
    level_conditions = {
        "paid_users": "level = 'paid'",
        "free_users": "level = 'free'",
        "other_users": "level NOT IN ('paid', 'free')",
    }
    change_conditions = {
        "upgrades": "users < 0 AND level = 'free' AND next_level = 'paid'",
        "downgrades": "users < 0 AND level = 'paid' AND next_level = 'free'",
    }
    daily_deltas = (
        deltas.dropna(subset=["event_date"])
        .unionByName(dates.distinct(), allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            *[
                _sum_users_if(cond).alias(name)
                for name, cond in level_conditions.items()
            ],
            *[
                count_if(expr(cond)).alias(name)
                for name, cond in change_conditions.items()
            ],
        )
    )
    window = Window.orderBy("event_date")
    return daily_deltas.withColumns(
        {name: F.sum(name).over(window) for name in level_conditions}
    )


def build_listening_profiles(events: DataFrame) -> DataFrame:
    """Build a profile per user with listening volume, top artist and longest daily streak."""
    plays = star.plays(star.filter_signed_in_events(events)).filter(has_time())
    count_cols = ["plays", "artists", "active_days", "longest_streak"]
    return (
        star.get_latest_user_states(events)
        .join(_aggregate_user_activity(plays), "user_id", "left")
        .join(_aggregate_artist_preferences(plays), "user_id", "left")
        .fillna(0, count_cols)
        .select(
            col("user_id").cast("string"),
            "level",
            *count_cols,
            "top_artist",
            "last_played",
        )
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    plays = star.plays(star.filter_signed_in_events(events)).filter(has_time())
    user_weeks = plays.select(
        "user_id", clock.week_start("ts").alias("week")
    ).distinct()
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) DIV 7)").alias("week_no"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    with_cohort_size = cohort_activity.withColumn("cohort_users", cohort_size)
    return with_cohort_size.withColumn("retention", expr("active_users / cohort_users"))


def find_similar_listeners(
    events: DataFrame, threshold: Fraction = Fraction(1, 2), min_artists: int = 10
) -> DataFrame:
    """Find user pairs whose played artists have a Jaccard similarity of at least ``threshold``."""
    user_artists = (
        star.plays(events)
        .selectExpr("user_id AS owner", "artist AS item")
        .dropna()
        .distinct()
    )
    return find_similar_sets(user_artists, threshold, min_artists).selectExpr(
        "owner_a AS user_a",
        "owner_b AS user_b",
        "shared AS shared_artists",
        "similarity",
    )


def _aggregate_user_activity(plays: DataFrame) -> DataFrame:
    """Compute ``plays``, ``active_days``, ``longest_streak`` and ``last_played`` per user."""
    user_days = plays.groupBy(
        "user_id", clock.period_number("ts", clock.DAY).alias("day")
    ).agg(count("*").alias("plays"), F.max("ts").alias("last_ts"))
    # Gaps and islands: day minus row number is constant across consecutive days.
    streak_id = col("day") - row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streaks = (
        user_days.withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("days"),
            F.max("last_ts").alias("last_ts"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        clock.millis_to_timestamp(F.max("last_ts")).alias("last_played"),
    )


def _aggregate_artist_preferences(plays: DataFrame) -> DataFrame:
    """Count each user's distinct ``artists`` and select the most played as ``top_artist``."""
    play_counts = plays.dropna(subset=["artist"]).groupBy("user_id", "artist").count()
    return play_counts.groupBy("user_id").agg(
        count("*").alias("artists"),
        expr("min_by(artist, struct(-count, artist))").alias("top_artist"),
    )


def _sum_users_if(condition: str) -> Column:
    return expr(f"sum(if({condition}, users, 0))")
