"""Ordered funnel analysis: conversion rates and time to convert between stages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lit, try_divide

from tunemart.functions.clock import SECOND
from tunemart.functions.events import has_time, is_play
from tunemart.operators.frames import literal_rows, union_all
from tunemart.operators.joins import skewed_join
from tunemart.operators.sequences import exact_median
from tunemart.plans import star
from tunemart.sinks.scratch import materialize


def compute_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the upgrade funnel: free play, upgrade offer, submission and paid play."""
    stages = {
        "free_play": is_play() & (col("level") == "free"),
        "offer": col("page") == "Upgrade",
        "submit": col("page") == "SubmitUpgrade",
        "paid_play": is_play() & (col("level") == "paid"),
    }
    return compute_funnel(
        star.filter_signed_in_events(events).filter(has_time()), stages
    )


def compute_funnel(events: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Compute the user count, conversion rate and median time to convert for each ordered stage.

    A user reaches a stage at their earliest matching event at or after the previous stage. Each
    stage uses a join and a min aggregation, which avoids collecting or sorting a user's events.
    """
    stage_users = union_all(_iter_stage_users(events, stages))
    stage_counts = stage_users.groupBy("stage_no").agg(count("*").alias("users"))
    report = (
        literal_rows(
            events.sparkSession,
            list(enumerate(stages, 1)),
            "stage_no int, stage string",
        )
        .join(stage_counts, "stage_no", "left")
        .join(exact_median(stage_users, ["stage_no"], "wait"), "stage_no", "left")
        .fillna({"users": 0})
    )
    return report.select(
        "stage_no",
        "stage",
        "users",
        try_divide("users", lag("users").over(Window.orderBy("stage_no"))).alias(
            "conversion"
        ),
        (col("median") / SECOND).alias("median_seconds"),
    )


def _iter_stage_users(
    events: DataFrame, stages: Mapping[str, Column]
) -> Iterator[DataFrame]:
    """Yield each stage's users with entry time (``reached``) and time to convert (``wait``)."""
    eligible = events.withColumn("since", lit(None).cast("bigint"))
    for stage_no, condition in enumerate(stages.values(), start=1):
        stage_users = materialize(
            eligible.filter(condition)
            .groupBy(lit(stage_no).alias("stage_no"), "user_id")
            .agg(F.min("ts").alias("reached"), expr("min(ts - since)").alias("wait"))
        )
        yield stage_users
        entry_times = stage_users.selectExpr("user_id", "reached AS since")
        eligible = skewed_join(events, entry_times, ["user_id"], "inner").filter(
            "ts >= since"
        )
