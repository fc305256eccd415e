"""Audits for known star schema issues: key collisions, title join fan-out and artist conflicts.

Plays and catalogue rows are aggregated before joining, so the audits never have to build the
fanned-out fact rows they report on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    struct,
)

from tunemart.functions.clock import utc_date
from tunemart.functions.keys import songplay_key
from tunemart.operators.fanout import fanout_join
from tunemart.operators.joins import skewed_join
from tunemart.plans import star
from tunemart.plans.changes import summarise_table_diffs
from tunemart.sinks.scratch import materialize
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import STAGING_EVENTS, Table


def find_key_collisions(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find fact keys shared by distinct events; exact duplicates do not count as collisions."""
    distinct_plays_df = (
        star.plays(events)
        .groupBy(*STAGING_EVENTS.names)
        .agg(count("*").alias("copies"))
    )
    # Null and empty song_ids hash identically; group them so an event yields each key at most once.
    normalized_song_id = coalesce("song_id", lit("")).alias("song_id")
    song_counts_df = catalogue.groupBy("title", normalized_song_id).agg(
        count("*").alias("listings")
    )
    fact_keys_df = materialize(
        fanout_join(distinct_plays_df, song_counts_df, star.TITLE_JOIN_KEYS).select(
            songplay_key(col("user_id"), col("song_id"), col("ts")).alias(
                "songplay_id"
            ),
            (col("copies") * coalesce("listings", lit(1))).alias("fact_rows"),
            "song",
            "session_id",
        )
    )
    colliding_keys_df = (
        fact_keys_df.groupBy("songplay_id").count().filter("count > 1").drop("count")
    )
    return (
        skewed_join(fact_keys_df, colliding_keys_df, ["songplay_id"], "left_semi")
        .groupBy("songplay_id")
        .agg(
            count("*").alias("events"),
            F.sum("fact_rows").alias("fact_rows"),
            count_distinct("song").alias("titles"),
            count_distinct("session_id").alias("sessions"),
        )
    )


def find_artist_conflicts(catalogue: DataFrame) -> DataFrame:
    """Find artists with conflicting records; ``blended`` means none equals the dimension row.

    A record with the maximum value of every attribute is also the maximum in struct order, so
    only that record needs to be compared.
    """
    source_columns = list(star.ARTIST_ATTRIBUTES.values())
    distinct_count_columns = {
        f"{name}s": source for name, source in star.ARTIST_ATTRIBUTES.items()
    }
    dimension_row = struct(*[F.max(source).alias(source) for source in source_columns])
    return (
        catalogue.filter(col("artist_id").isNotNull())
        .groupBy("artist_id", *source_columns)
        .count()
        .groupBy("artist_id")
        .agg(
            F.sum("count").alias("records"),
            *[
                count_distinct(source).alias(name)
                for name, source in distinct_count_columns.items()
            ],
            (F.max(struct(*source_columns)) != dimension_row).alias("blended"),
        )
        .filter(greatest(*distinct_count_columns) > 1)
    )


def find_title_fanout(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find duplicate catalogue titles and count the extra fact rows each one produces."""
    duplicate_titles_df = (
        catalogue.filter(col("title").isNotNull())
        .groupBy("title")
        .agg(
            count("*").alias("song_rows"),
            count_distinct("song_id").alias("song_ids"),
            count_distinct("artist_id").alias("artist_ids"),
        )
        .filter("song_rows > 1")
    )
    play_counts_df = star.plays(events).groupBy("song").count().toDF("title", "plays")
    fanout_df = duplicate_titles_df.join(play_counts_df, "title", "left").fillna(
        {"plays": 0}
    )
    return fanout_df.withColumn("surplus_rows", expr("plays * (song_rows - 1)"))


def reconcile_daily_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count staged plays, their match outcomes and the resulting fact rows per UTC date."""
    play_counts_df = (
        star.plays(events).groupBy(utc_date("ts").alias("play_date"), "song").count()
    )
    title_counts_df = catalogue.groupBy("title").agg(count("*").alias("matches"))
    return (
        skewed_join(play_counts_df, title_counts_df, star.TITLE_JOIN_KEYS)
        .groupBy("play_date")
        .agg(
            F.sum("count").alias("plays"),
            expr("sum(if(matches IS NULL, count, 0))").alias("unmatched"),
            expr("sum(if(matches = 1, count, 0))").alias("matched_once"),
            expr("sum(if(matches > 1, count, 0))").alias("matched_many"),
            expr("sum(count * coalesce(matches, 1))").alias("fact_rows"),
        )
        .withColumn("match_rate", expr("(plays - unmatched) / plays"))
    )


def count_table_differences(
    warehouse: Warehouse, expected: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count the missing and extra rows in each stored table relative to ``expected``.

    Full rows are compared with null-safe equality, and duplicates are counted.
    """
    diffs_df = summarise_table_diffs(
        {table: df.select(*table.names) for table, df in expected.items()}, warehouse
    )
    return diffs_df.drop("rows_before").toDF(
        "table_name", "row_count", "missing_rows", "surplus_rows"
    )
