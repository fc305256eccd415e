"""Session analytics: summaries, skip rates, play transitions and artist co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    struct,
    when,
)

from tunemart.functions.clock import SECOND, millis_to_timestamp
from tunemart.functions.events import has_time, is_play
from tunemart.operators.cooccurrence import find_frequent_pairs
from tunemart.operators.graphs import page_rank
from tunemart.operators.ranking import top_n_per_key
from tunemart.operators.sequences import SequencePartitioner
from tunemart.plans import star
from tunemart.sinks.scratch import materialize
from tunemart.tables import Table

# Session IDs are reused, including across users.
SESSION_KEY = ["user_id", "session_id"]

SESSIONS_TABLE = Table(
    "sessions",
    """user_id bigint, session_id bigint, started_at timestamp, ended_at timestamp, events bigint,
       plays bigint, titles bigint, entry_page string, exit_page string""",
    sort_by=("started_at",),
)


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Deduplicate events and compute each session's time range, counts and entry/exit pages."""
    sort_key = struct("ts", "item_in_session", "page")
    return (
        events.filter(col("session_id").isNotNull() & has_time())
        .distinct()
        .groupBy(*SESSION_KEY)
        .agg(
            millis_to_timestamp(F.min("ts")).alias("started_at"),
            millis_to_timestamp(F.max("ts")).alias("ended_at"),
            count("*").alias("events"),
            count_if(is_play()).alias("plays"),
            count_distinct(when(is_play(), col("song"))).alias("titles"),
            F.min(sort_key)["page"].alias("entry_page"),
            F.max(sort_key)["page"].alias("exit_page"),
        )
    )


def pair_consecutive_plays(events: DataFrame, column: str) -> DataFrame:
    """Deduplicate plays and add ``next``: the ``ts`` and ``column`` of the session's next play."""
    order_by = ["ts", "item_in_session", column]
    plays = star.plays(events).filter(has_time()).dropna(subset=[*SESSION_KEY, column])
    partitioner = SequencePartitioner.of(plays, SESSION_KEY, order_by)
    distinct_plays = partitioner.gathered(
        plays.select(*SESSION_KEY, *order_by)
    ).distinct()
    return partitioner.with_next(distinct_plays, ["ts", column])


def count_transitions(events: DataFrame, column: str) -> DataFrame:
    """Count ``source`` to ``target`` transitions; ``target`` is null for a session's last play."""
    return (
        pair_consecutive_plays(events, column)
        .groupBy(col(column).alias("source"), col(f"next.{column}").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_skip_rates(events: DataFrame, threshold_ms: int = 30 * SECOND) -> DataFrame:
    """Compute how often the session's next play starts within ``threshold_ms``, per title."""
    plays_with_next = pair_consecutive_plays(events, "song").filter(
        col("next").isNotNull()
    )
    is_skipped = col("next.ts") - col("ts") < threshold_ms
    counts = plays_with_next.groupBy("song").agg(
        count("*").alias("judged"), count_if(is_skipped).alias("skipped")
    )
    return counts.withColumn("skip_rate", expr("skipped / judged"))


def rank_next_songs(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most frequent next titles for each title."""
    transitions = materialize(
        count_transitions(events, "song").dropna(subset=["target"])
    )
    totals = transitions.groupBy("source").agg(F.sum("weight").alias("total"))
    top_transitions = top_n_per_key(
        transitions, ["source"], [desc("weight"), "target"], top_n
    )
    return top_transitions.join(totals, "source").selectExpr(
        "source AS song",
        "place",
        "target AS next_song",
        "weight AS transitions",
        "weight / total AS probability",
    )


def find_artist_pairs(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Find artists that co-occur in at least ``min_sessions`` sessions, with support and lift."""
    session_artists = (
        star.plays(events).select(*SESSION_KEY, "artist").dropna().distinct()
    )
    basket_items = materialize(
        session_artists.select(
            struct(*SESSION_KEY).alias("basket"), col("artist").alias("item")
        )
    )
    session_count = basket_items.select("basket.*").distinct().count()
    return find_frequent_pairs(basket_items, min_sessions).selectExpr(
        "item_a AS artist_a",
        "item_b AS artist_b",
        "baskets AS sessions",
        "baskets_a AS sessions_a",
        "baskets_b AS sessions_b",
        f"double(baskets) * {session_count} / (double(baskets_a) * baskets_b) AS lift",
    )


def compute_artist_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each artist's PageRank in the artist transition graph, excluding self-loops."""
    transitions = materialize(count_transitions(events, "artist"))
    artists = transitions.selectExpr("source AS node").distinct()
    scores = page_rank(
        artists, transitions.filter("source != target"), iterations, damping
    )
    return scores.withColumnRenamed("node", "artist")
