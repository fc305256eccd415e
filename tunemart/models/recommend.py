"""Recommend titles that a listener hasn't played yet.

A listener's next new title is modelled as an equal mixture of two distributions. In the first, they
pick an artist in proportion to that artist's share of their played titles, then one of the artist's
titles in proportion to its listener count. In the second, they pick any title in proportion to its
listener count. A title's score is its probability under the mixture.

Titles are grouped into one candidate pool per artist plus a global pool, each ranked by listener
count. If a listener has played n titles in a pool, its top k unplayed titles are among the first
n + k. This gives every listener's exact top k at a cost that scales with the number of plays,
without a cross join of listeners and titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    when,
)

from tunemart.functions.events import has_time
from tunemart.operators.joins import skewed_join
from tunemart.operators.ranking import top_n_per_key
from tunemart.operators.sequences import SequencePartitioner
from tunemart.plans import star
from tunemart.sinks.scratch import materialize

_GLOBAL_CANDIDATE_POOL = "all"
_RANKS_PER_ROW = 10_000


def recommend_titles(events: DataFrame, cutoff: int, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` unplayed titles for each listener with plays before ``cutoff``."""
    plays = star.plays(events).filter(has_time() & (col("ts") < cutoff))
    user_song_artists = materialize(
        plays.dropna(subset=["user_id", "song"])
        .select("user_id", "song", "artist")
        .distinct()
    )
    user_songs = user_song_artists.select("user_id", "song").distinct()
    pools = materialize(_build_candidate_pools(user_songs, user_song_artists))

    candidates = skewed_join(
        _select_candidate_ranks(user_songs, pools, top_k),
        _rank_within_pools(pools),
        ["shelf", "rank"],
    )
    scored = candidates.groupBy("user_id", "song").agg(
        expr("max(weight * listeners) AS score")
    )
    unplayed = scored.join(user_songs, ["user_id", "song"], "left_anti")
    recommendations = top_n_per_key(
        unplayed, ["user_id"], [desc("score"), "song"], top_k
    )
    return recommendations.select("user_id", "place", "song", "score")


def _build_candidate_pools(
    user_songs: DataFrame, user_song_artists: DataFrame
) -> DataFrame:
    """Count each song's listeners and assign it to the global and primary-artist pools (``shelf``)."""
    listener_counts = user_songs.groupBy("song").agg(count("*").alias("listeners"))
    artist_counts = user_song_artists.dropna().groupBy("song", "artist").count()
    primary_artists = artist_counts.groupBy("song").agg(
        expr("min_by(artist, struct(-count, artist)) AS artist")
    )
    pool = explode(
        array(lit(_GLOBAL_CANDIDATE_POOL), concat(lit("by "), "artist"))
    ).alias("shelf")
    return (
        listener_counts.join(primary_artists, "song", "left")
        .select("song", "listeners", pool)
        .dropna()
    )


def _rank_within_pools(pools: DataFrame) -> DataFrame:
    """Add each title's 1-based ``rank`` within its pool, by descending listener count."""
    titles = pools.withColumn("rarity", -col("listeners"))
    partitioner = SequencePartitioner.of(titles, ["shelf"], ["rarity", "song"])
    return partitioner.with_running_sum(titles, "rank", lit(1))


def _select_candidate_ranks(
    user_songs: DataFrame, pools: DataFrame, top_k: int
) -> DataFrame:
    """Return each user's candidate (``shelf``, ``rank``) pairs with a per-listener score weight."""
    is_global_pool = col("shelf") == _GLOBAL_CANDIDATE_POOL
    global_audience = (
        pools.filter(is_global_pool).agg(F.sum("listeners")).first()[0] or 1
    )
    pool_sizes = pools.groupBy("shelf").agg(
        count("*").alias("titles"), F.sum("listeners").alias("audience")
    )
    user_pool_counts = (
        skewed_join(user_songs, pools, ["song"]).groupBy("user_id", "shelf").count()
    )
    user_totals = user_songs.groupBy("user_id").agg(count("*").alias("total"))
    artist_weight = when(is_global_pool, 0.0).otherwise(
        expr("count / total / audience")
    )
    # Split long rank ranges into chunks so a shared account's candidates are spread across tasks.
    rank_chunks = (
        skewed_join(
            skewed_join(user_pool_counts, user_totals, ["user_id"]),
            pool_sizes,
            ["shelf"],
        )
        .withColumn("weight", (artist_weight + 1 / global_audience) / 2)
        .withColumn("depth", least(col("count") + top_k, "titles"))
        .withColumn("start", expr(f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L))"))
        .hint("rebalance")
    )
    rank_expr = (
        f"explode(sequence(start, least(depth, start + {_RANKS_PER_ROW - 1}))) AS rank"
    )
    return rank_chunks.selectExpr("user_id", "shelf", "weight", rank_expr)
