"""Detect genre-like artist communities from shared listeners.

Listeners and artists form a bipartite graph, which is never projected onto artist pairs. Each
iteration assigns every listener, then every artist, to the community that most increases Barber's
bipartite modularity ("Modularity and community detection in bipartite networks", 2007). Modularity
corrects for community size, so popular artists don't merge everything into one community, and the
number of communities is determined by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from tunemart.operators.joins import skewed_join
from tunemart.plans import star
from tunemart.sinks.scratch import Workspace, materialize


def detect_listening_communities(
    events: DataFrame, min_gain: float = 0.01
) -> DataFrame:
    """Assign a community to each artist that has a signed-in listener.

    A community is named after its artist with the most listeners. Iteration stops when modularity,
    which never decreases and is below 1, improves by less than ``min_gain``.
    """
    plays = (
        star.plays(events).selectExpr("user_id AS listener", "artist AS name").dropna()
    )
    play_counts = materialize(plays.groupBy("listener", "name").count())
    edges = materialize(_build_edges(play_counts))
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    singletons = edges.selectExpr(
        "artist", "artist AS community", "artist_weight AS own_weight"
    )
    artists = singletons.distinct()
    scratch = Workspace(events.sparkSession)
    modularity, gain = 0.0, min_gain
    while gain >= min_gain:
        listeners = _assign_best_communities(
            edges, "listener", artists, "artist", total_weight
        )
        artists = scratch.advance(
            _assign_best_communities(
                edges, "artist", listeners, "listener", total_weight
            )
        )
        new_modularity = (
            artists.agg(F.sum("surplus")).first()[0] or 0.0
        ) / total_weight
        modularity, gain = new_modularity, new_modularity - modularity

    listener_counts = play_counts.groupBy("name").agg(count("*").alias("listeners"))
    members = listener_counts.join(artists, xxhash64("name") == col("artist"))
    communities = members.groupBy("community").agg(
        expr("min_by(name, struct(-listeners, name))").alias("biggest"),
        count("*").alias("community_size"),
    )
    return skewed_join(members, communities, ["community"]).selectExpr(
        "name AS artist", "biggest AS community", "community_size", "listeners"
    )


def _build_edges(play_counts: DataFrame) -> DataFrame:
    """Build listener-to-artist-hash edges weighted by log2 plays, with both weighted degrees."""
    base_edges = edges = play_counts.selectExpr(
        "listener", "xxhash64(name) AS artist", "ceil(log2(count + 1)) AS weight"
    )
    for side in ("listener", "artist"):
        degrees = base_edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_weight"))
        edges = skewed_join(edges, degrees, [side])
    return edges


def _assign_best_communities(
    edges: DataFrame,
    side: str,
    assignments: DataFrame,
    other_side: str,
    total_weight: int,
) -> DataFrame:
    """Assign each node of ``side`` to the community that maximises its modularity contribution."""
    volumes = assignments.groupBy("community").agg(F.sum("own_weight").alias("volume"))
    candidates = skewed_join(
        assignments.select(other_side, "community"), volumes, ["community"]
    )
    return (
        skewed_join(edges, candidates, [other_side])
        .withColumnRenamed(f"{side}_weight", "own_weight")
        .groupBy(side, "own_weight", "community", "volume")
        .agg(
            expr(f"sum(weight) - own_weight * (volume / {total_weight})").alias(
                "surplus"
            )
        )
        .groupBy(side, "own_weight")
        .agg(expr("max(struct(surplus, community))").alias("best"))
        .select(side, "own_weight", "best.community", "best.surplus")
    )
