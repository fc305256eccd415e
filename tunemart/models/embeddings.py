"""Title embeddings learned from consecutive plays.

Each title is initialised with a random sign vector derived from its hash, and the vectors are then
propagated over the graph of consecutive plays for a few passes (Chen et al., "Fast and Accurate
Network Embeddings via Very Sparse Random Projection", CIKM 2019). Titles played in similar contexts
end up with similar vectors. Each pass is a join and a sum, so unlike Word2Vec the vocabulary
doesn't have to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    desc,
    expr,
    lit,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from tunemart.analytics.sessions import count_transitions
from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.operators.ranking import top_n_overall
from tunemart.sinks.scratch import materialize

# Each dimension is initialised from one bit of the title's hash.
_VECTOR_COLUMNS = [f"x{bit}" for bit in range(32)]

# Minimum plays for a title to be a hit. Most edges point to hits, so their vectors are broadcast.
HIT_PLAYS_THRESHOLD = 24

# Maximum number of vectors to broadcast (about 50 MB). Any further hits use the shuffle join.
MOST_HITS = 200_000

# Each pass reads the vectors twice, doubling the query plan until they are materialized.
_PASSES_PER_CHECKPOINT = 3


def compute_title_embeddings(events: DataFrame, passes: int = 3) -> DataFrame:
    """Return each title played in a session, with its ``plays`` and a unit-length ``vector``."""
    transitions = materialize(count_transitions(events, "song"))
    titles = materialize(
        transitions.groupBy(col("source").alias("song"))
        .agg(F.sum("weight").alias("plays"))
        .withColumn("node", xxhash64("song"))
    )
    nodes = materialize(_build_nodes(titles))
    edges = materialize(_build_edges(transitions, nodes))
    nodes = nodes.drop("plays")

    signs = [
        f"2 * getbit(neighbour, {bit}) - 1 AS {name}"
        for bit, name in enumerate(_VECTOR_COLUMNS)
    ]
    initial_vectors = _sum_contributions(
        edges.repartition("node").selectExpr("node", "weight", *signs)
    )
    vectors = _with_l2_norm(
        lookup_join(nodes, initial_vectors.hint("shuffle_hash"), ["node"])
    )
    for pass_index in range(passes):
        if pass_index and pass_index % _PASSES_PER_CHECKPOINT == 0:
            vectors = materialize(vectors)
        vectors = _with_l2_norm(_propagate_vectors(vectors, nodes, edges))

    unit_vector = array(
        *[expr(f"float(try_divide({name}, length))") for name in _VECTOR_COLUMNS]
    )
    return titles.join(vectors, "node").select(
        "song", "plays", unit_vector.alias("vector")
    )


def find_most_similar(vectors: DataFrame, song: str, places: int = 10) -> DataFrame:
    """Return the top ``places`` titles by cosine ``similarity`` to ``song``."""
    query_row = vectors.filter(col("song") == song).first()
    if query_row is None:
        raise LookupError(f"{song!r} has no vector")
    products = zip_with("vector", lit(query_row.vector), lambda x, y: x * y)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    candidates = vectors.filter(col("song") != song).select(
        "song", similarity.alias("similarity")
    )
    return top_n_overall(candidates, [desc("similarity"), "song"], places)


def _build_nodes(titles: DataFrame) -> DataFrame:
    """Return each title's ``node`` id, ``plays`` and ``is_hit`` flag."""
    nodes = titles.groupBy("node").agg(F.sum("plays").alias("plays"))
    hits = nodes.filter(col("plays") >= HIT_PLAYS_THRESHOLD).orderBy(
        desc("plays"), "node"
    )
    hit_flags = broadcast(hits.limit(MOST_HITS).selectExpr("node", "true AS is_hit"))
    return lookup_join(nodes, hit_flags, ["node"]).fillna({"is_hit": False})


def _build_edges(transitions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build bidirectional edges and self-loops, downweighting popular (less informative) titles."""
    title_changes = transitions.filter("source != target")
    edges = (
        title_changes.select(xxhash64("source"), xxhash64("target"), "weight")
        .union(title_changes.select(xxhash64("target"), xxhash64("source"), "weight"))
        .union(nodes.select("node", "node", lit(1)))
        .toDF("node", "neighbour", "weight")
    )
    edges_with_plays = skewed_join(edges, nodes, {"neighbour": "node"})
    return edges_with_plays.selectExpr(
        "node", "neighbour", "weight / pow(plays, 0.75) AS weight", "is_hit AS to_hit"
    )


def _propagate_vectors(
    vectors: DataFrame, nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute, for each title, the weighted sum of its neighbours' L2-normalised ``vectors``.

    Vectors keep the partitioning of their aggregation, and every pass reuses the shuffled edges.
    Only the contributions of rarely played titles are shuffled, and none of those has many edges.
    """

    def aggregate_neighbours(
        edge_subset: DataFrame, neighbour_vectors: DataFrame
    ) -> DataFrame:
        contributions = lookup_join(
            edge_subset, neighbour_vectors, {"neighbour": "node"}, "inner"
        )
        return _sum_contributions(
            contributions.withColumn("weight", try_divide("weight", "length"))
        )

    hit_vectors = broadcast(vectors.filter("is_hit"))
    hit_sums = aggregate_neighbours(
        edges.filter("to_hit").repartition("node"), hit_vectors
    )
    non_hit_sums = aggregate_neighbours(
        edges.filter("NOT to_hit"), vectors.filter("NOT is_hit").hint("shuffle_hash")
    )
    joined = nodes
    for name, partial_sums in (("of_hits", hit_sums), ("of_others", non_hit_sums)):
        packed = partial_sums.select("node", struct(*_VECTOR_COLUMNS).alias(name))
        joined = lookup_join(joined, packed.hint("shuffle_hash"), ["node"])
    totals = [
        f"zeroifnull(of_hits.{x}) + zeroifnull(of_others.{x}) AS {x}"
        for x in _VECTOR_COLUMNS
    ]
    return joined.selectExpr(*nodes.columns, *totals)


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    """Compute the weighted sum of incoming vectors for each title."""
    return contributions.groupBy("node").agg(
        *[expr(f"sum(weight * {name}) AS {name}") for name in _VECTOR_COLUMNS]
    )


def _with_l2_norm(vectors: DataFrame) -> DataFrame:
    sum_of_squares = " + ".join(f"{name} * {name}" for name in _VECTOR_COLUMNS)
    return vectors.withColumn("length", sqrt(expr(sum_of_squares)))
