"""Connected components and PageRank using joins and aggregates, without building adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, when

from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.sinks.scratch import Workspace, materialize

_ITERATIONS_PER_CHECKPOINT = 5
_POOL_NODE_ID = -1


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    ``input_edges`` has the columns ``a`` and ``b``. Large-star and small-star steps alternate until
    only stars are left (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014),
    which takes a logarithmic number of iterations even on a chain.
    """
    oriented = input_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    checkpoints = Workspace(input_edges.sparkSession)
    edges = checkpoints.advance(oriented.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoints.advance(_small_star(_large_star(edges)))
    return edges


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    neighbourhoods = _symmetrise_edges(edges).groupBy("centre")
    flagged = neighbourhoods.agg(
        expr("count(*) > 1 AND min(other) < centre").alias("tangled")
    )
    return flagged.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skewed_join(edges, min_neighbours, {"root": "node"})
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = skewed_join(edges, min_neighbours, ["node"])
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank ``score`` of each non-null ``node``, from uniform scores that sum to 1.

    ``edges`` has ``source``, ``target`` and ``weight``. A dangling node (one with no outgoing
    edges) distributes its score uniformly across all nodes.

    Teleport and dangling mass are routed through a virtual pool node. Each iteration is then one
    join and one sum over node IDs, with no total to collect to the driver, so several iterations
    run in a single plan between the checkpoints that truncate the lineage.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    nodes = materialize(
        lookup_join(nodes, out_weights, {"node": "source"})
        .withColumn("id", monotonically_increasing_id())
        .withColumn("pooled", when(col("total").isNull(), 1.0).otherwise(1 - damping))
    )
    uniform_share = 1 / max(nodes.count(), 1)
    transitions = materialize(
        _build_transition_matrix(nodes, edges, damping, uniform_share)
    )

    # The pool node's outgoing transitions give the uniform initial scores.
    scores = transitions.filter(col("source") == _POOL_NODE_ID).selectExpr(
        "target AS id", "share AS score"
    )
    checkpoints = Workspace(nodes.sparkSession)
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoints.advance(scores)
        scores = (
            skewed_join(transitions, scores, {"source": "id"}, "inner")
            .groupBy(col("target").alias("id"))
            .agg(expr("sum(share * score)").alias("score"))
        )
    return nodes.join(scores, "id").select("node", "score")


def _build_transition_matrix(
    nodes: DataFrame, edges: DataFrame, damping: float, uniform_share: float
) -> DataFrame:
    """Return the ``share`` of each ``source``'s score passed to each ``target`` per iteration.

    The pool node receives the ``pooled`` fraction of each node's incoming score one step in advance.
    """
    edge_transitions = skewed_join(edges, nodes, {"source": "node"}).select(
        "id", "target", damping * col("weight") / col("total")
    )
    from_pool = nodes.select(lit(_POOL_NODE_ID), "node", lit(uniform_share))
    transitions = edge_transitions.union(from_pool).toDF("source", "node", "share")
    to_nodes = skewed_join(transitions, nodes, ["node"]).withColumnRenamed(
        "id", "target"
    )
    to_pool = to_nodes.groupBy("source", lit(_POOL_NODE_ID).alias("target")).agg(
        expr("sum(share * pooled)").alias("share")
    )
    return to_nodes.select(*to_pool.columns).unionByName(to_pool)
