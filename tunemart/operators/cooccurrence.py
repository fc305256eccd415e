"""Exact co-occurrence counts for item pairs in baskets of any size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tunemart.operators.frames import union_all
from tunemart.operators.joins import skewed_join
from tunemart.operators.ranking import top_n_per_key
from tunemart.session import default_settings
from tunemart.sinks.scratch import Workspace, materialize, workspace

# Target number of pairs per task, which takes tens of megabytes.
PAIRS_PER_TASK = 500_000

# Use a shuffled hash join, avoiding a sort, when all of one side's partitions are below this size.
_HASH_JOIN_CONF = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_PAIR_COLUMNS = ["item_a", "item_b"]
_MEMBERSHIP_COLUMNS = ["basket", "item"]


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, tile_size: int = 128
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` baskets.

    ``memberships`` must hold distinct, non-null (basket, item) rows, and is read several times. The
    result has the pair's support in ``baskets``, and each item's in ``baskets_a`` and ``baskets_b``.

    A long basket (over ``tile_size`` items) is never expanded into pairs all at once. Items below
    the minimum support are pruned. Each item is then held out of its ``min_support - 1`` largest
    long baskets: a frequent pair is still generated from the shortest basket it occurs in, and its
    other baskets are added by lookup. The rest of each long basket is split into tiles that are
    distributed across the cluster.

    Items are encoded as integer IDs, and tasks are sized to about ``PAIRS_PER_TASK`` pairs each.
    """
    spark = memberships.sparkSession
    with workspace(spark) as scratch, default_settings(spark, _HASH_JOIN_CONF):
        support = (
            memberships.groupBy("item").count().filter(col("count") >= min_support)
        )
        # Materialize so that the generated IDs are stable across reads.
        support = scratch.store(
            support.withColumn("number", monotonically_increasing_id())
        )
        basket_sizes = scratch.store(
            _compute_basket_sizes(_encode_items(memberships, support))
        )
        long_baskets = scratch.store(basket_sizes.filter(col("size") > tile_size))

        short_memberships = skewed_join(
            memberships, long_baskets.select("basket"), ["basket"], "left_anti"
        )
        num_tasks = _estimate_task_count(basket_sizes.filter(col("size") <= tile_size))
        short_encoded = _repartition_with_task_id(
            _encode_items(short_memberships, support), num_tasks, "basket"
        )
        counts = _count(
            _explode_pairs(_collect_item_lists(short_encoded, "task", "basket"))
        )
        if long_baskets.isEmpty():
            counts = _sum_pair_counts(num_tasks, counts)
        else:
            long_memberships = skewed_join(
                memberships, long_baskets, ["basket"], "inner"
            )
            long_encoded = scratch.store(_encode_items(long_memberships, support))
            counts = _add_long_baskets(
                scratch, counts, num_tasks, long_encoded, min_support - 1, tile_size
            )
        # Decode in a separate step so that no task holds both the counts and the item lookup.
        pairs = scratch.store(counts.filter(col("baskets") >= min_support))
        return materialize(_decode_pairs(pairs, support))


def _encode_items(memberships: DataFrame, support: DataFrame) -> DataFrame:
    """Filter ``memberships`` to the items in ``support`` and replace each item with its ID."""
    frequent = skewed_join(memberships, support.drop("count"), ["item"], "inner")
    return frequent.drop("item").withColumnRenamed("number", "item")


def _decode_pairs(pairs: DataFrame, support: DataFrame) -> DataFrame:
    """Map ID pairs back to items, smaller item first, and add each item's support."""
    for side in "ab":
        item_lookup = support.select("number", struct("item", "count").alias(side))
        pairs = skewed_join(pairs, item_lookup, {f"item_{side}": "number"})
    return pairs.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b", "baskets"
    ).selectExpr(
        "a.item AS item_a",
        "b.item AS item_b",
        "baskets",
        "a.count AS baskets_a",
        "b.count AS baskets_b",
    )


def _compute_basket_sizes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("basket").agg(count("*").alias("size"))


def _estimate_task_count(basket_sizes: DataFrame) -> int:
    """Estimate the number of tasks needed to process these baskets' pairs and items."""
    num_rows = basket_sizes.selectExpr(
        "zeroifnull(sum(size * (size + 1) / 2))"
    ).first()[0]
    return max(
        math.ceil(num_rows / PAIRS_PER_TASK),
        basket_sizes.sparkSession.sparkContext.defaultParallelism,
    )


def _repartition_with_task_id(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` and record the partition ID in ``task``.

    Adaptive execution would size the tasks by input bytes rather than by the pairs they generate.
    """
    task_id = pmod(F.hash(*keys), lit(num_tasks))
    return df.withColumn("task", task_id).repartitionById(num_tasks, "task")


def _add_long_baskets(
    scratch: Workspace,
    counts: DataFrame,
    num_tasks: int,
    long_encoded: DataFrame,
    num_held_out: int,
    tile_size: int,
) -> DataFrame:
    """Add long baskets to ``counts``, holding each item out of its ``num_held_out`` longest."""
    longest_first = [desc("size"), desc("basket")]
    held_out = top_n_per_key(
        long_encoded, ["item"], longest_first, num_held_out
    ).select(*_MEMBERSHIP_COLUMNS)
    remaining = scratch.store(
        skewed_join(long_encoded, held_out, _MEMBERSHIP_COLUMNS, "left_anti")
    )
    num_tile_tasks = _estimate_task_count(_compute_basket_sizes(remaining))
    tile_counts = map(
        _count, _generate_tiled_pairs(remaining, tile_size, num_tile_tasks)
    )
    partial_counts = scratch.store(
        _sum_pair_counts(num_tasks + num_tile_tasks, counts, *tile_counts)
    )

    def find_held_out_pairs(
        item_col: str, other_col: str, other_memberships: DataFrame
    ) -> DataFrame:
        candidates = skewed_join(
            partial_counts.select(*_PAIR_COLUMNS), held_out, {item_col: "item"}, "inner"
        )
        join_keys = {"basket": "basket", other_col: "item"}
        matched = skewed_join(
            candidates,
            other_memberships.select(*_MEMBERSHIP_COLUMNS),
            join_keys,
            "left_semi",
        )
        return matched.selectExpr(*_PAIR_COLUMNS, "1L AS baskets")

    # A basket that both items are held out of matches only the first lookup, so it counts once.
    held_out_counts = find_held_out_pairs(
        *_PAIR_COLUMNS, long_encoded
    ), find_held_out_pairs(*reversed(_PAIR_COLUMNS), remaining)
    return _sum_pair_counts(
        num_tasks + num_tile_tasks, partial_counts, *held_out_counts
    )


def _generate_tiled_pairs(
    memberships: DataFrame, tile_size: int, num_tasks: int
) -> list[DataFrame]:
    """Split each basket into tiles and return its cross-tile and within-tile pairs."""
    tile_id = pmod(xxhash64("item"), ceil(col("size") / tile_size))
    tiles = _collect_item_lists(
        memberships.withColumn("tile", tile_id), "basket", "tile"
    )
    replicated_tiles = tiles.filter("tile > 0").selectExpr(
        "basket", "explode(sequence(0, tile - 1)) AS tile", "items AS visitors"
    )
    tile_pairs = skewed_join(replicated_tiles, tiles, ["basket", "tile"], "inner")
    cross_tile_pairs = (
        _repartition_with_task_id(tile_pairs, num_tasks, "basket", "tile", "visitors")
        .selectExpr("task", "explode(items) AS item", "visitors")
        .selectExpr("task", "item", "explode(visitors) AS visitor")
        .selectExpr(
            "task",
            "least(item, visitor) AS item_a",
            "greatest(item, visitor) AS item_b",
        )
    )
    return [
        cross_tile_pairs,
        _explode_pairs(_repartition_with_task_id(tiles, num_tasks, "basket", "tile")),
    ]


def _collect_item_lists(memberships: DataFrame, *keys: str) -> DataFrame:
    """Collect each group's items into a sorted array. Groups must be about tile-sized at most."""
    return memberships.groupBy(*keys).agg(
        sort_array(collect_list("item")).alias("items")
    )


def _explode_pairs(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.selectExpr(
        "task", "items", "posexplode(items) AS (position, item_b)"
    )
    return exploded.selectExpr(
        "task", "explode(slice(items, 1, position)) AS item_a", "item_b"
    )


def _count(pairs: DataFrame) -> DataFrame:
    """Count pairs within each task without a shuffle, reducing a hot pair to one row per task."""
    return (
        pairs.groupBy("task", *_PAIR_COLUMNS)
        .agg(count("*").alias("baskets"))
        .drop("task")
    )


def _sum_pair_counts(num_tasks: int, *counts: DataFrame) -> DataFrame:
    by_pair = union_all(counts).repartition(num_tasks, *_PAIR_COLUMNS)
    return by_pair.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
