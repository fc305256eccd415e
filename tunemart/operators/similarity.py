"""A Jaccard similarity self-join that avoids collecting sets and joining on frequent items.

Candidate pairs come from locality-sensitive hashing (LSH) on bands of MinHash values (Broder,
1997), where dissimilar sets almost never collide. Size and fixed-width bitmap filters prune most
candidates inside the join (Sandes, Teodoro and Melo, "Bitmap Filter", 2017), and the rest are
verified exactly. At any input size, the false negative rate is under 1% for pairs exactly at the
threshold, and lower for pairs above it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, greatest, least, xxhash64

from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.sinks.scratch import materialize, workspace

_BITMAP_COLUMNS = [f"word_{i}" for i in range(8)]

# Each band takes one MinHash value from each of up to five groups. The group size is prime, so
# _GROUP_SIZE**2 bands can be formed with no two sharing more than one value.
_GROUPS = 5
_GROUP_SIZE = 19
# Expected number of matching bands for a pair exactly at the threshold.
_EXPECTED_COLLISIONS = 8


def find_similar_sets(
    memberships: DataFrame,
    threshold: Fraction,
    min_size: int = 1,
    tile_size: int = 1024,
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with their exact ``shared`` count and ``similarity``.

    ``memberships`` must hold distinct, non-null (owner, item) rows. Pairs below ``threshold`` and
    sets smaller than ``min_size`` are excluded. Each LSH bucket is split into tiles of about
    ``tile_size`` sets, which spreads the comparisons for a large bucket across tasks.
    """
    with workspace(memberships.sparkSession) as work:
        items = work.store(memberships.select("owner", "item"))
        signatures = work.store(
            _compute_signatures(items).filter(col("size") >= min_size)
        )
        candidates = _find_candidate_pairs(
            _assign_lsh_buckets(signatures, threshold), threshold, tile_size
        )
        smaller_set_items = lookup_join(
            candidates, items, {"other_owner": "owner"}, "inner"
        )
        overlaps = (
            lookup_join(smaller_set_items, items, ["owner", "item"], "left_semi")
            .groupBy("owner", "other_owner", "both_sizes")
            .agg(count("*").alias("shared"))
        )
        union_size = col("both_sizes") - col("shared")
        similar_pairs = materialize(
            overlaps.filter(_ratio_at_least(col("shared"), threshold, union_size))
        )
    return similar_pairs.select(
        least("owner", "other_owner").alias("owner_a"),
        greatest("owner", "other_owner").alias("owner_b"),
        "shared",
        (col("shared") / union_size).alias("similarity"),
    )


def _compute_signatures(items: DataFrame) -> DataFrame:
    """Compute each owner's set size, bitmap and MinHash signature.

    Uses a single aggregation that supports map-side combining.
    """
    bit = f"pmod(hashed, {64 * len(_BITMAP_COLUMNS)})"
    minhashes = ", ".join(
        f"min(hash(hashed, {seed}))" for seed in range(_GROUPS * _GROUP_SIZE)
    )
    hashed = items.withColumn("hashed", xxhash64("item"))
    return hashed.groupBy("owner").agg(
        count("*").alias("size"),
        expr(f"array({minhashes})").alias("minima"),
        *[
            expr(
                f"bit_xor(if({bit} DIV 64 = {i}, shiftleft(1L, {bit} % 64), 0L))"
            ).alias(word)
            for i, word in enumerate(_BITMAP_COLUMNS)
        ],
    )


def _assign_lsh_buckets(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to one LSH bucket (``place``) per band, dropping single-set buckets."""
    bands_by_width = {
        n: math.ceil(_EXPECTED_COLLISIONS / threshold**n) for n in range(1, _GROUPS + 1)
    }
    width = max(
        n for n, bands in bands_by_width.items() if n == 1 or bands <= _GROUP_SIZE**2
    )
    band_values = ", ".join(
        f"minima[{n * _GROUP_SIZE} + (band + {n} * (band DIV {_GROUP_SIZE})) % {_GROUP_SIZE}]"
        for n in range(width)
    )
    banded = signatures.selectExpr(
        "*", f"explode(sequence(0, {bands_by_width[width] - 1})) AS band"
    )
    banded = banded.selectExpr("owner", f"xxhash64(band, {band_values}) AS place")
    bucket_sizes = (
        banded.groupBy("place").agg(count("*").alias("crowd")).filter("crowd > 1")
    )
    bucket_members = skewed_join(banded, bucket_sizes, ["place"], "inner")
    return lookup_join(bucket_members, signatures.drop("minima"), ["owner"], "inner")


def _find_candidate_pairs(
    bucket_members: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Return the distinct pairs that share a bucket and pass the size and bitmap filters.

    In each pair, the ``owner`` set is at least as large as the ``other_owner`` set.
    """
    set_cols = ["owner", "size", *_BITMAP_COLUMNS]
    num_tiles = f"ceil(crowd / {tile_size})"
    larger = bucket_members.selectExpr(
        "place", f"explode(sequence(0, {num_tiles} - 1)) AS tile", *set_cols
    )
    smaller = bucket_members.selectExpr(
        "place",
        f"pmod(xxhash64(owner), {num_tiles}) AS tile",
        *[f"{name} AS other_{name}" for name in set_cols],
    )
    total_size = col("size") + col("other_size")
    # The Hamming distance between the bitmaps is a lower bound on the symmetric difference size.
    distance = expr(
        " + ".join(f"bit_count({word} ^ other_{word})" for word in _BITMAP_COLUMNS)
    )
    return (
        lookup_join(larger, smaller, ["place", "tile"], "inner")
        .filter("size > other_size OR size = other_size AND owner > other_owner")
        .filter(_ratio_at_least(col("other_size"), threshold, col("size")))
        .filter(
            _ratio_at_least(total_size - distance, threshold, total_size + distance)
        )
        .select("owner", "other_owner", total_size.alias("both_sizes"))
        .distinct()
    )


def _ratio_at_least(
    numerator: Column, threshold: Fraction, denominator: Column
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator
