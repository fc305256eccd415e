"""Catalogue matching: demand for unmatched titles and their likely matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trim, when

from tunemart.functions.clock import millis_to_timestamp
from tunemart.functions.events import has_time
from tunemart.functions.text import lower_case, normal_title
from tunemart.operators.edit_distance import edit_distance_join
from tunemart.operators.graphs import find_connected_components
from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.operators.ranking import min_row_per_key
from tunemart.plans import star


def find_unmatched_titles(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count plays and listeners by title and artist for plays with no catalogue match."""
    unmatched = star.unmatched(star.plays(events).dropna(subset=["song"]), catalogue)
    valid_ts = when(has_time(), col("ts"))
    return unmatched.groupBy("song", "artist").agg(
        count("*").alias("plays"),
        count_distinct("user_id").alias("listeners"),
        millis_to_timestamp(F.min(valid_ts)).alias("first_played"),
        millis_to_timestamp(F.max(valid_ts)).alias("last_played"),
    )


def find_normalized_matches(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find unmatched titles that match after case, whitespace and Unicode normalization.

    Both sides are deduplicated first to avoid normalizing the same title repeatedly.
    """
    unmatched = (
        _count_unmatched_plays(events, catalogue, "song")
        .filter(col("song").rlike(r"\S"))
        .withColumn("normal_title", normal_title(col("song")))
    )
    title_lookup = (
        catalogue.select("title", "song_id")
        .dropna()
        .distinct()
        .select(normal_title(col("title")).alias("normal_title"), "song_id")
        .groupBy("normal_title")
        .agg(
            F.min("song_id").alias("song_id"),
            count_distinct("song_id").alias("candidates"),
        )
    )
    matched = skewed_join(unmatched, title_lookup, ["normal_title"], "inner")
    return matched.select("song", "normal_title", "song_id", "candidates", "plays")


def find_fuzzy_matches(
    events: DataFrame, catalogue: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Match each unmatched title to the same artist's closest song by edit distance."""
    unmatched = _count_unmatched_plays(events, catalogue, "artist", "song")
    title_lookup = (
        catalogue.selectExpr("artist_name AS artist", "title", "song_id")
        .dropna()
        .groupBy("artist", "title")
        .agg(F.min("song_id").alias("song_id"))
    )
    candidates = edit_distance_join(
        unmatched, title_lookup, "artist", "song", "title", max_distance
    )
    best_matches = min_row_per_key(
        candidates, unmatched.columns, ["distance", "song_id", "title"]
    )
    return best_matches.select(
        "artist", "song", "song_id", "title", "distance", "plays"
    )


def cluster_artist_ids(catalogue: DataFrame) -> DataFrame:
    """Cluster artist IDs into connected components linked by shared names.

    Each ID is linked to the minimum ID for its name instead of pairwise, so the edge count is
    linear in the number of IDs that share a name.
    """
    valid_rows = catalogue.filter(col("artist_id").isNotNull())
    normalized_name = trim(lower_case(col("artist_name"))).alias("name")
    artist_names = (
        valid_rows.select("artist_id", normalized_name).filter("name != ''").distinct()
    )
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("b"))
    edges = skewed_join(artist_names, min_ids, ["name"]).selectExpr(
        "artist_id AS a", "b"
    )
    components = find_connected_components(edges)

    clustered = lookup_join(
        valid_rows.select("artist_id").distinct(), components, {"artist_id": "node"}
    )
    members = clustered.selectExpr(
        "artist_id", "coalesce(root, artist_id) AS cluster_id"
    )
    cluster_sizes = components.groupBy("root").agg(
        (count("*") + 1).alias("cluster_size")
    )
    return skewed_join(members, cluster_sizes, {"cluster_id": "root"}).fillna(
        {"cluster_size": 1}
    )


def _count_unmatched_plays(
    events: DataFrame, catalogue: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``plays`` with no catalogue match by ``group_cols``, excluding null keys."""
    plays = star.plays(events).select(*group_cols).dropna()
    return star.unmatched(
        plays.groupBy(*group_cols).agg(count("*").alias("plays")), catalogue
    )
