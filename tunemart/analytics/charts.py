"""Song and artist rankings, and catalogue aggregates by release decade and location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    when,
    zeroifnull,
)

from tunemart.functions.clock import week_start
from tunemart.functions.text import floor_coordinate
from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.operators.ranking import top_n_overall, top_n_per_key
from tunemart.plans import star
from tunemart.sinks.scratch import materialize


def rank_top_songs(
    events: DataFrame, catalogue: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the top songs by distinct fact table keys, with their titles and artists.

    Within a song, user and timestamp determine the key, so no hashing is needed. Songs that have
    a single title and share it have identical plays. They are counted once, under their minimum
    song_id, to avoid join fan-out on popular titles with many covers.
    """
    song_titles = catalogue.select("song_id", "title").dropna().distinct()
    single_title = when(count("*") == 1, F.min("title")).alias("title")
    songs = song_titles.groupBy("song_id").agg(single_title)
    canonical_ids = songs.groupBy("title").agg(F.min("song_id").alias("namesake"))
    id_mapping = skewed_join(songs, canonical_ids, ["title"]).selectExpr(
        "song_id", "coalesce(namesake, song_id) AS counted_as"
    )
    canonical_titles = skewed_join(
        song_titles, id_mapping.filter("song_id = counted_as"), ["song_id"], "inner"
    )
    totals = (
        skewed_join(star.plays(events), canonical_titles, star.TITLE_JOIN_KEYS, "inner")
        .select("counted_as", "user_id", "ts")
        .distinct()
        .groupBy("counted_as")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    song_totals = skewed_join(id_mapping, totals, ["counted_as"], "inner")
    chart = top_n_overall(song_totals, [desc("plays"), "song_id"], top_n)
    with_titles = lookup_join(chart, star.unique_songs(catalogue), ["song_id"], "inner")
    return _with_artist_name(with_titles, catalogue).selectExpr(
        "place", "song_id", "title", "name AS artist_name", "plays", "listeners"
    )


def rank_artists_by_week(
    events: DataFrame, catalogue: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return each week's most played artists, with their previous week's rank and play count.

    The previous rank may fall outside the top N. It is computed by counting higher-ranked
    artists, which avoids a full sort of each week.
    """
    dated_events = events.withColumn("week_start", week_start("ts")).dropna(
        subset=["week_start"]
    )
    weekly_counts = materialize(
        _count_artist_plays(dated_events, catalogue, "week_start")
    )
    join_keys = ["week_start", "artist_id"]
    prev_counts = weekly_counts.selectExpr(
        "date_add(week_start, 7) AS week_start", "artist_id", "plays AS previous_plays"
    )
    chart = top_n_per_key(
        weekly_counts, ["week_start"], [desc("plays"), "artist_id"], top_n
    )

    chart_prev_counts = lookup_join(
        prev_counts, chart.select(*join_keys), join_keys, "left_semi"
    )
    comparison_counts = prev_counts.toDF("week_start", "rival", "rival_plays")
    prev_ranks = (
        skewed_join(comparison_counts, chart_prev_counts, ["week_start"], "inner")
        .filter(
            "if(rival_plays = previous_plays, rival <= artist_id, rival_plays > previous_plays)"
        )
        .groupBy(*join_keys, "previous_plays")
        .agg(count("*").cast("int").alias("previous_place"))
    )
    with_prev_ranks = lookup_join(chart, prev_ranks, join_keys).fillna(
        {"previous_plays": 0}
    )
    return _with_artist_name(with_prev_ranks, catalogue).select(
        "week_start",
        "place",
        "artist_id",
        "name",
        "plays",
        "previous_place",
        "previous_plays",
    )


def rank_artists_by_location(
    events: DataFrame, catalogue: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each location's top artists by listener count, with their share of its listeners."""
    play_counts = materialize(
        _match_plays_to_recordings(
            events.filter("user_id IS NOT NULL AND location != ''"), catalogue
        )
        .filter(col("artist_id").isNotNull())
        .groupBy("location", "artist_id", "user_id")
        .count()
    )
    artist_totals = play_counts.groupBy("location", "artist_id").agg(
        count("*").alias("listeners"), F.sum("count").alias("plays")
    )
    location_totals = play_counts.groupBy("location").agg(
        count_distinct("user_id").alias("residents")
    )
    order_by = [desc("listeners"), desc("plays"), "artist_id"]
    chart = top_n_per_key(artist_totals, ["location"], order_by, top_n).join(
        location_totals, "location"
    )
    reach = (col("listeners") / col("residents")).alias("reach")
    return _with_artist_name(chart, catalogue).select(
        "location", "place", "artist_id", "name", "listeners", "plays", reach
    )


def aggregate_by_release_decade(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count catalogue songs, played songs, plays and listeners per release decade."""
    decade = when(col("year") > 0, _floor_to_ten(col("year"))).alias("decade")
    songs = star.unique_songs(catalogue).select("song_id", decade)
    play_stats = (
        skewed_join(
            _match_plays_to_recordings(events, catalogue), songs, ["song_id"], "inner"
        )
        .groupBy("decade")
        .agg(
            count_distinct("song_id").alias("played_songs"),
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
        )
    )
    song_counts = songs.groupBy("decade").agg(count("*").alias("songs"))
    decade_stats = lookup_join(song_counts, play_stats, ["decade"], nulls_match=True)
    return decade_stats.fillna(0, ["played_songs", "plays", "listeners"])


def aggregate_by_geo_grid(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count artists and plays per 10-degree grid cell; invalid coordinates share a null cell."""
    latitude = floor_coordinate(col("latitude"), 90)
    longitude = floor_coordinate(col("longitude"), 180)
    artist_cells = (
        star.artists(catalogue.filter(col("artist_id").isNotNull()))
        .select("artist_id", latitude.alias("lat"), longitude.alias("lon"))
        .select(
            "artist_id",
            when(col("lon").isNotNull(), _floor_to_ten(col("lat"))).alias("lat_cell"),
            when(col("lat").isNotNull(), _floor_to_ten(col("lon"))).alias("lon_cell"),
        )
    )
    return (
        artist_cells.join(_count_artist_plays(events, catalogue), "artist_id", "left")
        .groupBy("lat_cell", "lon_cell")
        .agg(count("*").alias("artists"), F.sum(zeroifnull("plays")).alias("plays"))
    )


def _match_plays_to_recordings(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    return star.match_recordings(star.plays(events), catalogue)


def _count_artist_plays(
    events: DataFrame, catalogue: DataFrame, *group_cols: str
) -> DataFrame:
    """Count ``plays`` per group and matched artist_id, pre-aggregating before the join."""
    play_counts = (
        star.plays(events).groupBy(*group_cols, *star.RECORDING_COLUMNS).count()
    )
    matched = star.match_recordings(play_counts, catalogue).dropna(subset=["artist_id"])
    return matched.groupBy(*group_cols, "artist_id").agg(F.sum("count").alias("plays"))


def _with_artist_name(chart: DataFrame, catalogue: DataFrame) -> DataFrame:
    return lookup_join(
        chart, star.artists(catalogue).select("artist_id", "name"), ["artist_id"]
    )


def _floor_to_ten(value: Column) -> Column:
    return value - pmod(value, lit(10))
