"""Transform staged events and songs into the fact table and its four dimensions."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, rint

from tunemart.functions.clock import calendar_parts, millis_to_timestamp
from tunemart.functions.events import is_play
from tunemart.functions.keys import songplay_key
from tunemart.operators.codebook import Codebook
from tunemart.operators.fanout import fanout_join
from tunemart.operators.joins import lookup_join, anti_join
from tunemart.operators.ranking import max_row_per_key, min_row_per_key, max_per_key
from tunemart.sinks.scratch import materialize
from tunemart.tables import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table

TITLE_JOIN_KEYS = {"song": "title"}

# Above this row count Spark is unlikely to broadcast the catalogue, so the join shuffles the plays.
SMALL_CATALOGUE = 100_000

# Long, frequently repeated strings that account for much of each play's row size.
_DICTIONARY_ENCODED_COLUMNS = ("location", "user_agent")

# Event columns that identify the recording being played.
RECORDING_COLUMNS = ("song", "artist", "length")

# Sort order for selecting a user's latest state; the attribute columns are only tie-breakers.
USER_RECENCY_COLUMNS = (
    "last_ts",
    "last_session_id",
    "last_item_in_session",
    "level",
    "first_name",
    "last_name",
    "gender",
)

# Artists dimension column -> staged catalogue column.
ARTIST_ATTRIBUTES = {
    name: f"artist_{name}" for name in ARTISTS.names if name != ARTISTS.key
}


class Rules(NamedTuple):
    """Flags that enable ``unique_songs``, ``strict_songplays`` and Z-ordering of both tables."""

    unique_songs: bool = False
    one_fact_per_play: bool = False
    interleaved: bool = False


def plays(events: DataFrame) -> DataFrame:
    """Filter events to song plays."""
    return events.filter(is_play())


def filter_signed_in_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null ``user_id``."""
    return events.filter(col("user_id").isNotNull())


def join_songs_by_title(plays_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join plays to the catalogue on exact title, adding song_id and artist_id for every match."""
    return _join_listings(plays_df, catalogue.select("title", "song_id", "artist_id"))


def unmatched(plays_df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return rows whose ``song`` matches no catalogue title."""
    return anti_join(plays_df, catalogue, TITLE_JOIN_KEYS)


def match_recordings(
    plays_df: DataFrame, catalogue: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Match each play to at most one song by title, artist and closest duration.

    A song's duration may differ from the play's length by up to ``tolerance`` seconds. Matching
    runs once per distinct (title, artist, length) and only searches neighbouring duration buckets,
    so popular songs and titles with many recordings do not cause a join explosion.
    """

    def add_duration_bucket(df: DataFrame, duration_column: str) -> DataFrame:
        finite_df = df.filter(F.abs(duration_column) < math.inf).distinct()
        return finite_df.withColumn(
            "band", rint(col(duration_column) / (2 * tolerance))
        )

    songs_df = catalogue.filter(col("song_id").isNotNull()).select(
        "title", "artist_name", "duration", "song_id", "artist_id"
    )
    bucketed_songs_df = add_duration_bucket(songs_df, "duration").withColumn(
        "band", explode(array(col("band") - 1, "band", col("band") + 1))
    )
    join_keys = {"song": "title", "artist": "artist_name", "band": "band"}
    candidates_df = (
        lookup_join(
            add_duration_bucket(plays_df.select(*RECORDING_COLUMNS), "length"),
            bucketed_songs_df,
            join_keys,
            "inner",
        )
        .withColumn("difference", F.abs(col("duration") - col("length")))
        .filter(col("difference") <= tolerance)
    )
    best_matches_df = min_row_per_key(
        candidates_df, RECORDING_COLUMNS, ["difference", "song_id", "artist_id"]
    )
    # Materialize the matches so Spark knows their size and can broadcast them if they are small.
    return lookup_join(
        plays_df, materialize(best_matches_df.drop("difference")), RECORDING_COLUMNS
    )


def fact_rows(matched_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Project plays already joined to songs onto the fact schema, plus any ``extra_columns``."""
    return matched_df.select(
        songplay_key(col("user_id"), col("song_id"), col("ts")).alias("songplay_id"),
        millis_to_timestamp("ts").alias("start_time"),
        col("user_id").cast("string").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        col("session_id").cast("string").alias("session_id"),
        "location",
        "user_agent",
        *extra_columns,
    )


def songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the fact table with one row per play and title match, keeping unmatched plays."""
    return fact_rows(join_songs_by_title(plays(events), catalogue))


def repairable_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build ``songplays``, recording titles missing from the catalogue in ``unlisted_title``."""
    song_lookup_df = catalogue.selectExpr(
        "title", "song_id", "artist_id", "true AS listed"
    )
    matched_df = _join_listings(plays(events), song_lookup_df)
    flagged_df = matched_df.selectExpr("*", "if(listed, NULL, song) AS unlisted_title")
    return fact_rows(flagged_df, "unlisted_title")


def strict_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the fact table with exactly one row per play, matched on title, artist and length."""
    return fact_rows(match_recordings(plays(events), catalogue))


def extract_user_states(events: DataFrame) -> DataFrame:
    """Extract the user attributes and ordering columns from each signed-in event."""
    column_mapping = {
        name: f"last_{name}" for name in ("ts", "session_id", "item_in_session")
    }
    return (
        filter_signed_in_events(events)
        .withColumnsRenamed(column_mapping)
        .select("user_id", *USER_RECENCY_COLUMNS)
    )


def get_latest_user_states(events: DataFrame) -> DataFrame:
    """Return the attributes and ordering columns from each user's latest event."""
    return max_row_per_key(
        extract_user_states(events), ["user_id"], USER_RECENCY_COLUMNS
    )


def users(events: DataFrame) -> DataFrame:
    """Build the users dimension, including the metadata columns needed by later merges."""
    latest_df = get_latest_user_states(events).withColumn(
        "user_id", col("user_id").cast("string")
    )
    return latest_df.select(*USERS.stored_types)


def songs(catalogue: DataFrame) -> DataFrame:
    """Build the songs dimension with one row per catalogue row."""
    return catalogue.select(*SONGS.names)


def unique_songs(catalogue: DataFrame) -> DataFrame:
    """Build the songs dimension deduplicated by song_id, keeping the latest release."""
    valid_df = songs(catalogue).filter(col("song_id").isNotNull())
    return max_row_per_key(
        valid_df, ["song_id"], ["year", "duration", "title", "artist_id"]
    )


def artists(catalogue: DataFrame) -> DataFrame:
    """Build the artists dimension from the lexicographic maximum of each attribute per artist."""
    return max_per_key(catalogue, "artist_id", ARTIST_ATTRIBUTES)


def times(facts_df: DataFrame) -> DataFrame:
    """Derive calendar columns from each row's ``start_time``."""
    return facts_df.select("start_time").withColumns(calendar_parts("start_time"))


def build_time_dimension(facts_df: DataFrame) -> DataFrame:
    """Build the time dimension, deduplicated by ``start_time`` to prevent join fan-out."""
    return times(facts_df.select("start_time").distinct())


def build_time_dimension_from_events(events: DataFrame) -> DataFrame:
    """Build the same table as ``build_time_dimension`` from events alone, without the catalogue."""
    return build_time_dimension(
        plays(events).select(millis_to_timestamp("ts").alias("start_time"))
    )


def build_unconstrained_table(
    table: Table, events: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build a star schema table without enforcing keys; ``time`` gets one row per fact row."""
    builders = {
        SONGPLAYS: lambda: songplays(events, catalogue),
        USERS: lambda: users(events).select(*USERS.names),
        SONGS: lambda: songs(catalogue),
        ARTISTS: lambda: artists(catalogue),
        TIME: lambda: times(songplays(events, catalogue)),
    }
    return builders[table]()


def build_unconstrained_star(
    events: DataFrame, catalogue: DataFrame
) -> dict[Table, DataFrame]:
    """Build all five star schema tables without enforcing keys."""
    tables = {
        table: build_unconstrained_table(table, events, catalogue)
        for table in (SONGPLAYS, USERS, SONGS, ARTISTS)
    }
    return tables | {TIME: times(tables[SONGPLAYS])}


def _join_listings(plays_df: DataFrame, song_lookup_df: DataFrame) -> DataFrame:
    """Join plays to songs on title, dictionary-encoding long strings if a shuffle is expected."""
    columns_to_encode = [
        name for name in _DICTIONARY_ENCODED_COLUMNS if name in plays_df.columns
    ]
    if (
        not columns_to_encode
        or plays_df.isStreaming
        or song_lookup_df.count() <= SMALL_CATALOGUE
    ):
        return fanout_join(plays_df, song_lookup_df, TITLE_JOIN_KEYS)
    codebook = Codebook.of(plays_df, columns_to_encode)
    return codebook.decoded(
        fanout_join(codebook.encoded(plays_df), song_lookup_df, TITLE_JOIN_KEYS)
    )
