"""Schemas, keys and storage layouts of the two staging tables and five star schema tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """Schema, constraints and storage layout of a warehouse table.

    Attributes:
        name: Table name used in queries.
        columns: DDL string (``"name type, ..."``) in declared order.
        bookkeeping: Internal metadata columns, stored for jobs but hidden from readers.
        defaults: Metadata column -> SQL expression used when the input lacks that column.
        key: Primary key. Parquet doesn't enforce it; ``tunemart.quality`` checks it.
        foreign_keys: Column -> parent table, whose primary key has the same name as the column.
        max_length: Column -> maximum number of characters accepted on load.
        distribute_by: Bucketing column. Rows with the same value share a bucket.
        whole_buckets: Whether to write one file per bucket, even if a hot key makes it large.
        sort_by: Columns to sort by within each file.
        partition_by: Partition columns.
        batched: Whether rows are written in labelled batches, each to its own directory, which
            is overwritten on retry.
    """

    name: str
    columns: str
    bookkeeping: str = ""
    defaults: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    max_length: Mapping[str, int] = field(default_factory=dict)
    distribute_by: str | None = None
    whole_buckets: bool = False
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    batched: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Mapping of declared column names to Spark SQL types."""
        return _parse_column_types(self.columns)

    @property
    def names(self) -> list[str]:
        """Declared column names, in order."""
        return list(self.types)

    @property
    def stored_types(self) -> dict[str, str]:
        """Types of declared and metadata columns in storage order, with partition columns last."""
        types = self.types | _parse_column_types(self.bookkeeping)
        data_cols = [name for name in types if name not in self.partition_by]
        return {name: types[name] for name in (*data_cols, *self.partition_by)}

    def plain(self, **overrides) -> Table:
        """Return a copy without metadata columns or partitioning, with ``overrides`` applied."""
        return replace(
            self, **{"bookkeeping": "", "defaults": {}, "partition_by": ()} | overrides
        )


def _parse_column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(",") if column.strip())


STAGING_EVENTS = Table(
    "staging_events",
    """artist string, auth string, first_name string, gender string, item_in_session int,
       last_name string, length double, level string, location string, method string,
       page string, registration double, session_id bigint, song string, status int,
       ts bigint, user_agent string, user_id bigint""",
    # Track each row's source file so the row can be retracted later.
    bookkeeping="file_path string",
    defaults={"file_path": "string(NULL)"},
    max_length={"gender": 1},
    batched=True,
)

STAGING_SONGS = Table(
    "staging_songs",
    """num_songs int, artist_id string, artist_latitude string, artist_longitude string,
       artist_location string, artist_name string, song_id string, title string,
       duration double, year int""",
    batched=True,
)

SONGPLAYS = Table(
    "songplays",
    """songplay_id string, start_time timestamp, user_id string, level string, song_id string,
       artist_id string, session_id string, location string, user_agent string""",
    # Plays with no catalogue match retain their title and go in a separate partition, so a
    # backfill only needs to rewrite that partition.
    bookkeeping="unlisted_title string, was_unlisted boolean",
    defaults={
        "unlisted_title": "string(NULL)",
        "was_unlisted": "unlisted_title IS NOT NULL",
    },
    partition_by=("was_unlisted",),
    key="songplay_id",
    foreign_keys={
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
        "start_time": "time",
    },
    distribute_by="songplay_id",
    sort_by=("start_time", "user_id", "song_id", "artist_id"),
)

USERS = Table(
    "users",
    "user_id string, first_name string, last_name string, gender string, level string",
    bookkeeping="last_ts bigint, last_session_id bigint, last_item_in_session int",
    key="user_id",
    sort_by=("user_id",),
)

SONGS = Table(
    "songs",
    "song_id string, title string, artist_id string, year int, duration double",
    key="song_id",
    foreign_keys={"artist_id": "artists"},
    distribute_by="song_id",
    sort_by=("artist_id", "song_id"),
)

ARTISTS = Table(
    "artists",
    "artist_id string, name string, location string, latitude string, longitude string",
    key="artist_id",
    sort_by=("artist_id",),
)

TIME = Table(
    "time",
    "start_time timestamp, hour int, day int, week int, month int, year int, weekday string",
    key="start_time",
    sort_by=("start_time",),
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
WAREHOUSE_TABLES = (*STAGING_TABLES, *STAR_TABLES)
