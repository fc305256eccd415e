"""Configuration shared by all warehouse jobs."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tunemart.plans.star import Rules
from tunemart.sinks.warehouse import Warehouse
from tunemart.sources import delivery
from tunemart.sources.bundles import split_records
from tunemart.sources.delivery import Feed, Field


@dataclass(frozen=True)
class Settings:
    """Data locations and load options. Credentials belong in Spark's Hadoop configuration.

    Attributes:
        log_data: Folder of activity logs, one JSON object per line.
        log_jsonpaths: JSONPaths file that maps log fields to staging columns.
        song_data: Folder of catalogue files, one JSON object per file.
        warehouse: Root folder of the warehouse tables.
        database: Database name used to query the tables from SQL.
        buckets: Number of buckets per large table. If set, the star schema is written in its
            declared layout.
        interleaved: With ``buckets``, sort songplays and songs with equal weight on each sort key.
        strict: Fail on the first rejected record instead of quarantining it.
        whole_files: When appending, reject any file that contains a rejected record.
        unique_songs: Deduplicate ``songs`` by song_id, keeping the latest release.
        one_fact_per_play: Join plays on title, artist and length instead of on title alone.
        multi_record_songs: Allow any number of JSON objects per catalogue file.
        extra_log_fields: Additional staging_events columns, each with a name, type and path.

    Each input may instead point to a ``.parquet`` landing table containing its raw text.
    """

    log_data: str
    log_jsonpaths: str
    song_data: str
    warehouse: str
    database: str | None = None
    buckets: int | None = None
    strict: bool = False
    whole_files: bool = False
    unique_songs: bool = False
    one_fact_per_play: bool = False
    interleaved: bool = False
    multi_record_songs: bool = False
    extra_log_fields: Sequence[Mapping[str, str]] = ()

    @classmethod
    def from_file(cls, path: str) -> Settings:
        """Read a TOML file whose keys are the attribute names."""
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    @property
    def rules(self) -> Rules:
        """Options for building the star schema."""
        return Rules(self.unique_songs, self.one_fact_per_play, self.interleaved)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        """Open the warehouse, including any tables published by earlier jobs."""
        return Warehouse(spark, self.warehouse, self.database, self.buckets)

    def feeds(self, spark: SparkSession) -> list[Feed]:
        """Return the event and song feeds."""
        lines_df = delivery.read_log_lines(spark, self.log_data)
        event_feed = delivery.event_feed(
            lines_df, delivery.read_paths(spark, self.log_jsonpaths)
        )
        songs_df = delivery.read_song_files(spark, self.song_data)
        return [
            event_feed.with_fields([Field(**field) for field in self.extra_log_fields]),
            delivery.song_feed(
                split_records(songs_df) if self.multi_record_songs else songs_df
            ),
        ]
