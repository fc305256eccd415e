"""Readers for a folder of Parquet tables holding staged data and the next raw delivery."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunemart.plans.staging import Staged
from tunemart.sinks.folders import Folder
from tunemart.sinks.warehouse import Warehouse
from tunemart.sources import delivery
from tunemart.sources.delivery import Feed
from tunemart.sources.files import create_stream_reader
from tunemart.tables import STAGING_EVENTS, STAGING_SONGS, Table


@dataclass(frozen=True)
class Dataset:
    """Tables stored at ``<folder>/<name>.parquet``, each a single file or a directory.

    Tables are read with explicit schemas, so opening one does not trigger a Spark job. The folder
    may also be a warehouse root, which contains the two staging tables but no raw delivery.
    """

    spark: SparkSession
    folder: str

    def events(self) -> DataFrame:
        """Read the staged activity events."""
        return self._read(STAGING_EVENTS)

    def songs(self) -> DataFrame:
        """Read the staged catalogue records."""
        return self._read(STAGING_SONGS)

    def log_lines(self) -> DataFrame:
        """Read the raw log lines from the delivery."""
        return delivery.read_log_lines(self.spark, self.location("event_log_lines"))

    def path_file(self) -> DataFrame:
        """Read the JSONPaths that map log fields to columns."""
        return delivery.read_paths(self.spark, self.location("log_jsonpaths"))

    def event_feed(self) -> Feed:
        """Return the raw log lines as a feed ready for loading."""
        return delivery.event_feed(self.log_lines(), self.path_file())

    def song_feed(self) -> Feed:
        """Return the raw song files as a feed ready for loading."""
        return delivery.song_feed(
            delivery.read_song_files(self.spark, self.location("song_files"))
        )

    def event_stream(self) -> DataFrame:
        """Read the staged events as a stream that picks up new files."""
        return self._stream(STAGING_EVENTS.name, STAGING_EVENTS.columns)

    def log_line_stream(self) -> DataFrame:
        """Read the raw log lines as a stream that picks up new files."""
        return self._stream("event_log_lines", delivery.LANDED_LINES_SCHEMA)

    def location(self, table_name: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table_name}.parquet"

    def _read(self, table: Table) -> DataFrame:
        if Warehouse.lies_in(self.spark, self.folder):
            warehouse = Warehouse(self.spark, self.folder)
            return Staged.stored(warehouse, table).rows.select(*table.names)
        return self.spark.read.schema(table.columns).parquet(self.location(table.name))

    def _stream(self, table_name: str, schema: str) -> DataFrame:
        if not Folder(self.spark, self.folder).holds(f"{table_name}.parquet"):
            raise FileNotFoundError(
                f"there is no {self.location(table_name)} to stream from"
            )
        # The file source treats a plain path as a directory; a glob also matches a single file.
        return (
            create_stream_reader(self.spark)
            .schema(schema)
            .parquet(f"{self.folder}/{{{table_name}.parquet}}")
        )
