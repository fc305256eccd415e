"""Input feeds and readers for raw activity logs, their JSONPaths file, and raw song files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tunemart.operators.frames import rebalance_scan
from tunemart.sources import files
from tunemart.sources.jsonpaths import (
    ColumnPaths,
    parse_json_path,
    map_paths_by_name,
    map_paths_by_position,
)
from tunemart.sources.records import get_accepted_records, parse_records
from tunemart.tables import STAGING_EVENTS, STAGING_SONGS, Table

# Schemas for raw input that an upstream collector has already landed as Parquet.
LANDED_LINES_SCHEMA = "file_path string, line_no bigint, line string"
LANDED_FILES_SCHEMA = "file_path string, content string"
LANDED_PATHS_SCHEMA = "column_no bigint, json_path string"


class Field(NamedTuple):
    """An additional staging column, defined by its ``name``, ``type`` and JSON ``path``."""

    name: str
    type: str
    path: str


@dataclass(frozen=True)
class Feed:
    """Raw records from one source and their mapping to a staging table.

    Attributes:
        source: Feed name used in reports.
        records: ``raw`` JSON text with its ``file_path`` and position in the file.
        table: Target staging table, which defines the schema.
        paths: JSON path of each column's value.
    """

    source: str
    records: DataFrame
    table: Table
    paths: ColumnPaths

    def with_fields(self, fields: Sequence[Field]) -> Feed:
        """Return a copy of the feed with ``fields`` appended to the target schema."""
        table, paths = self.table, dict(self.paths)
        for name, dtype, path in fields:
            if not re.fullmatch(
                r"[a-z]\w* (string|int|bigint|double)", f"{name} {dtype}", re.ASCII
            ):
                raise ValueError(
                    f"a load can't fill a column {name!r} of type {dtype!r}"
                )
            if name in table.stored_types:
                raise ValueError(f"{table.name} already has a column {name}")
            table = replace(table, columns=f"{table.columns}, {name} {dtype}")
            paths[name] = parse_json_path(path)
        return replace(self, table=table, paths=paths)

    def parsed(self) -> DataFrame:
        """Parse each record into a typed row with its validation status in ``verdict``."""
        return parse_records(self.records, self.table, self.paths)

    def rows(self) -> DataFrame:
        """Return the accepted records in the staging table's schema."""
        return get_accepted_records(self.parsed()).select(*self.table.names)


def event_feed(lines_df: DataFrame, jsonpaths_df: DataFrame) -> Feed:
    """Build a feed from batch or streaming log lines, mapping JSON paths to columns by position."""
    paths = map_paths_by_position(jsonpaths_df, STAGING_EVENTS)
    return Feed(
        "events", lines_df.withColumnRenamed("line", "raw"), STAGING_EVENTS, paths
    )


def song_feed(records_df: DataFrame) -> Feed:
    """Build a feed from song records (one per file or line), mapping keys to columns by name."""
    if "content" in records_df.columns:
        records_df = records_df.withColumn("line_no", lit(1).cast("bigint"))
    records_df = records_df.withColumnsRenamed({"content": "raw", "line": "raw"})
    return Feed("songs", records_df, STAGING_SONGS, map_paths_by_name(STAGING_SONGS))


def read_log_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read log lines from a folder of JSON files or a ``.parquet`` landing table."""
    if _is_parquet_path(location):
        return rebalance_scan(spark.read.schema(LANDED_LINES_SCHEMA).parquet(location))
    return rebalance_scan(files.read_json_lines(spark, location))


def read_song_files(spark: SparkSession, location: str) -> DataFrame:
    """Read song files from a folder of JSON files or a ``.parquet`` landing table."""
    if _is_parquet_path(location):
        return spark.read.schema(LANDED_FILES_SCHEMA).parquet(location)
    return files.read_json_documents(spark, location)


def read_paths(spark: SparkSession, location: str) -> DataFrame:
    """Read the JSONPaths mapping from a JSON document or a ``.parquet`` landing table."""
    if _is_parquet_path(location):
        return spark.read.schema(LANDED_PATHS_SCHEMA).parquet(location)
    return files.read_path_file(spark, location)


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")
