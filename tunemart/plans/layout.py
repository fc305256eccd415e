"""Read-optimized physical layouts for the star schema, and storage reports."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    unix_micros,
    zeroifnull,
)

from tunemart.functions.clock import calendar_parts
from tunemart.functions.keys import format_key
from tunemart.operators.fanout import fanout_join
from tunemart.operators.frames import union_all
from tunemart.operators.interleave import with_z_value
from tunemart.operators.joins import lookup_join, skewed_join
from tunemart.plans import star
from tunemart.sinks.scratch import materialize_concurrently
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import SONGPLAYS, SONGS, STAR_TABLES, Table

WIDE_SONGPLAYS = Table(
    "songplays_wide",
    """songplay_id string, start_time timestamp, user_id string, level string, session_id string,
       song_id string, artist_id string, gender string, current_level string, title string,
       release_year int, duration double, artist_name string, artist_location string, year int,
       month int, hour int, weekday string""",
    partition_by=("year", "month"),
)

ROWS_PER_BUCKET = 1_000_000

# Each task writing a clustered file holds all of its rows uncompressed in order to sort them.
BYTES_PER_SORT = 128 * 2**20


def estimate_bucket_count(events: DataFrame) -> int:
    """Estimate the bucket count: one per core, or more if needed to sort each in memory."""
    cores = events.sparkSession.sparkContext.defaultParallelism
    return max(cores, events.count() // ROWS_PER_BUCKET)


def build_storage_report(warehouse: Warehouse) -> DataFrame:
    """Read each star table by name and report its row count, key range and data file count."""

    def summarize_table(table: Table) -> DataFrame:
        df = warehouse.read(table)
        key_type = table.types[table.key]
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            format_key(F.min(table.key), key_type).alias("min_key"),
            format_key(F.max(table.key), key_type).alias("max_key"),
            lit(len(df.inputFiles())).cast("bigint").alias("data_files"),
        )

    return union_all(summarize_table(table) for table in STAR_TABLES)


def get_row_locations(warehouse: Warehouse) -> DataFrame:
    """Return the keys, ``data_file`` and ``file_row`` of every row in songplays and songs."""
    facts, songs = (
        warehouse.read_stored(table).selectExpr(
            f"'{table.name}' AS table_name",
            "_metadata.file_name AS data_file",
            "_metadata.row_index + 1 AS file_row",
            *dict.fromkeys((table.key, *table.sort_by)),
        )
        for table in (SONGPLAYS, SONGS)
    )
    return facts.unionByName(songs, allowMissingColumns=True)


def interleaved(table: Table) -> Table:
    """Return a variant of ``table`` with one file per bucket, sorted by ``z_value``."""
    return table.plain(
        bookkeeping="z_value bigint", sort_by=("z_value",), whole_buckets=True
    )


def with_z_order(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``z_value`` to a materialized ``df``, weighting the table's sort keys equally."""
    sort_keys = [
        unix_micros(name) if table.types[name] == "timestamp" else col(name)
        for name in table.sort_by
    ]
    return with_z_value(df, sort_keys, df.count())


def get_z_ordered_table(table: Table) -> Table:
    """Return the target table that ``write_z_ordered`` uses for ``table``."""
    return table.plain(name=f"{table.name}_interleaved", distribute_by=None, sort_by=())


def write_z_ordered(
    warehouse: Warehouse, table: Table, num_files: int | None = None
) -> DataFrame:
    """Write a copy of the table Z-ordered by all of its sort keys, weighted equally.

    A compound sort only helps filters on the leading key. With Z-ordering, every file and page
    covers a narrow range of each key, so Parquet statistics allow data skipping on any of them.
    The default file count is large enough to halve every key's range at least once and to keep
    each task's sort to about ``BYTES_PER_SORT``, regardless of row count or width.
    """
    df = warehouse.read(table)
    num_files = num_files or max(
        2 ** len(table.sort_by),
        math.ceil(_estimate_uncompressed_bytes(df) / BYTES_PER_SORT),
    )
    # Row IDs of a stored table are stable across retries and let tied rows span multiple files.
    sorted_df = (
        with_z_order(df, table)
        .withColumn("_row", monotonically_increasing_id())
        .repartitionByRange(num_files, "z_value", "_row")
        .sortWithinPartitions("z_value")
    )
    return warehouse.replace(get_z_ordered_table(table), sorted_df)


def measure_bucket_skew(
    df: DataFrame, columns: Sequence[str], buckets: int
) -> DataFrame:
    """Return the largest bucket's row count and ``skew`` for each candidate distribution key.

    A skew of 1 means a uniform distribution. Nulls and hot keys each hash to a single bucket,
    which increases skew.
    """
    bucket_ids = df.select(
        *[pmod(F.hash(name), lit(buckets)).alias(name) for name in columns]
    )
    return (
        bucket_ids.unpivot([], list(columns), "column_name", "bucket")
        .groupBy("column_name", "bucket")
        .count()
        .groupBy("column_name")
        .agg(F.sum("count").alias("row_count"), F.max("count").alias("largest_bucket"))
        .withColumn("skew", col("largest_bucket") * buckets / col("row_count"))
    )


def build_wide_songplays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build the fact table denormalized with attributes from its four dimensions.

    Songs and artists are joined to the catalogue, and users to the plays, before the title join
    fans out, so the fact rows themselves are never joined. The time dimension is as large as the
    fact table, so its columns are derived from ``start_time`` instead.
    """
    songs = star.unique_songs(catalogue).selectExpr(
        "song_id", "title", "year AS release_year", "duration"
    )
    artists = star.artists(catalogue).selectExpr(
        "artist_id", "name AS artist_name", "location AS artist_location"
    )
    catalogue_keys = catalogue.selectExpr("title AS song", "song_id", "artist_id")
    # Materialize both so their sizes are known and joining a small one doesn't shuffle the plays.
    enriched_catalogue, users = materialize_concurrently(
        skewed_join(
            skewed_join(catalogue_keys, songs, ["song_id"]), artists, ["artist_id"]
        ),
        star.get_latest_user_states(events).selectExpr(
            "user_id", "gender", "level AS current_level"
        ),
    )
    enriched_plays = lookup_join(star.plays(events).drop("gender"), users, ["user_id"])
    attributes = sorted(
        {*users.columns, *enriched_catalogue.columns} - {*SONGPLAYS.names}
    )
    facts = star.fact_rows(
        fanout_join(enriched_plays, enriched_catalogue, {"song": "song"}), *attributes
    )
    return facts.withColumns(calendar_parts("start_time")).select(*WIDE_SONGPLAYS.names)


def _estimate_uncompressed_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size of ``df`` as eight bytes per value plus all string bytes."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_size = sum(string_sizes, lit(8 * len(df.columns)).cast("bigint"))
    return df.agg(zeroifnull(F.sum(row_size))).first()[0]
