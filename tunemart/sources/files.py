"""Read JSON files recursively from any file system accessible to Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    posexplode,
    raise_error,
)
from pyspark.sql.streaming import DataStreamReader

_BYTES_PER_MICRO_BATCH = 256 * 2**30

# Spark assumes an open cost of 4 MB per file, so a split holds only about 32 small files.
_DOCUMENT_SPLITS_PER_TASK = 200


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as one row per line, reading large files in parallel splits.

    The number of lines before a split is unknown at read time, so rows carry ``split_start`` and
    ``sequence`` instead of a line number. Use ``with_line_numbers`` to derive it.
    """
    return with_sequence(
        _select_lines_with_metadata(spark.read.text(folder, recursiveFileLookup=True))
    )


def stream_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files arriving in ``folder``. Each micro-batch needs ``with_sequence``."""
    return _select_lines_with_metadata(
        create_stream_reader(spark).text(folder, recursiveFileLookup=True)
    )


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that processes a backlog in size-limited micro-batches."""
    return spark.readStream.option("maxBytesPerTrigger", _BYTES_PER_MICRO_BATCH)


def with_sequence(lines_df: DataFrame) -> DataFrame:
    """Add a ``sequence`` ID that increases in read order, unless ``line_no`` already exists."""
    if "line_no" in lines_df.columns:
        return lines_df
    return lines_df.withColumn("sequence", monotonically_increasing_id())


def with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no`` to the full output of ``read_json_lines``, unless it already exists.

    The input must be materialized so that both scans here see the same ``sequence`` values.
    Catalyst eliminates the join from queries that don't use ``line_no``, so a load only incurs
    its cost for rejected lines.
    """
    if "line_no" in lines_df.columns:
        return lines_df
    split_keys = ["file_path", "split_start"]
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.min("sequence").alias("first"), count("*").alias("size")
    )
    running_total = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (running_total - col("size") - col("first") + 1).alias("_shift")
    )
    return (
        lines_df.join(offsets_df, split_keys, "left")
        .withColumn("line_no", col("sequence") + col("_shift"))
        .drop("split_start", "sequence", "_shift")
    )


def read_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under ``folder`` as one row, coalescing so that each task reads many files."""
    documents_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file_path"), col("value").alias("content")
    )
    num_partitions = documents_df.rdd.getNumPartitions() // _DOCUMENT_SPLITS_PER_TASK
    return documents_df.coalesce(
        max(num_partitions, spark.sparkContext.defaultParallelism)
    )


def read_path_file(spark: SparkSession, location: str) -> DataFrame:
    """Read a ``{"jsonpaths": ["$['artist']", ...]}`` file into (column_no, json_path) rows."""
    document_df = spark.read.json(
        location, "jsonpaths array<string>", multiLine=True, mode="FAILFAST"
    )
    paths = coalesce("jsonpaths", raise_error(f"{location} has no 'jsonpaths' list"))
    return document_df.select(posexplode(paths).alias("position", "json_path")).select(
        (col("position") + 1).cast("bigint").alias("column_no"), "json_path"
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )
