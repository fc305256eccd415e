"""Compact the small files that daily appends and late-arriving plays leave in songplays_by_day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_extract,
)

from tunemart.operators.joins import broadcast_if_small, lookup_join, anti_join
from tunemart.plans import star
from tunemart.plans.incremental import SONGPLAYS_BY_DAY, build_songplays_by_day
from tunemart.sinks.scratch import materialize
from tunemart.sinks.warehouse import Warehouse

ROWS_PER_FILE = 1_000_000

# Temporary backup of the partitions being rewritten, dropped once compaction finishes.
COMPACTION_BACKUP = SONGPLAYS_BY_DAY.plain(name="songplays_being_compacted", sort_by=())

_PARTITION_COLUMNS = ["play_date"]


def append_loads(warehouse: Warehouse, events: DataFrame, catalogue: DataFrame) -> None:
    """Append the facts for ``events``, in separate files per load (``file_path`` directory).

    Uses a single write in which each load gets its own tasks, in proportion to its row count.
    """
    plays = star.plays(events).withColumn("load", extract_load_name())
    task_counts = plays.groupBy("load").agg(
        ceil(count("*") / ROWS_PER_FILE).alias("tasks")
    )
    task_counts = materialize(
        task_counts.withColumn("end", F.sum("tasks").over(Window.orderBy("load")))
    )
    facts = build_songplays_by_day(
        lookup_join(plays, task_counts, ["load"]), catalogue, "tasks", "end"
    )
    partition_id = expr("int(end - 1 - pmod(hash(songplay_id), tasks))")
    partitioned = facts.repartitionById(
        task_counts.agg(F.max("end")).first()[0] or 1, partition_id
    )
    warehouse.append(SONGPLAYS_BY_DAY, partitioned, as_given=True)


def extract_load_name() -> Column:
    """Extract a record's load name, which is its ``file_path`` up to the last slash."""
    return regexp_extract("file_path", "(?s)(.*)/", 1)


def get_partition_stats(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and number of data ``files`` for each ``play_date`` partition."""
    facts = warehouse.read_stored(SONGPLAYS_BY_DAY)
    file_stats = (
        facts.select(*_PARTITION_COLUMNS, "_metadata.file_name")
        .groupBy(*_PARTITION_COLUMNS, "file_name")
        .count()
    )
    return file_stats.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("count").alias("row_count"), count("*").alias("files")
    )


def compact(warehouse: Warehouse, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Rewrite each partition that has more files than its row count needs, sorted by start time.

    Other partitions are untouched. Spark swaps a partition directory only after all new files are
    written, but a crash between deleting the old directory and moving the new one into place would
    lose the partition. The rows are therefore first committed to a backup table, from which the
    next run restores lost partitions. After a crash, rerun this before appending anything else.
    """
    _restore_missing_partitions(warehouse)
    stats = get_partition_stats(warehouse).withColumn(
        "wanted", ceil(col("row_count") / rows_per_file)
    )
    fragmented = materialize(
        stats.filter("files > wanted").select(*_PARTITION_COLUMNS, "wanted")
    )
    if fragmented.isEmpty():
        return
    # Safe to collect: at most one value per partition directory, which Spark has already listed.
    partition_value = coalesce(col("play_date").cast("string"), lit("none"))
    needs_compaction = partition_value.isin(
        [value for (value,) in fragmented.select(partition_value).collect()]
    )
    backup = warehouse.replace(
        COMPACTION_BACKUP, warehouse.read(SONGPLAYS_BY_DAY).filter(needs_compaction)
    )
    # Row IDs over a stored table are stable across retries, and let duplicate rows span files.
    indexed = backup.withColumn("row", monotonically_increasing_id())
    with_file_counts = lookup_join(
        indexed, broadcast_if_small(fragmented), _PARTITION_COLUMNS, nulls_match=True
    )
    with_file_ids = with_file_counts.withColumn("file", col("row") % col("wanted"))
    compacted = with_file_ids.repartition(
        *_PARTITION_COLUMNS, "file"
    ).sortWithinPartitions(*_PARTITION_COLUMNS, "start_time")
    warehouse.replace_partitions(SONGPLAYS_BY_DAY, compacted, as_given=True)
    warehouse.drop(COMPACTION_BACKUP)


def _restore_missing_partitions(warehouse: Warehouse) -> None:
    if warehouse.exists(COMPACTION_BACKUP):
        existing_partitions = materialize(get_partition_stats(warehouse))
        missing_rows = anti_join(
            warehouse.read(COMPACTION_BACKUP),
            existing_partitions,
            _PARTITION_COLUMNS,
            nulls_match=True,
        )
        warehouse.replace_partitions(SONGPLAYS_BY_DAY, missing_rows)
        warehouse.drop(COMPACTION_BACKUP)
