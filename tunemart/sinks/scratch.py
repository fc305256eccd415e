"""Working storage in the folder that the cluster shares, ``spark.checkpoint.dir``.

What is written here outlives any executor. Each scratch folder is new, and is removed when the
application that made it ends, or sooner if it belongs to a ``workspace``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tunemart.session import default_settings, is_local, run_concurrently
from tunemart.sinks.folders import Folder
from tunemart.sinks.warehouse import Warehouse

# Without this, a query's shuffle files remain on disk until its plan is garbage-collected.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(_create_folder(spark, f"file:{tempfile.gettempdir()}").location)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder for this run and return its path."""
    return _create_folder(spark).location


def create_scratch_warehouse(
    spark: SparkSession, num_buckets: int | None = None
) -> Warehouse:
    """Create an empty temporary warehouse for this run."""
    return Warehouse(spark, create_scratch_folder(spark), buckets=num_buckets)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Materialize ``rows`` to Parquet for reuse, truncating the lineage.

    Unlike a cache or checkpoint, the copy supports column pruning and predicate pushdown, and gives
    the planner accurate size statistics. ``compact`` uses zstd, which pays off for hexadecimal keys.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession), "zstd" if compact else None
    )


def materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


class Workspace:
    """Storage for a step's or loop's intermediate results that can be freed before the run ends."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[Folder] = []

    def folder(self) -> str:
        """Create an empty folder scoped to this workspace and return its path."""
        folder = _create_folder(self._spark)
        self._folders.append(folder)
        return folder.location

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a folder scoped to this workspace."""
        return _write_and_read_back(rows, self.folder())

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete all earlier intermediate results."""
        materialized_df = self.store(rows)
        self.free(keep_last=1)
        return materialized_df

    def free(self, keep_last: int = 0) -> None:
        """Delete all but the latest ``keep_last`` workspace folders, oldest first."""
        while len(self._folders) > keep_last:
            self._folders.pop(0).discard()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Yield a workspace that is cleaned up on exit. Use ``materialize`` for results needed later.

    Each query in the context deletes its shuffle files on completion, so a chain of materialized
    steps only needs enough disk for its largest step rather than for all steps combined.
    """
    scratch_workspace = Workspace(spark)
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            yield scratch_workspace
    finally:
        scratch_workspace.free()


def _create_folder(spark: SparkSession, parent: str | None = None) -> Folder:
    folder = Folder(
        spark, f"{parent or get_checkpoint_folder(spark)}/tunemart-{uuid4().hex}"
    )
    folder.create_temporary()
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
