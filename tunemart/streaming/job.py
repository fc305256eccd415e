"""Streaming jobs that write to the warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tunemart.session import default_settings, is_local
from tunemart.sinks.folders import Folder
from tunemart.sinks.warehouse import Warehouse
from tunemart.sources.files import create_stream_reader

_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class IntermediateStream:
    """A stream materialized as Parquet files for a downstream query to read.

    Spark doesn't optimize skewed joins in stateful streaming queries, so jobs run those joins in a
    stateless intermediate stream.

    Attributes:
        warehouse: Warehouse that stores the output files and checkpoint.
        name: Stream name, unique within the warehouse.
        rows: Streaming DataFrame to materialize.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame

    def relayed(self) -> DataFrame:
        """Return a streaming DataFrame that reads the committed output."""
        self._folder.create()
        reader = create_stream_reader(self.warehouse.spark).schema(self.rows.schema)
        return reader.parquet(self._folder.location)

    def writer(self) -> DataStreamWriter:
        """Return the configured Parquet writer without starting it."""
        writer = _create_checkpointed_writer(self.warehouse, self.name, self.rows)
        return writer.format("parquet").option("path", self._folder.location)

    @property
    def _folder(self) -> Folder:
        return Folder(self.warehouse.spark, f"{self.warehouse.root}/relays/{self.name}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the callback that writes its micro-batches.

    Offsets and state are checkpointed under the warehouse root, so a restarted job resumes where
    it stopped.

    Attributes:
        warehouse: Warehouse that stores the job's tables and checkpoint.
        name: Stream name, unique within the warehouse.
        rows: Streaming DataFrame to process.
        store: Callback that takes a micro-batch and its label. Must be idempotent: after a
            restart, the unfinished batch is replayed with the same label.
        output_mode: ``append`` for new rows, ``update`` for changed aggregates.
        relay: Optional intermediate stream that feeds ``rows`` and runs with the job.
        settle: Optional finalization callback, run after ``drain`` has processed all input.
    """

    warehouse: Warehouse
    name: str
    rows: DataFrame
    store: Callable[[DataFrame, str], None]
    output_mode: str = "append"
    relay: IntermediateStream | None = None
    settle: Callable[[], None] | None = None

    def start(self, interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the job in the background with a processing-time trigger of ``interval``."""
        return [
            self._start(writer.trigger(processingTime=interval))
            for writer in self._writers()
        ]

    def drain(self) -> None:
        """Process all available input, then stop."""
        for writer in self._writers():
            self._start(writer.trigger(availableNow=True)).awaitTermination()
        if self.settle:
            self.settle()

    def _writers(self) -> list[DataStreamWriter]:
        writer = _create_checkpointed_writer(self.warehouse, self.name, self.rows)
        writer = writer.outputMode(self.output_mode).foreachBatch(self._store_batch)
        return [self.relay.writer(), writer] if self.relay else [writer]

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        spark = self.warehouse.spark
        settings = dict(_ROCKSDB_STATE_STORE_SETTINGS)
        if is_local(spark):
            # State partitions are never coalesced, and the default of 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer.start()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch uses the stream's own SparkSession, where AQE may be disabled. A union
        # inherits the session of its left side, so this moves the batch to the warehouse's session.
        empty_df = self.warehouse.spark.createDataFrame([], batch_df.schema).limit(0)
        self.store(empty_df.union(batch_df), f"{self.name}-{batch_id:09d}")


def _create_checkpointed_writer(
    warehouse: Warehouse, name: str, df: DataFrame
) -> DataStreamWriter:
    return df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{name}"
    )
