"""Load raw records into staging, quarantining rejects and tracking source files in a ledger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from tunemart.operators.frames import union_all, upsert
from tunemart.operators.joins import semi_join, anti_join
from tunemart.session import run_concurrently
from tunemart.sinks.scratch import Workspace, materialize, workspace
from tunemart.sinks.warehouse import BATCH, Warehouse
from tunemart.sources.delivery import Feed
from tunemart.sources.files import with_line_numbers
from tunemart.sources.records import (
    BLANK,
    get_accepted_records,
    is_rejected,
    get_rejected_records,
)
from tunemart.tables import Table

LOAD_REJECTS = Table(
    "load_rejects",
    "source string, file_path string, line_no bigint, reason string, raw string",
)

_LEDGER_COLUMNS = """file_path string, total_lines bigint, blank_lines bigint, bad_lines bigint,
                     first_bad_line bigint, loaded boolean, rows_loaded bigint"""


class RejectedInputError(ValueError):
    """Raised when a strict load encounters an invalid record."""


def get_rejects_table(staging_table: Table) -> Table:
    """Return the quarantine table for a staging table."""
    return replace(LOAD_REJECTS, name=f"{staging_table.name}_rejects", batched=True)


def get_ledger_table(staging_table: Table) -> Table:
    """Return the ledger table that tracks the load status of a staging table's source files."""
    return Table(f"{staging_table.name}_ledger", _LEDGER_COLUMNS, key="file_path")


class Growth(NamedTuple):
    """A staging table's rows as of an earlier position, and the rows appended since."""

    old: DataFrame
    new: DataFrame


@dataclass(frozen=True)
class Staged:
    """A snapshot of a staging table's rows and load position.

    Attributes:
        rows: The table contents.
        build: ID of the full load that initialized the table.
        appends: Number of deliveries appended since that load.
    """

    rows: DataFrame
    build: str
    appends: int = 0

    @classmethod
    def stored(cls, warehouse: Warehouse, staging_table: Table) -> Staged:
        """Read a staging table from the warehouse, excluding rows from an uncommitted append."""
        append_count = _get_committed_append_count(warehouse, staging_table) or 0
        df = warehouse.read_stored(staging_table).filter(
            col(BATCH) != _format_batch_label(append_count + 1)
        )
        return cls(df, warehouse.build(staging_table), append_count)

    @property
    def position(self) -> str:
        """A version string that changes whenever the rows change."""
        return f"{self.build}+{self.appends}"

    def since(self, position: str) -> Growth | None:
        """Return the delta since ``position``, or None if it belongs to a different full load."""
        build, _, append_count = position.rpartition("+")
        if build != self.build:
            return None
        new_batches = [
            _format_batch_label(number)
            for number in range(int(append_count) + 1, self.appends + 1)
        ]
        is_new = col(BATCH).isin(new_batches) if new_batches else lit(False)
        return Growth(self.rows.filter(~is_new), self.rows.filter(is_new))


def load(warehouse: Warehouse, feeds: Sequence[Feed], strict: bool = False) -> None:
    """Overwrite each feed's staging table with the feed's records.

    Rejected records are quarantined. With ``strict``, any rejected record raises
    ``RejectedInputError`` before a table is written. Each staging table commits atomically with
    its ledger and quarantine tables, so the ledger stays accurate if the load is interrupted.
    """

    def write_tables(feed: Feed, records: DataFrame) -> None:
        tables = {
            feed.table: get_accepted_records(records),
            get_ledger_table(feed.table): _build_ledger_entries(
                records, whole_files=False
            ),
            get_rejects_table(feed.table): get_rejected_records(records, feed.source),
        }
        warehouse.replace_together(tables, appends=0)

    with workspace(warehouse.spark) as scratch:
        parsed_dfs = _parse_and_materialize(warehouse, scratch, feeds, strict)
        run_concurrently(
            warehouse.spark,
            [partial(write_tables, *pair) for pair in zip(feeds, parsed_dfs)],
        )


def append(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    strict: bool = False,
    whole_files: bool = False,
) -> None:
    """Append to each staging table the files not yet marked as loaded in its ledger.

    With ``whole_files``, a file with any invalid record is rejected entirely and revalidated on
    its next delivery. The ledger commits last, and an append interrupted before then is
    overwritten by the next one, so no rows are lost or duplicated. If a feed has new fields, they
    are first added to the table's schema and are null for existing rows.
    """
    warehouse.attach()
    pending_feeds = run_concurrently(
        warehouse.spark,
        [partial(_prepare_pending_feed, warehouse, feed) for feed in feeds],
    )
    with workspace(warehouse.spark) as scratch:
        parsed_dfs = _parse_and_materialize(warehouse, scratch, pending_feeds, strict)
        append_feed = partial(_append_parsed, warehouse, whole_files=whole_files)
        run_concurrently(
            warehouse.spark,
            [partial(append_feed, *pair) for pair in zip(pending_feeds, parsed_dfs)],
        )


def delete_by_keys(warehouse: Warehouse, staging_table: Table, keys: DataFrame) -> None:
    """Delete the staging rows that match the single-column DataFrame ``keys``.

    If that column is ``file_path``, the same commit marks those files as not loaded. Nothing is
    written if no keys match.
    """
    warehouse.attach()
    _init_ledger(warehouse, staging_table)
    df = Staged.stored(warehouse, staging_table).rows
    ledger = warehouse.read(get_ledger_table(staging_table))
    if keys.columns == ["file_path"]:
        matched_df = semi_join(ledger.filter("loaded"), keys, keys.columns)
        ledger_updates = matched_df.withColumns(
            {"loaded": lit(False), "rows_loaded": lit(0)}
        )
        ledger = upsert(ledger, ledger_updates, keys.columns)
    else:
        matched_df = semi_join(df, keys, keys.columns)
    if matched_df.isEmpty():
        return
    # Use the stored schema, since columns may have been added after the table was declared.
    schema_ddl = ", ".join(map(" ".join, warehouse.read(staging_table).dtypes))
    remaining_df = anti_join(df, keys, keys.columns)
    tables = {
        replace(staging_table, columns=schema_ddl): remaining_df,
        get_ledger_table(staging_table): ledger,
    }
    warehouse.replace_together(
        tables, appends=_get_committed_append_count(warehouse, staging_table)
    )


def validate(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    """Dry-run a load, writing rejected records to ``load_rejects`` without loading any data."""
    rejects = [
        get_rejected_records(_ensure_line_numbers(feed), feed.source) for feed in feeds
    ]
    return warehouse.replace(LOAD_REJECTS, union_all(rejects))


def _ensure_line_numbers(feed: Feed) -> DataFrame:
    parsed_df = feed.parsed()
    return (
        parsed_df
        if "line_no" in parsed_df.columns
        else with_line_numbers(materialize(parsed_df))
    )


def _parse_and_materialize(
    warehouse: Warehouse, scratch: Workspace, feeds: Sequence[Feed], strict: bool
) -> list[DataFrame]:
    """Parse each feed and materialize the result, since parsing dominates the cost of a load."""

    def parse(feed: Feed) -> DataFrame:
        records = with_line_numbers(scratch.store(feed.parsed()))
        if strict:
            rejects = get_rejected_records(records, feed.source).drop("raw")
            if first_reject := rejects.orderBy("file_path", "line_no").first():
                raise RejectedInputError(
                    f"{first_reject.file_path}, line {first_reject.line_no}: {first_reject.reason}"
                )
        return records

    return run_concurrently(warehouse.spark, [partial(parse, feed) for feed in feeds])


def _build_ledger_entries(records: DataFrame, whole_files: bool) -> DataFrame:
    """Aggregate parsed records into one ledger entry per file."""
    agg_exprs = [
        count("*").alias("total_lines"),
        count_if(col("verdict") == BLANK).alias("blank_lines"),
        count_if(is_rejected()).alias("bad_lines"),
        F.min("line_no").alias("first_bad_line"),
    ]
    # Select line numbers only for rejected records, since computing them may require a join.
    lines = records.filter(is_rejected()).unionByName(
        records.filter(~is_rejected()).drop("line_no"), allowMissingColumns=True
    )
    return (
        lines.groupBy("file_path")
        .agg(*agg_exprs)
        .withColumn("loaded", expr("bad_lines = 0" if whole_files else "true"))
        .withColumn(
            "rows_loaded", expr("if(loaded, total_lines - blank_lines - bad_lines, 0)")
        )
    )


def _init_ledger(warehouse: Warehouse, staging_table: Table) -> None:
    """Create empty ledger and quarantine tables if the staging table is new or was reset."""
    if _get_committed_append_count(warehouse, staging_table) is None:
        for table in (
            get_rejects_table(staging_table),
            get_ledger_table(staging_table),
        ):
            warehouse.drop(table)
            warehouse.create(table, build=warehouse.build(staging_table), appends=0)


def _prepare_pending_feed(warehouse: Warehouse, feed: Feed) -> Feed:
    """Create or evolve the feed's tables, and return the feed without already loaded files."""
    warehouse.create(feed.table)
    warehouse.widen(feed.table)
    _init_ledger(warehouse, feed.table)
    loaded_files = warehouse.read(get_ledger_table(feed.table)).filter("loaded")
    return replace(feed, records=_exclude_files(feed.records, loaded_files))


def _append_parsed(
    warehouse: Warehouse, feed: Feed, records: DataFrame, whole_files: bool
) -> None:
    ledger = warehouse.read(get_ledger_table(feed.table))
    # Skip rejected files whose ledger entry is unchanged, so they aren't quarantined twice.
    ledger_updates = materialize(
        _build_ledger_entries(records, whole_files).subtract(ledger)
    )
    if ledger_updates.isEmpty():
        return
    append_count = _get_committed_append_count(warehouse, feed.table) + 1
    batches = {
        feed.table: _exclude_files(
            get_accepted_records(records), ledger_updates.filter("NOT loaded")
        ),
        get_rejects_table(feed.table): semi_join(
            get_rejected_records(records, feed.source), ledger_updates, ["file_path"]
        ),
    }
    write_batch = partial(
        warehouse.write_batch, label=_format_batch_label(append_count)
    )
    run_concurrently(
        warehouse.spark, [partial(write_batch, *batch) for batch in batches.items()]
    )
    commit_metadata = {"build": warehouse.build(feed.table), "appends": append_count}
    warehouse.replace(
        get_ledger_table(feed.table),
        upsert(ledger, ledger_updates, ["file_path"]),
        **commit_metadata,
    )


def _exclude_files(records: DataFrame, files: DataFrame) -> DataFrame:
    """Drop the records that came from ``files``.

    Skips the anti join if ``files`` is empty, which Spark would only detect after the shuffle.
    """
    return records if files.isEmpty() else anti_join(records, files, ["file_path"])


def _get_committed_append_count(
    warehouse: Warehouse, staging_table: Table
) -> int | None:
    """Return the committed append count, or None if the ledger isn't for the current build."""
    commit_metadata = warehouse.stamp(get_ledger_table(staging_table))
    return (
        commit_metadata["appends"]
        if commit_metadata.get("build") == warehouse.build(staging_table)
        else None
    )


def _format_batch_label(number: int) -> str:
    return f"delivery-{number:06d}"
