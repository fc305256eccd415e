"""Diff two snapshots of a table. Duplicate rows are counted, and comparisons are null-safe.

Most rows are unchanged and are not shuffled. They are identified by 128-bit digests of all their
columns: blocks of rows are compared by digest sums first, then mismatched blocks row by row.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from tunemart.functions.clock import HOUR, millis_to_timestamp
from tunemart.functions.keys import format_key
from tunemart.operators.bloom import BloomFilter, split_duplicate_candidates
from tunemart.operators.frames import union_all
from tunemart.operators.joins import broadcast_if_small
from tunemart.session import run_concurrently
from tunemart.sinks.scratch import Workspace, materialize, workspace
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import STAR_TABLES, Table

_COUNT_COLUMNS = ("rows_before", "rows_after", "rows_removed", "rows_added")


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with its before, after, removed and added counts."""
    return _with_diff_counts(_sum_row_counts(_union_snapshots(before, after)))


def summarise_table_diffs(
    before: Mapping[Table, DataFrame],
    after: Warehouse,
    changed_events: DataFrame | None = None,
) -> DataFrame:
    """Return the ``diff_rows`` totals for each table in ``before`` against its ``after`` version.

    ``changed_events`` (with a ``ts`` column) is a performance hint and never affects the totals.
    Rows at those timestamps are compared individually in the first pass, so a table with no other
    changes is scanned only once.
    """
    likely = None if changed_events is None else _build_time_filter(changed_events)
    jobs = [
        partial(_summarise_table_diff, t, df, after.read(t), likely)
        for t, df in before.items()
    ]
    return union_all(run_concurrently(after.spark, jobs))


def changes_of(table: Table) -> Table:
    """Return the change feed table that ``publish_changes`` writes for ``table``."""
    columns = f"{table.columns}, rows_removed bigint, rows_added bigint"
    return Table(f"{table.name}_changes", columns)


def publish_changes(before: Warehouse, after: Warehouse, feed: Warehouse) -> DataFrame:
    """Write the row-level changes between two star schemas to ``feed`` in a single commit.

    Returns each changed key with its ``action`` and its removed and added row counts.
    """
    with workspace(feed.spark) as work:
        jobs = [
            partial(_find_changed_rows, work, before.read(t), after.read(t))
            for t in STAR_TABLES
        ]
        changes, counts = zip(*run_concurrently(feed.spark, jobs))
        feed.replace_together(dict(zip(map(changes_of, STAR_TABLES), changes)))
    return union_all(
        _summarise_changed_keys(
            table, feed.read(changes_of(table)), count, before.read(table)
        )
        for table, count in zip(STAR_TABLES, counts)
    )


def apply_changes(df: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply published ``changes`` to the old snapshot ``df`` and return the new snapshot."""

    def replicate_rows(count_col: str) -> DataFrame:
        copy_index = explode(sequence(lit(1), count_col)).alias("_copy")
        return (
            changes.filter(col(count_col) > 0)
            .select(*df.columns, copy_index)
            .drop("_copy")
        )

    return df.exceptAll(replicate_rows("rows_removed")).unionByName(
        replicate_rows("rows_added")
    )


def _build_time_filter(events: DataFrame) -> BloomFilter | None:
    """Return a Bloom filter of event timestamps, or None if its false positive rate is too high."""
    time_filter = BloomFilter.of(events.select(_hash_timestamp(col("ts"))).distinct())
    return None if time_filter.is_overfull else time_filter


def _hash_timestamp(millis: Column) -> Column:
    return xxhash64(millis_to_timestamp(millis))


def _summarise_table_diff(
    table: Table, before: DataFrame, after: DataFrame, likely: BloomFilter | None
) -> DataFrame:
    if before.sameSemantics(after) and set(before.inputFiles()) == set(
        after.inputFiles()
    ):
        deltas = after.selectExpr("1L AS rows_before", "1L AS rows_after", "0L AS gain")
    else:
        blocks, changed_digests = _compare_blocks(before, after, likely)
        deltas = blocks.selectExpr(
            "*", "if(block IS NULL, rows_after - rows_before, 0) AS gain"
        )
        deltas = deltas.unionByName(changed_digests, allowMissingColumns=True)
    counts = deltas.selectExpr(
        "*", "greatest(-gain, 0) AS rows_removed", "greatest(gain, 0) AS rows_added"
    )
    totals = [f"zeroifnull(sum({name})) AS {name}" for name in _COUNT_COLUMNS]
    return counts.selectExpr(f"'{table.name}' AS table_name", *totals)


def _compare_blocks(
    before: DataFrame, after: DataFrame, likely: BloomFilter | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return before/after counts per block, and changed digests with their count delta (``gain``).

    Rows whose timestamp matches the ``likely`` filter are counted per digest, under a null block.
    """
    digest_cols = [_row_digest(before, half).alias(half) for half in ("high", "low")]
    digests = union_all(
        _with_block(df.select(*before.columns), likely).select(
            "block", *digest_cols, lit(sign).alias("gain")
        )
        for df, sign in ((before, -1), (after, 1))
    )
    # Sum the digests in 22-bit chunks so that even a trillion rows don't overflow.
    checksum_conditions = [
        f"sum(gain * (shiftrightunsigned({half}, {offset}) & {2**22 - 1})) != 0"
        for half in ("high", "low")
        for offset in (0, 22, 44)
    ]
    has_mismatch = " OR ".join(
        ["count_if(gain < 0) != count_if(gain > 0)", *checksum_conditions]
    )
    row_keys = [expr(f"if(block IS NULL, {half}, 0)") for half in ("high", "low")]
    block_stats = digests.groupBy("block", *row_keys).agg(
        expr("count_if(gain < 0) AS rows_before"),
        expr("count_if(gain > 0) AS rows_after"),
        expr(f"block IS NOT NULL AND ({has_mismatch}) AS differs"),
    )
    blocks = materialize(block_stats.select("block", *_COUNT_COLUMNS[:2], "differs"))
    changed_blocks = blocks.filter("differs").select("block")
    if changed_blocks.isEmpty():
        return blocks, digests.drop("block").limit(0)
    candidates = digests.join(broadcast_if_small(changed_blocks), "block", "left_semi")
    deltas = candidates.groupBy("high", "low").agg(F.sum("gain").alias("gain"))
    return blocks, deltas.filter("gain != 0")


def _row_digest(df: DataFrame, half: str) -> Column:
    """Return one 64-bit half of the row digest. Includes a null mask, as xxhash64 skips nulls."""
    null_mask = array(*map(isnull, df.columns))
    return xxhash64(lit(half), null_mask, struct(*df.columns))


def _with_block(df: DataFrame, likely: BloomFilter | None) -> DataFrame:
    """Add the ``block`` ID, which is null if the row's timestamp matches the ``likely`` filter."""
    if likely is None or (millis := _epoch_millis(df)) is None:
        return df.withColumn("block", _block_id(df))
    flagged = likely.marked(df, _hash_timestamp(millis), "_likely")
    return flagged.select(
        *df.columns, when(~col("_likely"), _block_id(df)).alias("block")
    )


def _block_id(df: DataFrame) -> Column:
    """Bucket rows by hour, since those tend to change together, or by hash if they have no time."""
    if (millis := _epoch_millis(df)) is not None:
        return zeroifnull(floor(millis / HOUR))
    return pmod(_row_digest(df, "high"), lit(4096))


def _epoch_millis(df: DataFrame) -> Column | None:
    """Return the time column in epoch milliseconds, or None if there is no such column."""
    types = dict(df.dtypes)
    if types.get("start_time") == "timestamp":
        return unix_millis("start_time")
    return col("ts") if types.get("ts") == "bigint" else None


def _find_changed_rows(
    work: Workspace, before: DataFrame, after: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``diff_rows`` output for rows whose count changed, and the number of such rows."""
    _, changed_digests = _compare_blocks(before, after)
    row_hash = _row_digest(before, "high")
    change_filter = BloomFilter.of(changed_digests.select("high"))
    # Materialize the candidates so that each consumer doesn't rescan and rehash both snapshots.
    candidates = work.store(
        change_filter.passing(_union_snapshots(before, after), row_hash)
    )
    unique_rows, possible_duplicates = split_duplicate_candidates(candidates, row_hash)
    diff = _with_diff_counts(
        unique_rows.unionByName(_sum_row_counts(possible_duplicates))
    )
    return diff.filter("rows_before != rows_after"), change_filter.count


def _union_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.selectExpr("*", "1L AS rows_before", "0L AS rows_after")
    new = after.selectExpr(*before.columns, "0L AS rows_before", "1L AS rows_after")
    return old.unionByName(new)


def _sum_row_counts(df: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS[:2])
    return df.groupBy(*df.drop(*_COUNT_COLUMNS).columns).agg(*totals)


def _with_diff_counts(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        "greatest(rows_before - rows_after, 0) AS rows_removed",
        "greatest(rows_after - rows_before, 0) AS rows_added",
    )


def _summarise_changed_keys(
    table: Table, changes: DataFrame, num_changes: int, before: DataFrame
) -> DataFrame:
    key_hash = xxhash64(table.key)
    existing_keys = BloomFilter.of(changes.select(key_hash), num_changes).passing(
        before.select(table.key), key_hash
    )
    key_counts = (
        changes.select(table.key, *_COUNT_COLUMNS[2:])
        .unionByName(
            existing_keys.withColumn("rows_before", lit(1)), allowMissingColumns=True
        )
        .groupBy(table.key)
        .agg(
            *(F.sum(name).alias(name) for name in ("rows_before", *_COUNT_COLUMNS[2:]))
        )
    )
    action = (
        when(col("rows_before").isNull(), "inserted")
        .when(expr("rows_before - rows_removed + rows_added = 0"), "deleted")
        .otherwise("updated")
    )
    return key_counts.filter("rows_added IS NOT NULL").select(
        lit(table.name).alias("table_name"),
        format_key(col(table.key), table.types[table.key]).alias("key_value"),
        action.alias("action"),
        *_COUNT_COLUMNS[2:],
    )
