"""Validate and enforce the star schema's key constraints, which Parquet does not enforce."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from tunemart.functions.keys import format_key
from tunemart.operators.bloom import split_duplicate_candidates
from tunemart.operators.frames import literal_rows, union_all
from tunemart.operators.joins import lookup_join
from tunemart.session import run_concurrently
from tunemart.sinks.scratch import materialize
from tunemart.sinks.warehouse import Warehouse
from tunemart.tables import STAR_TABLES, Table

log = logging.getLogger(__name__)

# Check name -> the ``summarize_keys`` column that counts its violations.
CHECKS = {"id uniqueness": "duplicate_keys", "id not null": "null_keys"}

KEY_QUARANTINE = Table(
    "key_quarantine",
    "table_name string, reason string, key_value string, row_json string",
)


class PrimaryKeyViolationError(ValueError):
    """Raised when a star schema table violates its primary key constraint."""


def find_duplicate_keys(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Return each duplicate key value, including null, with its row count ``n``."""
    return rows.groupBy(*key_columns).agg(count("*").alias("n")).filter(col("n") > 1)


def find_null_keys(rows: DataFrame, key_column: str) -> DataFrame:
    """Return rows with a null key."""
    return rows.filter(col(key_column).isNull())


def find_all_duplicate_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Union ``find_duplicate_keys`` across tables, formatting key values as strings."""
    return union_all(
        find_duplicate_keys(df, table.key).select(
            lit(table.name).alias("table_name"),
            format_key(col(table.key), table.types[table.key]).alias("key_value"),
            "n",
        )
        for table, df in tables.items()
    )


def summarize_keys(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows and distinct, duplicate and null keys in a single pass per table."""

    def summarize_table(table: Table, df: DataFrame) -> DataFrame:
        key_counts_df = df.groupBy(col(table.key).alias("key")).count()
        return key_counts_df.selectExpr(
            f"'{table.name}' AS table_name",
            "zeroifnull(sum(count)) AS row_count",
            "count(key) AS distinct_keys",
            "count_if(count > 1) AS duplicate_keys",
            "zeroifnull(sum(count) FILTER (WHERE key IS NULL)) AS null_keys",
        )

    summary_df = union_all(summarize_table(table, df) for table, df in tables.items())
    return summary_df.withColumn("passed", expr("duplicate_keys = 0 AND null_keys = 0"))


def unpivot_key_summary(summary_df: DataFrame) -> DataFrame:
    """Unpivot a ``summarize_keys`` result into one row per table and check."""
    violation_counts = [col(column).alias(check) for check, column in CHECKS.items()]
    report_df = summary_df.unpivot(
        "table_name", violation_counts, "check_name", "violations"
    )
    return report_df.withColumn("passed", col("violations") == 0)


def check_star_primary_keys(
    warehouse: Warehouse, fail_on_violation: bool = False
) -> DataFrame:
    """Check the stored star schema's primary keys, log the results and return the key summary.

    Violations are counted on the executors; only one row per table is collected to the driver.
    """
    summary_df = summarize_keys({table: warehouse.read(table) for table in STAR_TABLES})
    results = summary_df.collect()
    failures = [
        f"check '{check}' on {result.table_name} found {result[column]} violations"
        for result in results
        for check, column in CHECKS.items()
        if result[column]
    ]
    for failure in failures:
        log.error("%s", failure)
    if not failures:
        log.info("all %d checks passed", len(results) * len(CHECKS))
    elif fail_on_violation:
        raise PrimaryKeyViolationError(f"{len(failures)} checks failed")
    return literal_rows(
        warehouse.spark, results, ", ".join(map(" ".join, summary_df.dtypes))
    )


def find_star_key_violations(warehouse: Warehouse) -> DataFrame:
    """List the key values that fail a check in the stored star schema, without modifying it.

    Each result includes the row count ``n`` and ``differing_columns``, which is empty for exact
    duplicates. Keys are counted first, so other columns are compared only for violating keys.
    """
    return union_all(
        _find_key_violations(table, warehouse.read(table)) for table in STAR_TABLES
    )


def build_foreign_key_report(
    child_tables: Mapping[Table, DataFrame], parent_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Count orphan rows and values for each foreign key declared on the child tables."""
    parent_dfs = {table.name: df for table, df in parent_tables.items()}

    def check_foreign_key(child: Table, column: str, parent: str) -> DataFrame:
        child_keys_df = (
            child_tables[child].filter(col(column).isNotNull()).groupBy(column).count()
        )
        parent_keys_df = (
            parent_dfs[parent].select(column).distinct().withColumn("known", lit(True))
        )
        return child_keys_df.join(parent_keys_df, column, "left").selectExpr(
            f"'{child.name}' AS child_table",
            f"'{column}' AS column_name",
            f"'{parent}' AS parent_table",
            "zeroifnull(sum(count)) AS checked_rows",
            "zeroifnull(sum(count) FILTER (WHERE known IS NULL)) AS orphan_rows",
            "count_if(known IS NULL) AS orphan_values",
        )

    return union_all(
        check_foreign_key(child, column, parent)
        for child in child_tables
        for column, parent in child.foreign_keys.items()
    )


def check_star_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Check the stored star schema's referential integrity with ``build_foreign_key_report``."""
    stored_tables = {table: warehouse.read(table) for table in STAR_TABLES}
    return build_foreign_key_report(stored_tables, stored_tables)


def get_published_table(table: Table) -> Table:
    """Return the target table where ``publish_with_key_constraints`` writes valid rows."""
    return table.plain(name=f"published_{table.name}")


def publish_with_key_constraints(
    warehouse: Warehouse, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Publish each table with a unique, non-null key and return row counts by outcome.

    Identical rows are deduplicated. Rows with a null key, and all rows of a key with conflicting
    attributes, are written to ``key_quarantine``.
    """
    jobs = [
        partial(_publish_table, warehouse, table, df) for table, df in tables.items()
    ]
    quarantine_dfs, outcome_dfs = zip(*run_concurrently(warehouse.spark, jobs))
    warehouse.replace(KEY_QUARANTINE, union_all(quarantine_dfs))
    return union_all(outcome_dfs)


def _find_key_violations(table: Table, rows: DataFrame) -> DataFrame:
    key_column, *attribute_columns = table.names
    key_counts_df = rows.groupBy(key_column).agg(count("*").alias("n"))
    invalid_keys_df = key_counts_df.filter((col("n") > 1) | col(key_column).isNull())
    differing_columns = (
        when((F.min(name) != F.max(name)) | count(name).between(1, col("n") - 1), name)
        for name in attribute_columns
    )
    unique_check, not_null_check = CHECKS
    failed_checks = array(
        when(col("n") > 1, unique_check), when(col(key_column).isNull(), not_null_check)
    )
    return (
        lookup_join(rows, invalid_keys_df, [key_column], "inner", nulls_match=True)
        .groupBy(key_column, "n")
        .agg(concat_ws(",", *differing_columns).alias("differing_columns"))
        .select(
            lit(table.name).alias("table_name"),
            explode(array_compact(failed_checks)).alias("check_name"),
            format_key(col(key_column), table.types[key_column]).alias("key_value"),
            "n",
            "differing_columns",
        )
    )


def _publish_table(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Publish one table and return the rows to quarantine and the row counts by outcome.

    Only rows with a potentially duplicate or null key are shuffled and compared.
    """
    rows = materialize(rows.select(*table.names), compact=True)
    unique_df, duplicate_candidates_df = split_duplicate_candidates(
        rows, xxhash64(table.key)
    )
    violation_candidates_df = duplicate_candidates_df.unionByName(
        find_null_keys(unique_df, table.key)
    )
    unique_df = unique_df.filter(col(table.key).isNotNull())

    classified_keys_df = materialize(_classify_keys(table, violation_candidates_df))
    deduplicated_df = classified_keys_df.filter("reason IS NULL").select(
        table.key, "attributes.*"
    )
    warehouse.replace(
        get_published_table(table), unique_df.unionByName(deduplicated_df)
    )

    # Materialize the invalid keys so Spark knows their size and can broadcast a small set.
    invalid_keys_df = materialize(
        classified_keys_df.filter("reason IS NOT NULL").select(table.key, "reason")
    )
    quarantine_df = lookup_join(
        violation_candidates_df, invalid_keys_df, [table.key], "inner", nulls_match=True
    ).select(
        lit(table.name).alias("table_name"),
        "reason",
        format_key(col(table.key), table.types[table.key]).alias("key_value"),
        to_json(struct(*table.names), {"timeZone": "UTC"}).alias("row_json"),
    )
    key_outcomes_df = classified_keys_df.select("n", "reason").union(
        unique_df.selectExpr("1L", "string(NULL)")
    )
    outcome_counts_df = key_outcomes_df.selectExpr(
        f"'{table.name}' AS table_name",
        "zeroifnull(sum(n)) AS input_rows",
        "count_if(reason IS NULL) AS published_rows",
        "zeroifnull(sum(n - 1) FILTER (WHERE reason IS NULL)) AS repeat_rows",
        "zeroifnull(sum(n) FILTER (WHERE reason = 'conflict')) AS conflict_rows",
        "zeroifnull(sum(n) FILTER (WHERE reason = 'null_key')) AS null_key_rows",
    )
    return quarantine_df, outcome_counts_df


def _classify_keys(table: Table, rows: DataFrame) -> DataFrame:
    """Return each key's row count ``n``, one row's ``attributes`` and any quarantine ``reason``.

    A key's rows are identical if and only if their min equals their max. Both support map-side
    aggregation, regardless of how many rows the key has.
    """
    attributes = struct(*[name for name in table.names if name != table.key])
    reason = when(col(table.key).isNull(), "null_key").when(
        F.min(attributes) != F.max(attributes), "conflict"
    )
    return rows.groupBy(table.key).agg(
        count("*").alias("n"),
        F.min(attributes).alias("attributes"),
        reason.alias("reason"),
    )
