"""Validate and profile staging tables before the transforms run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    nullifzero,
    octet_length,
    unix_date,
    weekday,
    when,
)

from tunemart.functions.clock import utc_date
from tunemart.functions.events import has_length, has_time, is_play
from tunemart.operators.frames import union_all
from tunemart.operators.sequences import SequencePartitioner
from tunemart.quality.constraints import find_duplicate_keys
from tunemart.tables import Table

_EVENT_KEY_COLUMNS = ["user_id", "session_id", "item_in_session"]


def check_event_rules(events: DataFrame) -> DataFrame:
    """Count the violations of each event validation rule."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    rules = {
        "ts_missing": is_false_or_null(has_time()),
        "session_missing": expr("session_id IS NULL OR item_in_session IS NULL"),
        "user_missing": expr("auth = 'Logged In' AND user_id IS NULL"),
        "song_missing": is_play() & is_false_or_null(col("song") != ""),
        "length_invalid": is_play() & is_false_or_null(has_length()),
        "level_unknown": is_false_or_null(col("level").isin("free", "paid")),
    }
    violation_counts_df = events.agg(
        *[count_if(rule).alias(name) for name, rule in rules.items()]
    )
    duplicate_keys_df = find_duplicate_keys(
        events.dropna(subset=_EVENT_KEY_COLUMNS), *_EVENT_KEY_COLUMNS
    )
    duplicate_count_df = duplicate_keys_df.agg(count("*").alias("event_repeated"))
    report_df = union_all(
        counts_df.unpivot([], counts_df.columns, "check_name", "violations")
        for counts_df in (duplicate_count_df, violation_counts_df)
    )
    return report_df.withColumn("passed", col("violations") == 0)


def check_daily_volumes(
    events: DataFrame, lookback_weeks: int = 4, tolerance: float = 2.0
) -> DataFrame:
    """Compare each date's event count with that weekday's mean over the prior ``lookback_weeks``.

    A date passes if it is within a factor of ``tolerance`` of this baseline, or has no baseline.
    A date with no events is reported only if there are events exactly a week earlier and on some
    later date. This exposes missing batches without letting an outlier timestamp add years of
    empty dates.
    """
    daily_counts_df = (
        events.filter(has_time()).groupBy(utc_date("ts").alias("date")).count().dropna()
    )
    weekday_window = Window.partitionBy(weekday("event_date")).orderBy(
        unix_date("event_date")
    )
    baseline = avg(nullifzero("events")).over(
        weekday_window.rangeBetween(-7 * lookback_weeks, -7)
    )
    ratio = col("events") / col("usual_events")
    return (
        daily_counts_df.withColumn(
            "last_date", F.max("date").over(Window.partitionBy())
        )
        .selectExpr(
            "last_date", "stack(2, date, count, date + 7, 0L) AS (event_date, events)"
        )
        .filter("event_date <= last_date")
        .groupBy("event_date")
        .agg(F.sum("events").alias("events"))
        .withColumn("usual_events", baseline)
        .withColumn(
            "passed", coalesce(ratio.between(1 / tolerance, tolerance), lit(True))
        )
    )


def profile_columns(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute null counts, exact distinct counts and string or numeric statistics per column.

    Each table is scanned once and shuffled once as (column, value) counts, so low-cardinality
    columns add very little cost.
    """
    return union_all(_profile_table(table, df) for table, df in tables.items())


def _profile_table(table: Table, df: DataFrame) -> DataFrame:
    def build_value_struct(name: str, data_type: str) -> str:
        value_field = {"string": "text", "double": "fraction"}.get(data_type, "whole")
        values = {"text": "NULL", "whole": "NULL", "fraction": "NULL"} | {
            value_field: f"`{name}`"
        }
        return (
            f"struct('{name}' AS column_name, string({values['text']}) AS text,"
            f" bigint({values['whole']}) AS whole, double({values['fraction']}) AS fraction)"
        )

    unpivot_expr = f"inline(array({', '.join(build_value_struct(*column) for column in table.types.items())}))"
    value_counts_df = (
        df.selectExpr(unpivot_expr)
        .groupBy("column_name", "text", "whole", "fraction")
        .count()
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(table.names)).alias("column_name"), lit(0).alias("count")
    )
    is_string = col("column_name").isin(
        [name for name, data_type in table.types.items() if data_type == "string"]
    )
    is_null = expr("text IS NULL AND whole IS NULL AND fraction IS NULL")
    numeric_value = expr("coalesce(double(whole), nanvl(fraction, NULL))")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        value_counts_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(lit(table.name).alias("table_name"), "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_rows"),
            count_if(~is_null).alias("distinct_values"),
            when(is_string, count_rows_where(col("text") == "")).alias("empty_rows"),
            F.max(octet_length("text")).alias("max_bytes"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )
    )


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Find gaps in each session's ``item_in_session`` sequence, which indicate missing events."""
    items_df = events.select(*_EVENT_KEY_COLUMNS).dropna()
    partitioner = SequencePartitioner.of(
        items_df, ["user_id", "session_id"], ["item_in_session"]
    )
    item_pairs_df = partitioner.with_next(
        partitioner.gathered(items_df).distinct(), ["item_in_session"]
    )
    current_item = col("item_in_session")
    next_item = col("next.item_in_session")
    gap_size = next_item.cast("bigint") - current_item - 1
    return item_pairs_df.filter(gap_size > 0).select(
        "user_id",
        "session_id",
        (current_item + 1).alias("first_missing"),
        (next_item - 1).alias("last_missing"),
        gap_size.alias("missing_items"),
    )
