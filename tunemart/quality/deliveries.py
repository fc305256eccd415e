"""Detect schema drift and late-arriving events in the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    format_string,
    inline,
    lit,
    regexp_extract,
    translate,
    when,
    year,
)

from tunemart.functions.clock import utc_date
from tunemart.functions.events import has_time, is_play
from tunemart.functions.json_text import last_index_of, mask_values, extract_field_types
from tunemart.operators.joins import lookup_join


def detect_schema_drift(lines_df: DataFrame, jsonpaths_df: DataFrame) -> DataFrame:
    """List each top-level key and value type in valid log lines, and whether a JSONPath maps it.

    If a line repeats a key, the last value is used. Most lines in a file share the same structure,
    so they are aggregated by structure before their fields are extracted.
    """
    structures_df = (
        lines_df.groupBy("file_path", mask_values(col("line")).alias("outline"))
        .count()
        .withColumn("members", extract_field_types(col("outline")))
    )
    deduplicated_fields = F.filter(
        "members",
        lambda field, index: index
        == last_index_of("members.json_key", field["json_key"]),
    )
    field_stats_df = (
        structures_df.select("file_path", "count", inline(deduplicated_fields))
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("count").alias("line_count"),
            count_distinct("file_path").alias("file_count"),
            F.min("file_path").alias("first_file"),
        )
        .withColumn("json_path", format_string("$['%s']", "json_key"))
    )
    mapped_paths_df = jsonpaths_df.select(
        "json_path", lit(True).alias("mapped")
    ).distinct()
    return (
        lookup_join(field_stats_df, mapped_paths_df, ["json_path"])
        .drop("json_path")
        .fillna({"mapped": False})
    )


def count_late_arrivals(events: DataFrame) -> DataFrame:
    """Count loaded events by delivery date (parsed from ``file_path``) and days late."""
    date_path = regexp_extract("file_path", r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    parsed_date = translate(date_path, "/", "-").try_cast("date")
    delivery_date = when(year(parsed_date) > 0, parsed_date)
    file_counts_df = events.groupBy(
        "file_path", when(has_time(), utc_date("ts")).alias("date")
    ).agg(count("*").alias("events"), count_if(is_play()).alias("plays"))
    lateness_df = file_counts_df.groupBy(
        delivery_date.alias("delivery_date"),
        datediff(delivery_date, "date").alias("days_late"),
    ).agg(F.sum("events").alias("events"), F.sum("plays").alias("plays"))
    daily_total = F.sum("events").over(Window.partitionBy("delivery_date"))
    return lateness_df.withColumn("share", col("events") / daily_total)
