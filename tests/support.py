"""Helpers for building small test inputs and comparing results against DuckDB."""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tunemart.sources import delivery
from tunemart.tables import STAGING_EVENTS, STAGING_SONGS, Table

# A Monday, at midnight UTC.
START_MILLIS = int(datetime(2024, 10, 14, tzinfo=UTC).timestamp()) * 1000

JSON_KEYS = [
    re.sub("_(.)", lambda match: match[1].upper(), name)
    for name in STAGING_EVENTS.names
]

PATH_ROWS = [
    {"column_no": column_no, "json_path": f"$['{key}']"}
    for column_no, key in enumerate(JSON_KEYS, 1)
]

INPUT_TABLES = {
    table.name: table
    for table in (
        STAGING_EVENTS,
        STAGING_SONGS,
        Table("event_log_lines", delivery.LANDED_LINES_SCHEMA),
        Table("song_files", delivery.LANDED_FILES_SCHEMA),
        Table("log_jsonpaths", delivery.LANDED_PATHS_SCHEMA),
    )
}

_ARROW_TYPES = {
    "string": "string",
    "int": "int32",
    "bigint": "int64",
    "double": "double",
}


def make_play_event(**columns) -> dict:
    """Return a default song play event with the given column overrides."""
    defaults = {
        "page": "NextSong",
        "user_id": 1,
        "session_id": 1,
        "ts": START_MILLIS,
        "song": "Rain",
    }
    return defaults | columns


def to_log_line(event: Mapping) -> str:
    """Serialise an event as a client JSON log line with camelCase keys."""
    json_key_by_column = dict(zip(STAGING_EVENTS.names, JSON_KEYS))
    return json.dumps(
        {json_key_by_column[name]: value for name, value in event.items()}
    )


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing columns are null."""
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in INPUT_TABLES[table_name].types.items()
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table_name, rows))


def create_events_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return create_input_df(spark, "staging_events", rows)


def create_songs_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    return create_input_df(spark, "staging_songs", rows)


def create_df_from_tuples(
    spark: SparkSession, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows])
    )


def write_part_file(folder: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to a table in the dataset folder as a new Parquet part file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_dataset(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write a dataset with the default JSONPaths mapping; other omitted tables are empty."""
    for name in INPUT_TABLES:
        write_part_file(
            folder, name, ({"log_jsonpaths": PATH_ROWS} | dict(tables)).get(name, [])
        )
    return str(folder)


def write_files(folder: Path, contents_by_path: Mapping[str, str]) -> str:
    """Write text files at the given paths under ``folder``."""
    for path, text in contents_by_path.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in a dataset folder."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            table_path = Path(folder, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def as_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-naive UTC timestamps."""
    return list(zip(*[column.to_pylist() for column in _strip_timezones(rows).columns]))


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Collect rows as a multiset, replacing NaN with a string so it compares equal to itself."""
    return Counter(
        tuple(v if v == v else "NaN" for v in row) for row in as_tuples(rows)
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, folder: str | Path, statement: str
) -> None:
    """Assert columns, types and rows match DuckDB; doubles may differ due to summation order."""
    actual = _strip_timezones(result)
    expected = run_sql(folder, statement)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *[sorted(as_tuples(table), key=_row_sort_key) for table in (actual, expected)]
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _strip_timezones(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(list(zip(table.column_names, dtypes))))


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
