"""Parse JSONPaths mappings, which locate each column's value in a JSON record."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunemart.tables import Table

JsonPath = tuple[str | int, ...]
ColumnPaths = dict[str, JsonPath]

_PATH_STEP_PATTERN = re.compile(
    r"""\['(.*?)'\]|\["(.*?)"\]|\.([^.\[\]*]+)|\[([0-9]+)\]""", re.DOTALL
)
_INDEX_GROUP = 4


def parse_json_path(json_path: str) -> JsonPath:
    """Parse a path such as ``$['client'].flags[0]`` into its keys and array indexes."""
    steps = list(_PATH_STEP_PATTERN.finditer(json_path, 1))
    if not steps or "$" + "".join(step[0] for step in steps) != json_path:
        raise ValueError(f"{json_path!r} is not a path to one JSON value")
    return tuple(
        (
            int(step[_INDEX_GROUP])
            if step.lastindex == _INDEX_GROUP
            else step[step.lastindex]
        )
        for step in steps
    )


def map_paths_by_position(jsonpaths_df: DataFrame, table: Table) -> ColumnPaths:
    """Map the nth column of ``table`` to the ``json_path`` with ``column_no`` n, if any.

    Collects at most one row per column to the driver.
    """
    column_names = table.names
    path_rows = jsonpaths_df.filter(
        col("column_no").between(1, len(column_names))
    ).collect()
    return {
        column_names[row.column_no - 1]: parse_json_path(row.json_path)
        for row in path_rows
    }


def map_paths_by_name(table: Table) -> ColumnPaths:
    """Map each column of ``table`` to the top-level JSON key with the same name."""
    return {name: (name,) for name in table.names}
