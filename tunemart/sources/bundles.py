"""Split files of concatenated JSON objects, single-line or multiline, into records."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode

from tunemart.shipping import ship_package

_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")


def split_records(files_df: DataFrame) -> DataFrame:
    """Explode ``content`` to one row per JSON object: ``file_path``, 1-based ``line_no``, ``line``.

    A file containing anything other than valid objects and whitespace is kept as a single record
    for the load to reject, since object boundaries are unreliable after a parse error.
    """
    ship_package(files_df.sparkSession)
    objects = posexplode(arrow_udf(_split_json_batch, "array<string>")("content"))
    exploded_df = files_df.select("file_path", objects.alias("position", "line"))
    return exploded_df.selectExpr("file_path", "position + 1L AS line_no", "line")


def _split_json_batch(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_split_json_objects(text or "") for text in contents.to_pylist()],
        pa.list_(pa.string()),
    )


def _split_json_objects(content: str) -> list[str]:
    # Keep numbers as strings. ``int`` raises on NaN and Infinity, which aren't valid JSON.
    decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=int)
    objects, end = [], 0
    while (start := _WHITESPACE_PATTERN.match(content, end).end()) < len(content):
        try:
            value, end = decoder.raw_decode(content, start)
        except (ValueError, RecursionError):
            value = None
        if not isinstance(value, dict):
            return [content]
        objects.append(content[start:end])
    return objects
