"""Strict JSON parsing for cases where ``from_json`` alone is too permissive.

``from_json`` ignores content after the first value and reformats numbers that are read as
strings (``0.0001`` becomes ``1.0E-4``). These expressions handle both cases on the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    concat,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    when,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Token patterns from RFC 8259.
INTEGER = r"-?(?:0|[1-9][0-9]*+)"
NUMBER = INTEGER + r"(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
_STRING_BODY = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'

# Lenient pattern for skipping strings that are known to be valid or are validated later.
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Matches up to and including the next bracket or comma outside a string.
_UP_TO_DELIMITER = rf'\G(?:[^"\[\]{{}},]++|{_STRING})*+[\[\]{{}},]'
_MEMBER_VALUE = rf"(?s)\A\s*+(?:{_STRING}\s*:\s*)?+(.*\S)"
_NEXT_SCALAR = rf'\G((?:[^"0-9-]++|{_STRING}\s*+:)*+)(?:("){_STRING_BODY}"|{NUMBER})'


def has_trailing_text(text: Column) -> Column:
    """Check for non-whitespace content after the valid JSON object at the start of ``text``.

    There is trailing content if the object still parses without the last non-whitespace
    character. This extra parse is skipped when no closing brace precedes the last byte.
    """
    all_but_last_byte = substring(text.cast("binary"), 1, octet_length(text) - 1)
    may_close_early = all_but_last_byte.cast("string").contains("}")
    truncated = regexp_extract(text, r"(?s)\A(.*)[^ \t\r\n]", 1)
    return may_close_early & json_object_keys(truncated).isNotNull()


def extract_raw_values(text: Column) -> Column:
    """Return the raw text of each top-level value in a valid JSON object or array, in order.

    The values themselves may be nested to any depth.
    """

    def track_boundaries(state: Column, token: Column) -> Column:
        """Track nesting depth and record the offsets of outermost brackets and top-level commas."""
        delimiter = substring(token, -1, 1)
        depth = state["depth"] + when(delimiter == ",", 0).when(
            delimiter.isin("[", "{"), 1
        ).otherwise(-1)
        offset = state["read"] + F.length(token)
        is_top_level = state["depth"] + depth <= 2
        boundaries = when(
            is_top_level, array_append(state["borders"], offset)
        ).otherwise(state["borders"])
        return struct(
            depth.alias("depth"), offset.alias("read"), boundaries.alias("borders")
        )

    def split_values(scan_result: Column) -> Column:
        def extract_value(start: Column, index: Column) -> Column:
            length = get(scan_result["borders"], index + 1) - start - 1
            return regexp_extract(
                substr(scan_result["text"], start + 1, length), _MEMBER_VALUE, 1
            )

        return F.filter(
            transform(scan_result["borders"], extract_value), lambda value: value != ""
        )

    tokens = regexp_extract_all(text, lit(_UP_TO_DELIMITER), 0)
    initial_state = expr(
        "struct(0 AS depth, 0 AS read, CAST(array() AS array<int>) AS borders)"
    )
    boundaries = aggregate(tokens, initial_state, track_boundaries)["borders"]
    # Wrap text and boundaries in a single-element array to evaluate them once, not per member.
    return transform(
        array(struct(text.alias("text"), boundaries.alias("borders"))), split_values
    )[0]


def last_index_of(keys: Column | str, key: Column | str) -> Column:
    """Return the zero-based index of the last ``key`` in ``keys``, or the array size if absent."""
    return (size(keys) - array_position(reverse(keys), key)).cast("int")


def extract_at_path(text: Column, path: Sequence[str | int]) -> Column:
    """Extract the value at ``path`` from valid JSON, with strings unescaped and other values raw.

    Each path segment is a key or a zero-based array index. Duplicate keys resolve to the last
    occurrence.
    """
    for segment in path:
        if isinstance(segment, int):
            index = when(text.startswith("["), segment)
        else:
            index = last_index_of(json_object_keys(text), segment)
        text = get(extract_raw_values(text), index)
    unescaped = from_json(concat(lit("["), text, lit("]")), "array<string>")
    return when(text.startswith('"'), get(unescaped, 0)).when(text != "null", text)


def mask_values(text: Column) -> Column:
    """Replace every string value with ``" 0"`` and every number with ``0``.

    Keys and value types are preserved, and the result is valid JSON if and only if the input is.
    """
    return regexp_replace(text, _NEXT_SCALAR, "$1$2 0$2")


def extract_field_types(masked_json: Column) -> Column:
    """Extract the top-level (json_key, json_type) pairs from the output of ``mask_values``.

    Returns null if the input is not a JSON object.
    """

    def infer_field_type(entry: Column) -> Column:
        first_char = substring(entry["value"], 1, 1)
        json_type = (
            when(first_char == " ", "string")
            .when(first_char == "0", "number")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isNull(), "null")
            .otherwise("boolean")
        )
        return struct(entry["key"].alias("json_key"), json_type.alias("json_type"))

    entries = map_entries(from_json(masked_json, "map<string, string>", STRICT_JSON))
    return when(~has_trailing_text(masked_json), transform(entries, infer_field_type))
