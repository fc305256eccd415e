"""Normalization and parsing of titles, user agents and coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

_DECIMAL = r"\A-?([0-9]+)(?:\.[0-9]+)?\z"


def lower_case(text: Column) -> Column:
    """Convert to lowercase using Unicode rules, regardless of the executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC using the ICU library that Spark bundles for collations."""
    compose_method = [lit("com.ibm.icu.text.Normalizer"), lit("compose")]
    return when(text.isNotNull(), java_method(*compose_method, text, lit(False)))


def normal_title(title: Column) -> Column:
    """Normalize a title to lowercase NFC with whitespace trimmed and collapsed."""
    return trim(regexp_replace(lower_case(normalize_nfc(title)), r"\s+", " "))


def platform(user_agent: Column) -> Column:
    """Extract the operating system from ``App/1.0 (system; device)``, or null if absent."""
    os_name = trim(regexp_extract(user_agent, r"\A[^(]*\(([^;)]*)[;)]", 1))
    return nullif(os_name, lit(""))


def floor_coordinate(coordinate: Column, limit: int) -> Column:
    """Floor a decimal coordinate; return null if it is malformed or outside +/- ``limit``.

    Digits are parsed from the string, so floating-point error can't move a value across a boundary.
    """
    integer_part = regexp_extract(coordinate, _DECIMAL, 1).try_cast("smallint")
    abs_ceiling = integer_part + coordinate.rlike(r"\.0*[1-9]").cast("int")
    floor = when(coordinate.startswith("-"), -abs_ceiling).otherwise(integer_part)
    return when(abs_ceiling <= limit, floor)
