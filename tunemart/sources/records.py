"""Parse raw JSON records into typed rows with a validation status.

Each record is parsed once into strings. Numbers are then validated and cast from those strings, so
quoted and unquoted numbers behave the same. Everything runs on the JVM without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    inline,
    isnotnull,
    json_object_keys,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tunemart.functions import json_text
from tunemart.sources.jsonpaths import ColumnPaths
from tunemart.tables import Table

ACCEPTED = "accepted"
BLANK = "blank"

_REJECTED_PREDICATE = f"verdict NOT IN ('{ACCEPTED}', '{BLANK}')"
_CORRUPT_RECORD_COLUMN = "_corrupt_record"

# Matches from_json output that may differ from the source literal: objects, arrays,
# decimals, numbers that overflow a double, and zero, which may have lost its sign.
_RESERIALIZED_PATTERN = (
    r'\A(?:[\[{]|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?\z|"-?Infinity"\z|0\z)'
)


def parse_records(records_df: DataFrame, table: Table, paths: ColumnPaths) -> DataFrame:
    """Parse the JSON object in ``raw`` into the columns of ``table``.

    String columns hold unescaped strings and any other value verbatim. Numeric columns accept
    quoted or unquoted numbers and treat the empty string as null. Unmapped columns, missing keys
    and JSON ``null`` all produce null.

    Each record produces one row that keeps its other columns and adds a ``verdict`` status:
    ``accepted``, ``blank``, or the first rejection reason out of ``malformed`` (not a single JSON
    object), ``bad_number`` and ``too_long``. Only rejected rows keep their ``raw`` text.
    """
    numeric_types = {
        name: dtype for name, dtype in table.types.items() if dtype != "string"
    }
    cast_exprs = {
        f"_{name}": _try_cast_number(name, dtype)
        for name, dtype in numeric_types.items()
    }
    has_bad_number = _any_of(
        f"{name} != '' AND {_is_invalid_number(f'_{name}')}" for name in numeric_types
    )
    is_too_long = _any_of(
        f"length({name}) > {limit}" for name, limit in table.max_length.items()
    )
    verdict_expr = f"""coalesce(_flaw, CASE WHEN {has_bad_number} THEN 'bad_number'
                                       WHEN {is_too_long} THEN 'too_long'
                                       ELSE '{ACCEPTED}' END)"""

    parsed_df = _with_text_values(records_df, table, paths)
    for column_exprs in (cast_exprs, {"verdict": verdict_expr}):
        parsed_df = _with_pushdown_barrier(parsed_df, column_exprs)
    return parsed_df.selectExpr(
        *[name for name in records_df.columns if name != "raw"],
        *[
            f"_{name} AS {name}" if name in numeric_types else name
            for name in table.names
        ],
        "verdict",
        f"if({_REJECTED_PREDICATE}, raw, NULL) AS raw",
    )


def is_rejected() -> Column:
    """Return a predicate matching parsed records that are neither accepted nor blank."""
    return F.expr(_REJECTED_PREDICATE)


def get_accepted_records(parsed_df: DataFrame) -> DataFrame:
    """Return the accepted records as typed rows with their source file positions."""
    return parsed_df.filter(f"verdict = '{ACCEPTED}'").drop("verdict", "raw")


def get_rejected_records(parsed_df: DataFrame, source: str) -> DataFrame:
    """Return the rejected records with their source file positions and rejection reasons."""
    rejected_df = parsed_df.filter(_REJECTED_PREDICATE).selectExpr(
        "file_path", "line_no", "verdict AS reason", "raw"
    )
    return rejected_df.select(lit(source).alias("source"), "*")


def _with_text_values(
    records_df: DataFrame, table: Table, paths: ColumnPaths
) -> DataFrame:
    """Add each column's value as a string, and set ``_flaw`` for blank or malformed records."""
    raw = col("raw")
    column_keys = {
        name: path[0] for name, path in paths.items() if _is_top_level_key(path)
    }
    key_aliases = {
        key: f"_member_{index}"
        for index, key in enumerate(dict.fromkeys(column_keys.values()))
    }
    schema = StructType(
        [
            StructField(key, StringType())
            for key in (*key_aliases, _CORRUPT_RECORD_COLUMN)
        ]
    )
    options = json_text.STRICT_JSON | {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN
    }
    fields = inline(array(from_json(raw, schema, options)))
    parsed_df = records_df.select(
        "*", fields.alias(*key_aliases.values(), _CORRUPT_RECORD_COLUMN)
    )

    string_columns = [name for name in column_keys if table.types[name] == "string"]
    needs_raw_literals = F.expr(
        _any_of(
            _may_be_reserialized(key_aliases[column_keys[name]])
            for name in string_columns
        )
    )
    parsed_df = _with_raw_literals(
        parsed_df, [column_keys[name] for name in string_columns], needs_raw_literals
    )

    def extract_text(name: str) -> Column:
        if name in string_columns:
            return F.expr(
                f"coalesce(_spelt[{string_columns.index(name)}], {key_aliases[column_keys[name]]})"
            )
        if name in column_keys:
            return F.expr(key_aliases[column_keys[name]])
        return (
            json_text.extract_at_path(raw, paths[name])
            if name in paths
            else F.expr("string(NULL)")
        )

    is_malformed = isnotnull(_CORRUPT_RECORD_COLUMN) | json_text.has_trailing_text(raw)
    parse_error = when(~raw.rlike(r"\S"), BLANK).when(is_malformed, "malformed")
    return parsed_df.withColumns(
        {name: extract_text(name) for name in table.names} | {"_flaw": parse_error}
    )


def _with_raw_literals(
    records_df: DataFrame, keys: list[str], needs_raw_literals: Column
) -> DataFrame:
    """Add ``_spelt``, an array of each key's raw JSON literal (null for strings and nulls).

    Only records matching ``needs_raw_literals`` are rescanned, so the rest are parsed just once.
    """

    def get_raw_literal(key: Column) -> Column:
        literal = get("_spellings", json_text.last_index_of("_keys", key))
        return when(~literal.rlike('^["n]'), literal)

    has_keys = isnotnull("_keys")
    return (
        records_df.withColumn(
            "_keys", when(needs_raw_literals, json_object_keys("raw"))
        )
        .withColumn(
            "_spellings", when(has_keys, json_text.extract_raw_values(col("raw")))
        )
        .withColumn("_spelt", when(has_keys, transform(lit(keys), get_raw_literal)))
    )


def _with_pushdown_barrier(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Add columns via a generator so Spark doesn't inline them into downstream filters."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return (
        df.selectExpr("*", f"inline(array(struct({fields})))") if column_exprs else df
    )


def _is_top_level_key(path: tuple[str | int, ...]) -> bool:
    return len(path) == 1 and isinstance(path[0], str)


def _may_be_reserialized(column: str) -> str:
    starts_with_letter = f"{column} BETWEEN 'A' AND 'Z' OR {column} BETWEEN 'a' AND 'z'"
    return f"NOT ({starts_with_letter}) AND {column} RLIKE r'{_RESERIALIZED_PATTERN}'"


def _try_cast_number(column: str, dtype: str) -> str:
    pattern = json_text.NUMBER if dtype == "double" else json_text.INTEGER
    return rf"try_cast(if({column} RLIKE r'\A{pattern}\z', {column}, NULL) AS {dtype})"


def _is_invalid_number(column: str) -> str:
    return f"({column} IS NULL OR abs(double({column})) = double('inf'))"


def _any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(conditions) or "false"
