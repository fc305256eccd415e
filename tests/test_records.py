"""Test raw JSON parsing. All records are synthetic, and many are deliberately corrupted."""

import json
import random

import pytest

from tests.support import PATH_ROWS, bag, create_input_df, create_df_from_tuples
from tunemart.quality.deliveries import detect_schema_drift
from tunemart.sources.jsonpaths import (
    parse_json_path,
    map_paths_by_name,
    map_paths_by_position,
)
from tunemart.sources.records import parse_records
from tunemart.tables import STAGING_EVENTS, Table

TABLE = Table("t", "s string, g string, i int, b bigint, d double", max_length={"g": 1})

VALID_RECORDS = {
    "{}": {},
    ' \t{ "i" : 1 ,\n "other" : [1, {"i": 2}] }\r\n': {"i": 1},
    '{"s": null, "i": null, "b": "", "d": ""}': {},
    '{"i": "39", "b": "-9223372036854775808", "d": "1e3"}': {
        "i": 39,
        "b": -(2**63),
        "d": 1000.0,
    },
    '{"i": 2147483647, "b": 9007199254740993, "d": 7}': {
        "i": 2**31 - 1,
        "b": 2**53 + 1,
        "d": 7.0,
    },
    '{"i": -0, "d": 0.1234567890123456789}': {"i": 0, "d": 0.1234567890123456789},
    '{"I": 1, "S": "x"}': {},
    '{"i": "bad", "i": 2, "s": 1.50, "s": "last"}': {"i": 2, "s": "last"},
    '{"s": "first", "s": null}': {},
    r'{"s": " a\"}\\\n\u00e9 ", "g": "\ud83c\udfb5"}': {
        "s": ' a"}\\\né ',
        "g": "\U0001f3b5",
    },
    r'{"\u0073": 1.10}': {"s": "1.10"},
    '{"s": "", "g": ""}': {"s": "", "g": ""},
    '{"s": "1.50"}': {"s": "1.50"},
    '{"s": "null"}': {"s": "null"},
    '{"s": 0.0001}': {"s": "0.0001"},
    '{"s": 1E+2}': {"s": "1E+2"},
    '{"s": -0}': {"s": "-0"},
    '{"s": 1e999}': {"s": "1e999"},
    '{"s": 123456789012345678901234567890}': {"s": "123456789012345678901234567890"},
    '{"s": true, "g": 5}': {"s": "true", "g": "5"},
    '{"x": {"s": 1.0}, "s": { "a" : [1.0, "]"] }}': {"s": '{ "a" : [1.0, "]"] }'},
    '{"_corrupt_record": "x"}': {},
    json.dumps({"x": "\\" * 50_000, "s": 2.5}): {"s": "2.5"},
}

RECORDS_BY_VERDICT = {
    "blank": ["", " \t\r\n"],
    "malformed": [
        '{"i": 1',
        '{"i": 1}}',
        '{"i": 1} x',
        '{"i": 1}é',
        '{"i": 1}{"i": 2}',
        '{"i": 1,}',
        '{"i": 01}',
        '{"d": NaN}',
        "{'i': 1}",
        '{"x": "a\tb"}',
        r'{"x": "\q"}',
        '[{"i": 1}]',
        "[]",
        "null",
        '""',
        "12",
        "text",
        '{"i": "two", "g": "FM"',
    ],
    "bad_number": [
        '{"i": 2147483648}',
        '{"b": 9223372036854775808}',
        '{"i": 1.0}',
        '{"i": 1e2}',
        '{"i": " 1"}',
        '{"i": "+1"}',
        '{"i": "007"}',
        '{"i": true}',
        '{"i": [1]}',
        '{"d": "NaN"}',
        '{"d": "1d"}',
        '{"d": 1e999}',
        '{"i": "two", "g": "FM"}',
    ],
    "too_long": ['{"g": "FM"}', '{"g": "F "}', '{"g": 10}', '{"g": -0}'],
}


def parse(spark, texts, paths=None):
    """Return a mapping from each raw JSON string to its parsed row."""
    raw_df = create_df_from_tuples(spark, list(enumerate(texts)), "number", "raw")
    parsed_df = parse_records(
        raw_df, TABLE, map_paths_by_name(TABLE) if paths is None else paths
    )
    return {texts[row.number]: row for row in parsed_df.collect()}


def values(row) -> dict:
    return {name: row[name] for name in TABLE.names if row[name] is not None}


def test_valid_records_parse_to_expected_values(spark):
    parsed = parse(spark, list(VALID_RECORDS))
    assert {text: values(row) for text, row in parsed.items()} == VALID_RECORDS
    assert {(row.verdict, row.raw) for row in parsed.values()} == {("accepted", None)}


@pytest.mark.parametrize("verdict", RECORDS_BY_VERDICT)
def test_invalid_records_report_first_failed_check(spark, verdict):
    parsed = parse(spark, RECORDS_BY_VERDICT[verdict])
    assert {text: row.verdict for text, row in parsed.items()} == dict.fromkeys(
        parsed, verdict
    )
    assert all(
        row.raw == (None if verdict == "blank" else text)
        for text, row in parsed.items()
    )


def test_malformed_detection_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(5)
    valid_json = r'{"s": "a\"}", "x": [1.5e3, {"y": null}, true], "d": -0.25}'

    def mutate_json() -> str:
        position = rng.randrange(len(valid_json) + 1)
        inserted = rng.choice([*'{}[]",:\\ 0.e-', ""])
        return (
            valid_json[:position] + inserted + valid_json[position + rng.randrange(3) :]
        )

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parsed = parse(spark, [mutate_json() for _ in range(2000)])
    assert [
        t
        for t, row in parsed.items()
        if is_json_object(t) == (row.verdict == "malformed")
    ] == []


def test_json_paths_extract_nested_values(spark):
    json_paths = {
        "s": "$.client['a b'][1]",
        "i": '$["client"].ts',
        "b": "$.ts",
        "d": "$['ts']",
    }
    text = r'{"ts": 5, "client": {"ts": "7", "a b": [0, "x\ty"]}, "g": "unmapped"}'
    parsed = parse(
        spark,
        [text, '{"client": 3}'],
        {n: parse_json_path(p) for n, p in json_paths.items()},
    )
    assert values(parsed[text]) == {"s": "x\ty", "i": 7, "b": 5, "d": 5.0}
    assert values(parsed['{"client": 3}']) == {}


def test_all_columns_are_null_without_json_paths(spark):
    parsed = parse(spark, ['{"i": "two"}', "{"], paths={})
    assert [(values(row), row.verdict) for row in parsed.values()] == [
        ({}, "accepted"),
        ({}, "malformed"),
    ]


@pytest.mark.parametrize("path", ["", "$", "artist", "$..a", "$.a[*]", "$['a'"])
def test_json_path_must_select_single_value(path):
    with pytest.raises(ValueError, match="not a path"):
        parse_json_path(path)


def test_jsonpaths_file_maps_columns_by_position(spark):
    rows = [{"column_no": n, "json_path": "$['name']"} for n in (0, 2, 19)]
    jsonpaths_df = create_input_df(spark, "log_jsonpaths", rows)
    assert map_paths_by_position(jsonpaths_df, STAGING_EVENTS) == {"auth": ("name",)}


def test_schema_drift_counts_last_value_of_each_top_level_key(spark):
    valid_json = r'{"ts": 1, "ts": "2", "a\u0062": {"c": 1}, "": [], "n": null}'
    texts = [valid_json, '{"ts": "x"} x', "[1]"]
    rows = [
        {"file_path": "f", "line_no": n, "line": text} for n, text in enumerate(texts)
    ]
    jsonpaths_df = create_input_df(spark, "log_jsonpaths", PATH_ROWS)
    drift_df = detect_schema_drift(
        create_input_df(spark, "event_log_lines", rows), jsonpaths_df
    )
    assert set(
        bag(drift_df.select("json_key", "json_type", "line_count", "mapped"))
    ) == {
        ("ts", "string", 1, True),
        ("ab", "object", 1, False),
        ("", "array", 1, False),
        ("n", "null", 1, False),
    }


@pytest.mark.parametrize("depth", [1, 17, 100])
def test_fields_after_deeply_nested_value_load_verbatim(spark, depth):
    nested_json = '{"a": [1.0, "]", ' * depth + "{}" + "]}" * depth
    raw = f'{{"deep": {nested_json}, "a": 12.50, "b": 0.0001, "client": {{"deep": {nested_json}, "ts": 5}}}}'
    table = Table("t", "deep string, a string, b string, ts bigint")
    paths = map_paths_by_name(table) | {"ts": ("client", "ts")}
    parsed_df = parse_records(
        create_df_from_tuples(spark, [(raw,)], "raw"), table, paths
    )
    assert parsed_df.collect() == [
        (nested_json, "12.50", "0.0001", 5, "accepted", None)
    ]
