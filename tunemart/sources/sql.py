"""DuckDB reference queries for the load logic, used in tests to verify the Spark jobs.

The queries read views named after a dataset's tables. DuckDB's JSON parser is more lenient than the
Spark loads and reserializes numbers, so affected records are tested against handwritten rows.
"""

from tunemart.tables import STAGING_EVENTS, STAGING_SONGS, Table


def parsed(records_query: str, table: Table, paths: list[str]) -> str:
    """Build a query that returns each record with its typed columns and ``verdict`` status."""
    integer_pattern = "-?(0|[1-9][0-9]*)"

    def build_cast_expr(name: str, dtype: str) -> str:
        if dtype == "string":
            return f"text_{name}"
        pattern = (
            rf"{integer_pattern}(\.[0-9]+)?([eE][-+]?[0-9]+)?"
            if dtype == "double"
            else integer_pattern
        )
        return f"""CASE WHEN regexp_full_match(text_{name}, '{pattern}')
                         AND isfinite(try_cast(text_{name} AS double))
                        THEN try_cast(text_{name} AS {dtype}) END"""

    text_exprs = [
        f"document ->> {path} AS text_{name}" for name, path in zip(table.names, paths)
    ]
    cast_exprs = [
        f'{build_cast_expr(name, dtype)} AS "{name}"'
        for name, dtype in table.types.items()
    ]
    bad_number_checks = [
        f"""(text_{name} != '' AND "{name}" IS NULL)""" for name in table.names
    ]
    too_long_checks = [
        f"length({name}) > {limit}" for name, limit in table.max_length.items()
    ]
    return rf"""
        WITH documents AS (SELECT *, if(json_valid(raw), raw, NULL) AS document FROM ({records_query})),
        texts AS (SELECT *, {", ".join(text_exprs)} FROM documents),
        typed AS (SELECT *, {", ".join(cast_exprs)} FROM texts)
        SELECT *, CASE WHEN regexp_full_match(raw, '\s*') THEN 'blank'
                       WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                       WHEN {" OR ".join(bad_number_checks)} THEN 'bad_number'
                       WHEN {" OR ".join(too_long_checks) or "false"} THEN 'too_long'
                       ELSE 'accepted' END AS verdict
        FROM typed
    """


_RAW_LOG_LINES = "SELECT file_path, line_no, line AS raw FROM event_log_lines"
_LOG_PATHS = [
    f"(SELECT '/' || json_path[4:-3] FROM log_jsonpaths WHERE column_no = {column_no})"
    for column_no, _ in enumerate(STAGING_EVENTS.names, start=1)
]
_EVOLVED_STAGING_EVENTS = STAGING_EVENTS.plain(
    columns=f"{STAGING_EVENTS.columns}, test_group string, client_build int"
)

PARSED_LINES = parsed(_RAW_LOG_LINES, STAGING_EVENTS, _LOG_PATHS)

PARSED_SONG_FILES = parsed(
    "SELECT file_path, 1::bigint AS line_no, content AS raw FROM song_files",
    STAGING_SONGS,
    [f"'/{name}'" for name in STAGING_SONGS.names],
)

DELIVERED_EVENTS = f"""
    SELECT {", ".join(STAGING_EVENTS.names)} FROM ({PARSED_LINES}) WHERE verdict = 'accepted'
"""

DELIVERED_SONGS = f"""
    SELECT {", ".join(STAGING_SONGS.names)} FROM ({PARSED_SONG_FILES}) WHERE verdict = 'accepted'
"""

EVENTS_WITH_LINEAGE = f"""
    SELECT file_path, line_no, {", ".join(STAGING_EVENTS.names)}
    FROM ({PARSED_LINES}) WHERE verdict = 'accepted'
"""

REJECTED_RECORDS = f"""
    SELECT * FROM (
        SELECT 'events' AS source, file_path, line_no, verdict AS reason, raw FROM ({PARSED_LINES})
        UNION ALL
        SELECT 'songs', file_path, line_no, verdict, raw FROM ({PARSED_SONG_FILES})
    ) WHERE reason NOT IN ('accepted', 'blank')
"""

WHOLE_FILE_LEDGER = f"""
    SELECT file_path, count(*) AS total_lines, count(*) FILTER (verdict = 'blank') AS blank_lines,
           count(*) FILTER (verdict NOT IN ('accepted', 'blank')) AS bad_lines,
           min(line_no) FILTER (verdict NOT IN ('accepted', 'blank')) AS first_bad_line,
           bad_lines = 0 AS loaded, if(loaded, total_lines - blank_lines, 0) AS rows_loaded
    FROM ({PARSED_LINES}) GROUP BY file_path
"""

EVOLVED_EVENTS = f"""
    SELECT *, NULL::varchar AS test_group, NULL::int AS client_build FROM staging_events
    UNION ALL
    SELECT {", ".join(_EVOLVED_STAGING_EVENTS.names)}
    FROM ({parsed(_RAW_LOG_LINES, _EVOLVED_STAGING_EVENTS, [*_LOG_PATHS, "'/testGroup'", "'/client/build'"])})
    WHERE verdict = 'accepted'
"""
