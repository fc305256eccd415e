"""DuckDB reference queries that tests use to verify the data quality checks and audits."""

from tunemart.plans.sql import (
    ARTISTS,
    FACTS,
    KEY_COUNTS,
    PLAYS,
    SONGS,
    STAR,
    TIMES,
    UNCONSTRAINED_STAR,
    USERS,
    for_each_table,
    over_delivery,
    play_key_expr,
)
from tunemart.sources.sql import EVENTS_WITH_LINEAGE
from tunemart.tables import STAGING_TABLES, STAR_TABLES


def _build_check_report_sql(tables: dict[str, str]) -> str:
    return f"""
        SELECT *, violations = 0 AS passed FROM (
            SELECT table_name, unnest(['id uniqueness', 'id not null']) AS check_name,
                   unnest([duplicate_keys, null_keys]) AS violations
            FROM ({for_each_table(tables, KEY_COUNTS)})
        )
    """


def _build_duplicate_keys_sql(source_sql: str, key: str) -> str:
    return f"SELECT {key}, count(*) AS n FROM ({source_sql}) GROUP BY ALL HAVING n > 1"


def _build_column_profile_sql(table: str, column: str, data_type: str) -> str:
    if data_type == "string":
        stats_sql = (
            "count(*) FILTER (v = ''), max(strlen(v))::int, NULL::double, NULL::double"
        )
    else:
        numeric_value = "if(isnan(v::double), NULL, v::double)"
        stats_sql = (
            f"NULL::bigint, NULL::int, min({numeric_value}), max({numeric_value})"
        )
    return f"""
        SELECT '{table}', '{column}', count(*), count(*) - count(v), count(DISTINCT v), {stats_sql}
        FROM (SELECT {column} AS v FROM {table})
    """


UNCONSTRAINED_STAR_CHECKS = _build_check_report_sql(UNCONSTRAINED_STAR)
STAR_CHECKS = _build_check_report_sql(STAR)

DUPLICATE_SONGPLAY_IDS = _build_duplicate_keys_sql(FACTS, "songplay_id")
DUPLICATE_USER_IDS = _build_duplicate_keys_sql(USERS, "user_id")
DUPLICATE_SONG_IDS = _build_duplicate_keys_sql(SONGS, "song_id")
DUPLICATE_ARTIST_IDS = _build_duplicate_keys_sql(ARTISTS, "artist_id")
DUPLICATE_START_TIMES = _build_duplicate_keys_sql(TIMES, "start_time")

NULL_KEY_FACTS = f"SELECT * FROM ({FACTS}) WHERE songplay_id IS NULL"
NULL_KEY_USERS = f"SELECT * FROM ({USERS}) WHERE user_id IS NULL"
NULL_KEY_SONGS = f"SELECT * FROM ({SONGS}) WHERE song_id IS NULL"
NULL_KEY_ARTISTS = f"SELECT * FROM ({ARTISTS}) WHERE artist_id IS NULL"
NULL_KEY_TIMES = f"SELECT * FROM ({TIMES}) WHERE start_time IS NULL"

_ALL_KEYS = for_each_table(UNCONSTRAINED_STAR, "SELECT k::varchar AS key_value FROM t")

DUPLICATE_KEYS_AFTER_APPEND = _build_duplicate_keys_sql(
    f"{_ALL_KEYS} UNION ALL ({over_delivery(_ALL_KEYS)})", "table_name, key_value"
)

DELIVERY_FOREIGN_KEY_REPORT = " UNION ALL ".join(f"""
    SELECT '{child.name}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table,
           count(c.{column}) AS checked_rows,
           count(c.{column}) FILTER (p.{column} IS NULL) AS orphan_rows,
           count(DISTINCT c.{column}) FILTER (p.{column} IS NULL) AS orphan_values
    FROM ({over_delivery(STAR[child.name])}) c
    LEFT JOIN (SELECT DISTINCT {column} FROM ({STAR[parent]})) p ON c.{column} = p.{column}
    """ for child in STAR_TABLES for column, parent in child.foreign_keys.items())

PUBLISH_OUTCOME_COUNTS = for_each_table(
    UNCONSTRAINED_STAR,
    """
    SELECT count(*) AS input_rows, count(DISTINCT k) FILTER (variants = 1) AS published_rows,
           count(*) FILTER (variants = 1) - published_rows AS repeat_rows,
           count(*) FILTER (variants > 1) AS conflict_rows, count(*) - count(k) AS null_key_rows
    FROM t LEFT JOIN (SELECT k, count(*) AS variants FROM (SELECT DISTINCT * FROM t) GROUP BY k)
         USING (k)
    """,
)

EVENT_RULE_VIOLATIONS = """
    SELECT *, violations = 0 AS passed FROM (UNPIVOT (
        SELECT (SELECT count(*) FROM (
                    SELECT 1 FROM staging_events
                    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
                      AND item_in_session IS NOT NULL
                    GROUP BY user_id, session_id, item_in_session HAVING count(*) > 1
               )) AS event_repeated,
               count(*) FILTER (ts IS NULL OR ts <= 0) AS ts_missing,
               count(*) FILTER (session_id IS NULL OR item_in_session IS NULL) AS session_missing,
               count(*) FILTER (auth = 'Logged In' AND user_id IS NULL) AS user_missing,
               count(*) FILTER (page = 'NextSong' AND coalesce(song, '') = '') AS song_missing,
               count(*) FILTER (page = 'NextSong' AND (isfinite(length) AND length > 0) IS NOT TRUE)
                   AS length_invalid,
               count(*) FILTER (level IS NULL OR level NOT IN ('free', 'paid')) AS level_unknown
        FROM staging_events
    ) ON COLUMNS(*) INTO NAME check_name VALUE violations)
"""

DAILY_VOLUMES = """
    WITH days AS (
        SELECT make_timestamp(ts * 1000)::date AS day, count(*) AS n
        FROM staging_events WHERE ts > 0 GROUP BY day
    ), compared AS (
        SELECT event_date, coalesce((SELECT n FROM days WHERE day = event_date), 0) AS events,
               (SELECT avg(n) FROM days WHERE event_date - day IN (7, 14, 21, 28)) AS usual_events
        FROM (SELECT day AS event_date FROM days UNION SELECT day + 7 FROM days)
        WHERE event_date <= (SELECT max(day) FROM days)
    )
    SELECT *, coalesce(events / usual_events BETWEEN 0.5 AND 2, true) AS passed FROM compared
"""

_COLUMN_PROFILE_QUERIES = [
    _build_column_profile_sql(table.name, *column)
    for table in STAGING_TABLES
    for column in table.types.items()
]

COLUMN_PROFILE = f"""
    SELECT * FROM ({" UNION ALL ".join(_COLUMN_PROFILE_QUERIES)}) AS profile(
        table_name, column_name, row_count, null_rows, distinct_values,
        empty_rows, max_bytes, min_number, max_number)
"""

ITEM_GAPS = """
    SELECT user_id, session_id, (item + 1)::int AS first_missing,
           (next_item - 1)::int AS last_missing,
           next_item - item - 1 AS missing_items
    FROM (SELECT user_id, session_id, item_in_session::bigint AS item,
                 lead(item) OVER (PARTITION BY user_id, session_id ORDER BY item) AS next_item
          FROM staging_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL)
    WHERE next_item - item > 1
"""

SCHEMA_DRIFT = """
    WITH objects AS MATERIALIZED (
        FROM event_log_lines WHERE json_type(if(json_valid(line), line, NULL)) = 'OBJECT'
    ), members AS (
        SELECT file_path, member.key AS json_key, arg_max(member.type, member.id) AS kind
        FROM objects, json_each(line) AS member GROUP BY file_path, line_no, json_key
    )
    SELECT json_key,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS line_count, count(DISTINCT file_path) AS file_count,
           min(file_path) AS first_file,
           '$[''' || json_key || ''']' IN (SELECT json_path FROM log_jsonpaths) AS mapped
    FROM members GROUP BY json_key, json_type
"""

LATE_ARRIVALS = rf"""
    SELECT *, events / sum(events) OVER (PARTITION BY delivery_date) AS share FROM (
        SELECT try_strptime(regexp_extract(file_path, '/\d{{4}}/\d\d/\d\d/'), '/%Y/%m/%d/')::date
                   AS delivery_date,
               if(ts > 0, delivery_date - make_timestamp(ts * 1000)::date, NULL)::int AS days_late,
               count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays
        FROM ({EVENTS_WITH_LINEAGE}) GROUP BY ALL
    )
"""

KEY_COLLISIONS = f"""
    SELECT {play_key_expr()} AS songplay_id, count(DISTINCT play) AS events, count(*) AS fact_rows,
           count(DISTINCT song) AS titles, count(DISTINCT session_id) AS sessions
    FROM ({PLAYS}) play LEFT JOIN staging_songs ON song = title
    GROUP BY songplay_id HAVING events > 1
"""

ARTIST_CONFLICTS = f"""
    SELECT artist_id, count(*) AS records, count(DISTINCT artist_name) AS names,
           count(DISTINCT artist_location) AS locations,
           count(DISTINCT artist_latitude) AS latitudes,
           count(DISTINCT artist_longitude) AS longitudes,
           bool_and((artist_name, artist_location, artist_latitude, artist_longitude)
                    IS DISTINCT FROM (name, location, latitude, longitude)) AS blended
    FROM staging_songs JOIN ({ARTISTS}) USING (artist_id)
    GROUP BY artist_id HAVING greatest(names, locations, latitudes, longitudes) > 1
"""

TITLE_FANOUT = f"""
    SELECT *, plays * (song_rows - 1) AS surplus_rows FROM (
        SELECT title, count(*) AS song_rows, count(DISTINCT song_id) AS song_ids,
               count(DISTINCT artist_id) AS artist_ids,
               (SELECT count(*) FROM ({PLAYS}) WHERE song = title) AS plays
        FROM staging_songs WHERE title IS NOT NULL GROUP BY title HAVING song_rows > 1
    )
"""

DAILY_RECONCILIATION = f"""
    SELECT make_timestamp(ts * 1000)::date AS play_date, count(*) AS plays,
           count(*) FILTER (matches = 0) AS unmatched,
           count(*) FILTER (matches = 1) AS matched_once,
           count(*) FILTER (matches > 1) AS matched_many,
           sum(greatest(matches, 1))::bigint AS fact_rows,
           avg((matches > 0)::int) AS match_rate
    FROM (SELECT ts, (SELECT count(*) FROM staging_songs WHERE title = song) AS matches
          FROM ({PLAYS}))
    GROUP BY play_date
"""
