"""DuckDB reference queries that produce the expected results of the warehouse jobs for tests."""

from tunemart.sources.sql import (
    DELIVERED_EVENTS,
    DELIVERED_SONGS,
    EVENTS_WITH_LINEAGE,
    REJECTED_RECORDS,
)
from tunemart.tables import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    Table,
)


def over(events: str, songs: str, statement: str) -> str:
    """Wrap ``statement`` so the ``events`` and ``songs`` queries replace the staging tables."""
    return f"""
        WITH other_events AS MATERIALIZED ({events}), other_songs AS MATERIALIZED ({songs})
        FROM (WITH staging_events AS (FROM other_events), staging_songs AS (FROM other_songs)
              FROM ({statement}))
    """


def over_delivery(statement: str) -> str:
    """Wrap ``statement`` to read only the delivered rows."""
    return over(DELIVERED_EVENTS, DELIVERED_SONGS, statement)


def over_everything(statement: str) -> str:
    """Wrap ``statement`` to read the union of the staged and delivered rows."""
    events = f"FROM staging_events UNION ALL {DELIVERED_EVENTS}"
    return over(events, f"FROM staging_songs UNION ALL {DELIVERED_SONGS}", statement)


def play_key_expr(song_id: str = "song_id") -> str:
    """Return the fact table's surrogate key expression, which requires ``user_id`` and ``ts``."""
    return f"md5(concat(user_id, {song_id}, make_timestamp(ts * 1000)))"


def _time_dimension_sql(query: str) -> str:
    return f"""
        SELECT start_time, hour(start_time)::int AS "hour", day(start_time)::int AS "day",
               weekofyear(start_time)::int AS "week", month(start_time)::int AS "month",
               year(start_time)::int AS "year", strftime(start_time, '%w') AS weekday
        FROM ({query})
    """


def _with_action(after: str, before: str, key: str, attributes: str) -> str:
    return f"""
        SELECT a.* EXCLUDE (state), CASE WHEN b.known IS NULL THEN 'inserted'
                    WHEN a.state IS DISTINCT FROM b.state THEN 'updated'
                    ELSE 'unchanged' END AS action
        FROM (SELECT *, ({attributes}) AS state FROM ({after})) a
        LEFT JOIN (SELECT {key}, ({attributes}) AS state, true AS known FROM ({before})) b
          ON a.{key} IS NOT DISTINCT FROM b.{key}
    """


_FACT_COLUMNS = f"""
    {play_key_expr()} AS songplay_id, make_timestamp(ts * 1000) AS start_time,
    user_id::varchar AS user_id, level, song_id, artist_id, session_id::varchar AS session_id,
    location, user_agent
"""

PLAYS = "SELECT * FROM staging_events WHERE page = 'NextSong'"

SIGNED_IN_EVENTS = "SELECT * FROM staging_events WHERE user_id IS NOT NULL"

PLAY_TIMESTAMPS = f"""
    SELECT user_id, session_id, ts, make_timestamp(ts * 1000) AS start_time FROM ({PLAYS})
"""

TITLE_MATCHES = f"""
    SELECT user_id, session_id, ts, song, song_id, artist_id
    FROM ({PLAYS}) LEFT JOIN staging_songs ON song = title
"""

FACTS = f"SELECT {_FACT_COLUMNS} FROM ({PLAYS}) LEFT JOIN staging_songs ON song = title"

FACT_KEYS = f"SELECT songplay_id, user_id, song_id, start_time FROM ({FACTS})"

STRICT_FACTS = f"""
    SELECT {_FACT_COLUMNS}
    FROM (SELECT *, row_number() OVER () AS play_no FROM ({PLAYS}))
    LEFT JOIN staging_songs ON song = title AND artist = artist_name AND song_id IS NOT NULL
         AND isfinite(length) AND isfinite(duration) AND abs(duration - length) <= 1
    QUALIFY row_number() OVER (
        PARTITION BY play_no ORDER BY abs(duration - length), song_id, artist_id NULLS LAST) = 1
"""

LATEST_USER_STATES = f"""
    SELECT DISTINCT ON (user_id) user_id, ts AS last_ts, session_id AS last_session_id,
           item_in_session AS last_item_in_session, level, first_name, last_name, gender
    FROM ({SIGNED_IN_EVENTS}) ORDER BY ALL DESC NULLS LAST
"""

USERS = f"""
    SELECT user_id::varchar AS user_id, first_name, last_name, gender, level
    FROM ({LATEST_USER_STATES})
"""

SONGS = "SELECT song_id, title, artist_id, year, duration FROM staging_songs"

UNIQUE_SONGS = f"""
    {SONGS} WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY year DESC, duration DESC, title DESC, artist_id DESC) = 1
"""

ARTISTS = r"""
    SELECT artist_id, name, location, latitude, longitude
    FROM (SELECT artist_id, max(COLUMNS('artist_(name|l.*)')) AS '\1'
          FROM staging_songs GROUP BY ALL)
"""

TIMES = _time_dimension_sql(FACTS)

DISTINCT_TIMES = _time_dimension_sql(
    f"SELECT DISTINCT start_time FROM ({PLAY_TIMESTAMPS})"
)

# Table name -> query. STAR matches the main ETL job; UNCONSTRAINED_STAR matches plain inserts.
STAR = {
    "songplays": FACTS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": DISTINCT_TIMES,
}
UNCONSTRAINED_STAR = STAR | {"time": TIMES}


def for_each_table(table_queries: dict[str, str], statement: str) -> str:
    """Union ``statement`` across the star tables, aliasing each as ``t`` and its key as ``k``."""
    return " UNION ALL ".join(
        f"""(WITH t AS (SELECT *, {table.key} AS k FROM ({table_queries[table.name]}))
             SELECT '{table.name}' AS table_name, * FROM ({statement}))""".replace(
            "start_time AS k", "epoch_us(start_time) // 1000 AS k"
        )
        for table in STAR_TABLES
    )


KEY_COUNTS = """
    SELECT count(*) AS row_count, count(DISTINCT k) AS distinct_keys,
           (SELECT count(*) FROM (SELECT k FROM t GROUP BY k HAVING count(*) > 1))
               AS duplicate_keys,
           count(*) - count(k) AS null_keys
    FROM t
"""

_WAREHOUSE_QUERIES = {
    "staging_events": "FROM staging_events",
    "staging_songs": "FROM staging_songs",
} | STAR

_STAGING_ROW_COUNTS = """
    SELECT 'staging_events' AS table_name, count(*) AS row_count FROM staging_events
    UNION ALL SELECT 'staging_songs', count(*) FROM staging_songs
"""

_ROW_COUNTS = (
    f"{_STAGING_ROW_COUNTS} UNION ALL {for_each_table(STAR, 'SELECT count(*) FROM t')}"
)

DELIVERED_FACTS_WITH_LOOKUPS = over_delivery(f"""
    SELECT f.*, u.level AS user_level, a.name AS artist_name,
           (SELECT count(*) FROM staging_songs s WHERE s.song_id = f.song_id) AS song_rows,
           strftime(start_time, '%w') AS weekday
    FROM ({FACTS}) f LEFT JOIN ({USERS}) u USING (user_id) LEFT JOIN ({ARTISTS}) a USING (artist_id)
""")

FULL_RUN_OUTCOME = over_delivery(f"""
    SELECT * EXCLUDE (distinct_keys), duplicate_keys + null_keys = 0 AS passed
    FROM ({for_each_table(STAR, KEY_COUNTS)})
    UNION ALL BY NAME ({_STAGING_ROW_COUNTS})
""")

DELIVERY_ROW_COUNTS = f"""
    SELECT table_name, b.row_count AS rows_before, a.row_count AS rows_after
    FROM ({_ROW_COUNTS}) b JOIN ({over_everything(_ROW_COUNTS)}) a USING (table_name)
"""

RESUMED_BUILD_LOG = f"""
    SELECT list_position(['songs', 'users', 'artists', 'songplays', 'time'], table_name) AS step_no,
           table_name, if(step_no <= 3, 1, 2) AS committed_in_run, row_count, distinct_keys
    FROM ({for_each_table(STAR, KEY_COUNTS)})
"""

KEY_RANGES = for_each_table(
    STAR,
    "SELECT count(*) AS row_count, min(k)::varchar AS min_key, max(k)::varchar AS max_key FROM t",
)

EXPECTED_READBACK = for_each_table(
    STAR,
    "SELECT count(*) AS row_count, 0::bigint AS missing_rows, 0::bigint AS surplus_rows FROM t",
)

WIDE_FACTS = f"""
    SELECT songplay_id, f.start_time, f.user_id, f.level, session_id, f.song_id, f.artist_id,
           gender, u.level AS current_level, title, s.year AS release_year, duration,
           a.name AS artist_name, a.location AS artist_location, t.year, t.month, t.hour, weekday
    FROM ({FACTS}) f
    LEFT JOIN ({USERS}) u ON f.user_id = u.user_id
    LEFT JOIN ({UNIQUE_SONGS}) s ON f.song_id = s.song_id
    LEFT JOIN ({ARTISTS}) a ON f.artist_id = a.artist_id
    LEFT JOIN ({DISTINCT_TIMES}) t ON f.start_time = t.start_time
"""

USERS_WITH_LAST_TS = f"""
    SELECT user_id::varchar AS user_id, first_name, last_name, gender, level, last_ts
    FROM ({LATEST_USER_STATES})
"""

MERGED_USERS = _with_action(
    over_everything(USERS_WITH_LAST_TS),
    USERS,
    "user_id",
    "first_name, last_name, gender, level",
)

MERGED_SONGS = _with_action(
    f"""SELECT DISTINCT ON (song_id) * EXCLUDE (age) FROM (
            SELECT *, 0 AS age FROM ({over_delivery(UNIQUE_SONGS)})
            UNION ALL SELECT *, 1 FROM ({UNIQUE_SONGS})
        ) ORDER BY age""",
    UNIQUE_SONGS,
    "song_id",
    "title, artist_id, year, duration",
)

MERGED_ARTISTS = _with_action(
    over_everything(ARTISTS),
    ARTISTS,
    "artist_id",
    "name, location, latitude, longitude",
)

INSERTED_FACTS = f"""
    SELECT DISTINCT ON (songplay_id) * FROM ({over(DELIVERED_EVENTS, "FROM staging_songs", FACTS)})
    WHERE songplay_id NOT IN (SELECT songplay_id FROM ({FACTS}))
    ORDER BY {", ".join(SONGPLAYS.names)}
"""

BACKFILLED_FACTS = f"""
    SELECT {play_key_expr("NULL")} AS old_songplay_id, {play_key_expr()} AS songplay_id,
           make_timestamp(ts * 1000) AS start_time, user_id::varchar AS user_id,
           session_id::varchar AS session_id, song_id, artist_id
    FROM (FROM ({PLAYS}) ANTI JOIN staging_songs ON song = title)
    JOIN ({DELIVERED_SONGS}) ON song = title
"""

FACTS_AFTER_BACKFILL = over(
    "FROM staging_events",
    f"FROM staging_songs UNION ALL FROM ({DELIVERED_SONGS}) ANTI JOIN staging_songs USING (title)",
    FACTS,
)

_NEW_PLAYS = f"""
    FROM ({DELIVERED_EVENTS}) d ANTI JOIN staging_events s
      ON {" AND ".join(f"d.{name} IS NOT DISTINCT FROM s.{name}" for name in STAGING_EVENTS.names)}
    WHERE page = 'NextSong'
"""

FACTS_AFTER_RELOAD = over(
    f"FROM staging_events UNION ALL {_NEW_PLAYS}", "FROM staging_songs", FACTS
)

RELOADED_DAYS = f"""
    SELECT start_time::date AS play_date, count(*) FILTER (NOT later) AS rows_before,
           count(*) FILTER (later) AS rows_after, rows_after > rows_before AS rewritten
    FROM (SELECT start_time, false AS later FROM ({FACTS})
          UNION ALL SELECT start_time, true FROM ({FACTS_AFTER_RELOAD}))
    GROUP BY play_date
"""

LEVEL_HISTORY = f"""
    WITH readings AS (
        FROM ({SIGNED_IN_EVENTS}) WHERE level IS NOT NULL AND ts > 0
        QUALIFY row_number() OVER (
            PARTITION BY user_id, ts ORDER BY session_id DESC, item_in_session DESC, level DESC) = 1
    ), changes AS (
        FROM readings
        QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
    )
    SELECT user_id, (row_number() OVER w)::int AS version, level,
           make_timestamp(ts * 1000) AS valid_from,
           make_timestamp(lead(ts) OVER w * 1000) AS valid_to,
           valid_to IS NULL AS is_current
    FROM changes WINDOW w AS (PARTITION BY user_id ORDER BY ts)
"""

DEDUPLICATED_EVENTS = f"""
    SELECT {", ".join(STAGING_EVENTS.names)}, copies FROM (
        SELECT * EXCLUDE (ts), min(ts) AS ts, count(*) AS copies
        FROM (SELECT *, if(session_id IS NULL OR item_in_session IS NULL, ts, 0) AS own_ts
              FROM staging_events)
        GROUP BY ALL
    )
"""


def after_rollback(statement: str) -> str:
    """Wrap ``statement`` to read staged and delivered rows, excluding log files with rejects."""
    events = f"""FROM staging_events UNION ALL
                 SELECT * EXCLUDE (file_path, line_no) FROM ({EVENTS_WITH_LINEAGE})
                 ANTI JOIN (FROM ({REJECTED_RECORDS}) WHERE source = 'events') USING (file_path)"""
    return over(events, f"FROM staging_songs UNION ALL {DELIVERED_SONGS}", statement)


def after_erasure(statement: str) -> str:
    """Wrap ``statement`` to read staged rows, excluding users last seen before 2024-12-01."""
    events = """FROM staging_events ANTI JOIN (
                    SELECT user_id FROM staging_events GROUP BY ALL
                    HAVING max(ts) > 0 AND max(ts) < epoch_ms(TIMESTAMP '2024-12-01')
                ) USING (user_id)"""
    return over(events, "FROM staging_songs", statement)


def _rollback_counts_sql(table: str, query: str) -> str:
    return f"""(
        WITH a AS MATERIALIZED ({over_everything(query)}),
             b AS MATERIALIZED ({after_rollback(query)})
        SELECT '{table}' AS table_name,
               (SELECT count(*) FROM a) AS rows_before, (SELECT count(*) FROM b) AS rows_after,
               (SELECT count(*) FROM (FROM a EXCEPT ALL FROM b)) AS rows_removed,
               (SELECT count(*) FROM (FROM b EXCEPT ALL FROM a)) AS rows_added
    )"""


def _erasure_counts_sql(table: Table) -> str:
    user_count_expr = (
        "count(DISTINCT user_id)" if "user_id" in table.names else "NULL::bigint"
    )
    counts_query = f"SELECT count(*) AS n, {user_count_expr} AS users FROM ({_WAREHOUSE_QUERIES[table.name]})"
    return f"""
        SELECT '{table.name}' AS table_name, a.n AS rows_before, b.n AS rows_after,
               a.users AS users_before, b.users AS users_after
        FROM ({counts_query}) a POSITIONAL JOIN ({after_erasure(counts_query)}) b
    """


def _changed_keys_sql(table: Table) -> str:
    key_expr = (
        "epoch_us(start_time) // 1000" if table.key == "start_time" else table.key
    )
    query = f"SELECT ({key_expr})::varchar AS key_value, * FROM ({STAR[table.name]})"
    return f"""(
        WITH a AS MATERIALIZED ({query}), b AS MATERIALIZED ({over_everything(query)})
        SELECT '{table.name}' AS table_name, key_value,
               CASE WHEN NOT bool_or(side = 'old') THEN 'inserted'
                    WHEN NOT bool_or(side = 'new') THEN 'deleted' ELSE 'updated' END AS action,
               count(*) FILTER (side = 'removed') AS rows_removed,
               count(*) FILTER (side = 'added') AS rows_added
        FROM (SELECT key_value, 'old' AS side FROM a UNION ALL SELECT key_value, 'new' FROM b
              UNION ALL SELECT key_value, 'removed' FROM (FROM a EXCEPT ALL FROM b)
              UNION ALL SELECT key_value, 'added' FROM (FROM b EXCEPT ALL FROM a))
        GROUP BY key_value HAVING rows_removed + rows_added > 0
    )"""


ROLLBACK_ROW_COUNTS = " UNION ALL ".join(
    _rollback_counts_sql(*pair) for pair in _WAREHOUSE_QUERIES.items()
)

ERASURE_ROW_COUNTS = " UNION ALL ".join(map(_erasure_counts_sql, WAREHOUSE_TABLES))

KEYS_CHANGED_BY_DELIVERY = " UNION ALL ".join(map(_changed_keys_sql, STAR_TABLES))
