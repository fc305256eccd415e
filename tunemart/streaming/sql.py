"""DuckDB batch queries that compute the expected output of the streaming jobs for tests."""

from tunemart.plans.sql import FACTS, PLAYS, USERS_WITH_LAST_TS, over

FACTS_FROM_DISTINCT_EVENTS = over(
    "SELECT DISTINCT * FROM staging_events", "FROM staging_songs", FACTS
)

USERS_WITH_EVENT_COUNTS = f"""
    SELECT * FROM ({USERS_WITH_LAST_TS})
    JOIN (SELECT user_id::varchar AS user_id, count(*) AS events FROM staging_events GROUP BY ALL)
    USING (user_id)
"""

HOURLY_TRAFFIC = """
    SELECT date_trunc('hour', make_timestamp(ts * 1000)) AS hour_start, level, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
           sum(if(page = 'NextSong' AND isfinite(length) AND length > 0, length, 0)) AS seconds
    FROM staging_events WHERE ts > 0 GROUP BY ALL
"""

TRENDING_TITLES = f"""
    SELECT window_start, (row_number() OVER w)::int AS place, song, plays
    FROM (SELECT make_timestamp((ts // 21600000 - back) * 21600000000) AS window_start, song,
                 count(*) AS plays
          FROM (SELECT ts, song, unnest(range(4)) AS back FROM ({PLAYS}))
          WHERE song IS NOT NULL AND ts > 0 GROUP BY ALL)
    WINDOW w AS (PARTITION BY window_start ORDER BY plays DESC, song) QUALIFY place <= 10
"""

LISTENING_SESSIONS = f"""
    WITH gaps AS (
        SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap
        FROM ({PLAYS}) WHERE user_id IS NOT NULL AND ts > 0
    ), numbered AS (
        SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS breaks
        FROM gaps
    )
    SELECT user_id, make_timestamp(min(ts) * 1000) AS started_at,
           make_timestamp(max(ts) * 1000) AS ended_at, count(*) AS plays
    FROM numbered GROUP BY user_id, breaks
"""

PLAY_FEEDBACK = f"""
    SELECT DISTINCT user_id, session_id, p.item_in_session, p.song,
           make_timestamp(p.ts * 1000) AS played_at, f.page AS feedback,
           make_timestamp(f.ts * 1000) AS feedback_at
    FROM ({PLAYS}) p JOIN staging_events f USING (user_id, session_id)
    WHERE f.page IN ('Like', 'Dislike') AND f.item_in_session = p.item_in_session::bigint + 1
      AND p.ts > 0 AND f.ts - p.ts BETWEEN 0 AND 3600000
"""
