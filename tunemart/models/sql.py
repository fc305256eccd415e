"""DuckDB reference queries for the models' deterministic columns and ground truth, used in tests."""

from tunemart.functions.clock import DAY, HOUR
from tunemart.models.queries import CUTOFF
from tunemart.plans.sql import PLAYS, SIGNED_IN_EVENTS

_EVENTS_AROUND_CUTOFF = f"""
    SELECT *, ts >= {CUTOFF} AS later FROM ({SIGNED_IN_EVENTS})
    WHERE ts >= {CUTOFF - 28 * DAY} AND ts < {CUTOFF + 14 * DAY}
"""

CHURN_OUTCOMES = f"""
    SELECT user_id, count(*) FILTER (NOT later) AS recent_events, NOT bool_or(later) AS churned
    FROM ({_EVENTS_AROUND_CUTOFF}) GROUP BY user_id HAVING recent_events > 0
"""

UPGRADE_OUTCOMES = f"""
    SELECT user_id, count(*) FILTER (NOT later) AS recent_events,
           count(*) FILTER (later AND level = 'paid') > 0 AS upgraded
    FROM ({_EVENTS_AROUND_CUTOFF}) GROUP BY user_id
    HAVING recent_events > 0 AND count(*) FILTER (NOT later AND level = 'paid') = 0
"""

HOURLY_PLAYS = f"""
    SELECT floor((ts - {CUTOFF}) / {HOUR})::bigint AS hours_from_cutoff, count(*) AS plays
    FROM ({PLAYS}) WHERE ts > 0 GROUP BY ALL
"""

PLAYED_TITLES = f"""
    SELECT DISTINCT user_id, song, ts >= {CUTOFF} AS later
    FROM ({PLAYS}) WHERE ts > 0 AND user_id IS NOT NULL AND song IS NOT NULL
"""

# Brute-force reference: scores every unplayed title for every listener.
TOP_UNPLAYED_TITLES = f"""
    WITH credited AS (
        SELECT DISTINCT user_id, song, artist FROM ({PLAYS})
        WHERE ts > 0 AND ts < {CUTOFF} AND user_id IS NOT NULL AND song IS NOT NULL
    ), heard AS (
        SELECT DISTINCT user_id, song FROM credited
    ), usual AS (
        SELECT DISTINCT ON (song) song, artist FROM credited WHERE artist IS NOT NULL
        GROUP BY song, artist ORDER BY count(*) DESC, artist
    ), titles AS (
        SELECT *, sum(listeners) OVER (PARTITION BY artist) AS audience,
               sum(listeners) OVER () AS everyone
        FROM (SELECT song, count(*) AS listeners FROM heard GROUP BY song)
        LEFT JOIN usual USING (song)
    ), tastes AS (
        SELECT user_id, artist, count(*) AS n FROM heard JOIN usual USING (song) GROUP BY ALL
    ), scored AS (
        SELECT user_id, song,
               (coalesce(n / total / audience, 0) + 1 / everyone) / 2 * listeners AS score
        FROM (FROM (SELECT user_id, count(*) AS total FROM heard GROUP BY user_id), titles)
        LEFT JOIN tastes USING (user_id, artist) ANTI JOIN heard USING (user_id, song)
    )
    SELECT user_id, (row_number() OVER w)::int AS place, song, score FROM scored
    WINDOW w AS (PARTITION BY user_id ORDER BY score DESC, song) QUALIFY place <= 10
"""

_SHARE_EXPRS = [
    f"avg((ts // {4 * HOUR} % 6 = {i})::int) AS share_{4 * i:02d}" for i in range(6)
]

DAYPART_SHARES = f"""
    SELECT user_id, count(*) AS plays, {", ".join(_SHARE_EXPRS)}
    FROM ({PLAYS}) WHERE ts > 0 AND user_id IS NOT NULL GROUP BY user_id HAVING plays >= 10
"""
