"""Simple DuckDB SQL equivalents of the exact reports, used as reference queries in tests."""

from tunemart.plans.sql import (
    ARTISTS,
    FACTS,
    LEVEL_HISTORY,
    PLAYS,
    SIGNED_IN_EVENTS,
    STRICT_FACTS,
    UNIQUE_SONGS,
    USERS,
)

_UNMATCHED_PLAYS = (
    f"FROM ({PLAYS}) ANTI JOIN staging_songs ON song = title WHERE song IS NOT NULL"
)

_DATED_EVENTS = f"""
    SELECT *, make_timestamp(ts * 1000)::date AS event_date FROM ({SIGNED_IN_EVENTS}) WHERE ts > 0
"""


def _normalize_text_sql(expr: str) -> str:
    return rf"trim(regexp_replace(lower(nfc_normalize({expr})), '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"


def consecutive_plays_sql(column: str) -> str:
    """Return SQL pairing each distinct play in a session with the next ``ts`` and ``column``."""
    return f"""
        SELECT *, lead(ts) OVER w AS next_ts, lead({column}) OVER w AS next_{column}
        FROM (SELECT DISTINCT user_id, session_id, ts, item_in_session, {column} FROM ({PLAYS})
              WHERE ts > 0 AND user_id IS NOT NULL AND session_id IS NOT NULL
                AND {column} IS NOT NULL)
        WINDOW w AS (PARTITION BY user_id, session_id
                     ORDER BY ts, item_in_session NULLS FIRST, {column})
    """


UNMATCHED_TITLES = f"""
    SELECT song, artist, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           make_timestamp(min(ts) FILTER (ts > 0) * 1000) AS first_played,
           make_timestamp(max(ts) FILTER (ts > 0) * 1000) AS last_played
    FROM ({_UNMATCHED_PLAYS}) GROUP BY song, artist
"""

NORMALIZED_MATCHES = f"""
    SELECT song, normal_title, min(song_id) AS song_id, count(DISTINCT song_id) AS candidates, plays
    FROM (SELECT song, {_normalize_text_sql("song")} AS normal_title, count(*) AS plays
          FROM ({_UNMATCHED_PLAYS}) GROUP BY song)
    JOIN staging_songs ON normal_title = {_normalize_text_sql("title")}
    WHERE normal_title != '' AND song_id IS NOT NULL GROUP BY song, normal_title, plays
"""

# DuckDB's levenshtein operates on bytes, so map each pair's characters to single bytes first.
FUZZY_MATCHES = f"""
    WITH pairs AS (
        SELECT artist, song, song_id, title, plays,
               array_to_string(list_distinct(string_split(song || title, '')), '') AS letters,
               array_to_string([chr(n::int) FOR n IN generate_series(1, length(letters))], '')
                   AS codes,
               levenshtein(translate(song, letters, codes), translate(title, letters, codes))
                   AS edits
        FROM (SELECT artist, song, count(*) AS plays FROM ({_UNMATCHED_PLAYS}) GROUP BY ALL)
        JOIN staging_songs ON artist = artist_name AND abs(length(song) - length(title)) <= 2
        WHERE song_id IS NOT NULL
    )
    SELECT DISTINCT ON (artist, song) artist, song, song_id, title, edits::int AS distance, plays
    FROM pairs WHERE edits <= 2 ORDER BY edits, song_id, title
"""

ARTIST_CLUSTERS = """
    WITH RECURSIVE credits AS (
        SELECT DISTINCT artist_id, nullif(trim(lower(artist_name), ' '), '') AS name
        FROM staging_songs WHERE artist_id IS NOT NULL
    ), reached(artist_id, other) AS (
        SELECT artist_id, artist_id FROM credits
        UNION
        SELECT reached.artist_id, b.artist_id
        FROM reached JOIN credits a ON a.artist_id = other JOIN credits b ON a.name = b.name
    )
    SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reached GROUP BY artist_id
"""

TOP_SONGS = f"""
    SELECT (row_number() OVER (ORDER BY plays DESC, song_id))::int AS place, song_id, title,
           name AS artist_name, plays, listeners
    FROM (SELECT song_id, count(DISTINCT songplay_id) AS plays, count(DISTINCT user_id) AS listeners
          FROM ({FACTS}) GROUP BY song_id)
    JOIN ({UNIQUE_SONGS}) USING (song_id) LEFT JOIN ({ARTISTS}) USING (artist_id)
    QUALIFY place <= 100
"""

TOP_ARTISTS_BY_WEEK = f"""
    WITH ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY plays DESC, artist_id))::int
                   AS place
        FROM (SELECT date_trunc('week', start_time)::date AS week_start, artist_id,
                     count(*) AS plays
              FROM ({STRICT_FACTS})
              WHERE artist_id IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
    )
    SELECT w.week_start, w.place, w.artist_id, name, w.plays, p.place AS previous_place,
           coalesce(p.plays, 0) AS previous_plays
    FROM ranked w JOIN ({ARTISTS}) USING (artist_id)
    LEFT JOIN ranked p ON p.artist_id = w.artist_id AND p.week_start = w.week_start - 7
    WHERE w.place <= 20
"""

TOP_ARTISTS_BY_LOCATION = f"""
    WITH used AS (
        SELECT *, count(DISTINCT user_id) OVER (PARTITION BY location) AS residents
        FROM ({STRICT_FACTS}) WHERE artist_id IS NOT NULL AND user_id IS NOT NULL AND location != ''
    ), counted AS (
        SELECT location, artist_id, residents,
               count(DISTINCT user_id) AS listeners, count(*) AS plays
        FROM used GROUP BY ALL
    )
    SELECT location, (row_number() OVER w)::int AS place, artist_id, name, listeners, plays,
           listeners / residents AS reach
    FROM counted JOIN (SELECT artist_id, name FROM ({ARTISTS})) USING (artist_id)
    WINDOW w AS (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id)
    QUALIFY place <= 3
"""

RELEASE_DECADES = f"""
    SELECT if(year > 0, year // 10 * 10, NULL) AS decade, count(DISTINCT s.song_id) AS songs,
           count(DISTINCT f.song_id) AS played_songs, count(f.song_id) AS plays,
           count(DISTINCT user_id) AS listeners
    FROM ({UNIQUE_SONGS}) s LEFT JOIN ({STRICT_FACTS}) f ON s.song_id = f.song_id GROUP BY ALL
"""

GEO_GRID = rf"""
    WITH placed AS (
        SELECT artist_id, try_cast(latitude AS double) AS lat, try_cast(longitude AS double) AS lon,
               regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lat) <= 90
               AND regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') AND abs(lon) <= 180 AS valid
        FROM ({ARTISTS}) WHERE artist_id IS NOT NULL
    )
    SELECT if(valid, floor(lat / 10) * 10, NULL)::int AS lat_cell,
           if(valid, floor(lon / 10) * 10, NULL)::int AS lon_cell,
           count(DISTINCT artist_id) AS artists, count(songplay_id) AS plays
    FROM placed LEFT JOIN ({STRICT_FACTS}) USING (artist_id) GROUP BY ALL
"""

PLAYS_BY_WEEKDAY_HOUR = f"""
    SELECT strftime(start_time, '%w') AS weekday, hour(start_time)::int AS "hour", level,
           count(*) AS plays, count(song_id) AS matched_plays, count(DISTINCT user_id) AS listeners
    FROM ({STRICT_FACTS}) WHERE start_time IS NOT NULL GROUP BY ALL
"""

LISTENING_CUBE = f"""
    SELECT grouping(month_start, level, gender)::int AS rolled_up, month_start, level, gender,
           count(*) AS plays, count(DISTINCT user_id) AS listeners,
           sum(if(isfinite(length) AND length > 0, length, 0)) AS seconds
    FROM (SELECT date_trunc('month', make_timestamp(ts * 1000))::date AS month_start, p.level,
                 u.gender, p.user_id, length
          FROM ({PLAYS}) p LEFT JOIN ({USERS}) u ON p.user_id::varchar = u.user_id)
    GROUP BY CUBE (month_start, level, gender) HAVING plays > 0
"""

PLATFORM_ERRORS = r"""
    SELECT nullif(trim(regexp_extract(user_agent, '^[^(]*\(([^;)]*)[;)]', 1), ' '), '') AS platform,
           count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
           count(DISTINCT user_id) AS users, count(*) FILTER (status >= 400) AS errors,
           avg((status >= 400)::int) AS error_rate
    FROM staging_events GROUP BY platform
"""

DAILY_PEAK_CONCURRENCY = f"""
    WITH spans AS (SELECT DISTINCT * FROM ({PLAYS})
                   WHERE ts > 0 AND length > 0 AND length <= 86400),
    loads AS (
        SELECT *, sum(change) OVER (ORDER BY moment)::bigint AS playing
        FROM (SELECT ts AS moment, 1 AS change FROM spans
              UNION ALL SELECT ts + ceil(length)::bigint * 1000, -1 FROM spans)
    )
    SELECT make_timestamp(moment * 1000)::date AS play_date, count(*) AS plays,
           max(playing) AS peak,
           make_timestamp(first(moment ORDER BY playing DESC, moment) * 1000) AS peak_at
    FROM loads WHERE change = 1 GROUP BY play_date
"""

ROLLING_ACTIVE_USERS = f"""
    WITH active AS (
        SELECT DISTINCT user_id, event_date AS seen,
               min(event_date) OVER (PARTITION BY user_id) AS first_seen
        FROM ({_DATED_EVENTS})
    )
    SELECT event_date, count(*) FILTER (seen = event_date) AS users_1d,
           count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
           count(DISTINCT user_id) AS users_28d,
           count(*) FILTER (first_seen = event_date) AS new_users
    FROM (SELECT DISTINCT seen AS event_date FROM active)
    JOIN active ON seen BETWEEN event_date - 27 AND event_date GROUP BY event_date
"""

DAILY_SUBSCRIBERS = f"""
    WITH periods AS (
        SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY version) AS was
        FROM ({LEVEL_HISTORY})
    ), seen AS (
        SELECT *, coalesce(valid_to::date > event_date, true) AS holds,
               valid_from::date = event_date AS begins
        FROM (SELECT DISTINCT event_date FROM ({_DATED_EVENTS}) WHERE level IS NOT NULL)
        JOIN periods ON valid_from::date <= event_date
    )
    SELECT event_date, count(*) FILTER (holds AND level = 'paid') AS paid_users,
           count(*) FILTER (holds AND level = 'free') AS free_users,
           count(*) FILTER (holds AND level NOT IN ('free', 'paid')) AS other_users,
           count(*) FILTER (begins AND was = 'free' AND level = 'paid') AS upgrades,
           count(*) FILTER (begins AND was = 'paid' AND level = 'free') AS downgrades
    FROM seen GROUP BY event_date
"""

LISTENING_PROFILES = f"""
    WITH played AS (FROM ({_DATED_EVENTS}) WHERE page = 'NextSong'),
    volumes AS (
        SELECT user_id, count(*) AS plays, count(DISTINCT artist) AS artists,
               count(DISTINCT event_date) AS active_days, max(ts) AS last_ts
        FROM played GROUP BY user_id
    ), streaks AS (
        SELECT DISTINCT ON (user_id) user_id, count(DISTINCT event_date) AS streak
        FROM (SELECT *, (dense_rank() OVER (PARTITION BY user_id ORDER BY event_date))::int AS n
              FROM played)
        GROUP BY user_id, event_date - n ORDER BY streak DESC
    ), favourites AS (
        SELECT DISTINCT ON (user_id) user_id, artist FROM played WHERE artist IS NOT NULL
        GROUP BY user_id, artist ORDER BY count(*) DESC, artist
    )
    SELECT u.user_id, level, coalesce(plays, 0) AS plays, coalesce(artists, 0) AS artists,
           coalesce(active_days, 0) AS active_days, coalesce(streak, 0) AS longest_streak,
           artist AS top_artist, make_timestamp(last_ts * 1000) AS last_played
    FROM ({USERS}) u
    LEFT JOIN (FROM volumes JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)) v
      ON u.user_id = v.user_id::varchar
"""

COHORT_RETENTION = f"""
    WITH active AS (
        SELECT DISTINCT user_id, date_trunc('week', event_date)::date AS monday,
               min(monday) OVER (PARTITION BY user_id) AS cohort_week
        FROM ({_DATED_EVENTS}) WHERE page = 'NextSong'
    )
    SELECT cohort_week, ((monday - cohort_week) // 7)::int AS week_no, count(*) AS active_users,
           cohort_users, count(*) / cohort_users AS retention
    FROM (SELECT *, count(DISTINCT user_id) OVER (PARTITION BY cohort_week) AS cohort_users
          FROM active)
    GROUP BY cohort_week, week_no, cohort_users
"""

UPGRADE_FUNNEL = f"""
    WITH RECURSIVE stages(stage_no, stage, page, level) AS (
        VALUES (1, 'free_play', 'NextSong', 'free'), (2, 'offer', 'Upgrade', NULL),
               (3, 'submit', 'SubmitUpgrade', NULL), (4, 'paid_play', 'NextSong', 'paid')
    ), hits AS (
        SELECT stage_no, user_id, ts FROM ({_DATED_EVENTS}) e
        JOIN stages s ON e.page = s.page AND (s.level IS NULL OR e.level = s.level)
    ), reached(stage_no, user_id, ts, wait) AS (
        SELECT 1, user_id, min(ts), NULL::bigint FROM hits WHERE stage_no = 1 GROUP BY user_id
        UNION ALL
        SELECT h.stage_no, h.user_id, min(h.ts), min(h.ts - r.ts) FROM reached r
        JOIN hits h ON h.user_id = r.user_id AND h.stage_no = r.stage_no + 1 AND h.ts >= r.ts
        GROUP BY h.stage_no, h.user_id
    )
    SELECT stage_no, stage, count(user_id) AS users,
           users / nullif(lag(users) OVER (ORDER BY stage_no), 0) AS conversion,
           median(wait) / 1000 AS median_seconds
    FROM stages LEFT JOIN reached USING (stage_no) GROUP BY stage_no, stage
"""

SESSION_SUMMARIES = """
    SELECT user_id, session_id, make_timestamp(min(ts) * 1000) AS started_at,
           make_timestamp(max(ts) * 1000) AS ended_at, count(*) AS events,
           count(*) FILTER (page = 'NextSong') AS plays,
           count(DISTINCT song) FILTER (page = 'NextSong') AS titles,
           first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
           last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
    FROM (SELECT DISTINCT * FROM staging_events WHERE session_id IS NOT NULL AND ts > 0)
    GROUP BY user_id, session_id
"""

SKIP_RATES = f"""
    SELECT song, count(*) AS judged, count(*) FILTER (next_ts - ts < 30000) AS skipped,
           skipped / judged AS skip_rate
    FROM ({consecutive_plays_sql("song")}) WHERE next_ts IS NOT NULL GROUP BY song
"""

TOP_NEXT_SONGS = f"""
    SELECT song,
           (row_number() OVER (PARTITION BY song ORDER BY transitions DESC, next_song))::int
               AS place,
           next_song, transitions,
           transitions / sum(transitions) OVER (PARTITION BY song) AS probability
    FROM (SELECT song, next_song, count(*) AS transitions FROM ({consecutive_plays_sql("song")})
          WHERE next_song IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 5
"""

ARTIST_PAIRS = f"""
    WITH heard AS (
        SELECT *, count(*) OVER (PARTITION BY artist) AS support
        FROM (SELECT DISTINCT user_id, session_id, artist FROM ({PLAYS})
              WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND artist IS NOT NULL)
    )
    SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS sessions,
           a.support AS sessions_a, b.support AS sessions_b,
           count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM heard)
               / (a.support * b.support) AS lift
    FROM heard a JOIN heard b USING (user_id, session_id) WHERE a.artist < b.artist
    GROUP BY a.artist, b.artist, a.support, b.support HAVING sessions >= 3
"""

SIMILAR_LISTENERS = f"""
    WITH tastes AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS artists
        FROM (SELECT DISTINCT user_id, artist FROM ({PLAYS}) WHERE artist IS NOT NULL)
        QUALIFY artists >= 10
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_artists,
           count(*) / (a.artists + b.artists - count(*)) AS similarity
    FROM tastes a JOIN tastes b USING (artist) WHERE a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.artists, b.artists HAVING similarity >= 0.5
"""

HEAVY_HITTERS = """
    SELECT column_name, key_value, count(*) AS estimated_rows,
           (SELECT count(*) FROM staging_events) AS total_rows
    FROM (UNPIVOT (SELECT user_id::varchar AS user_id, song, artist FROM staging_events)
          ON COLUMNS(*) INTO NAME column_name VALUE key_value)
    GROUP BY column_name, key_value HAVING count(*) * 100 >= (SELECT count(*) FROM staging_events)
"""

EXACT_ARTIST_LISTENERS = f"""
    SELECT artist, count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM ({PLAYS}) WHERE artist IS NOT NULL AND user_id IS NOT NULL GROUP BY artist
"""

EXACT_AUDIENCES = f"""
    SELECT grain, date_trunc(nullif(grain, 'all'), event_date)::date AS period_start,
           count(*) AS events, count(DISTINCT user_id) AS users
    FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM ({_DATED_EVENTS}))
    GROUP BY ALL
"""

SORTED_LENGTHS = f"""
    SELECT date_trunc('month', make_timestamp(ts * 1000))::date AS month_start, level,
           list(length ORDER BY length) AS lengths
    FROM ({PLAYS}) WHERE ts > 0 AND isfinite(length) AND length > 0 GROUP BY ALL
"""

PAYOUT_SHARES = f"""
    WITH paid AS (
        SELECT DISTINCT *, date_trunc('month', start_time)::date AS month_start
        FROM ({STRICT_FACTS})
        WHERE level = 'paid' AND user_id IS NOT NULL AND epoch_us(start_time) > 0
    ), weighed AS (
        SELECT *, 1 / count(*) OVER (PARTITION BY month_start) AS pooled,
               1 / count(*) OVER (PARTITION BY month_start, user_id)
                 / count(DISTINCT user_id) OVER (PARTITION BY month_start) AS of_fees
        FROM paid
    )
    SELECT month_start, artist_id, name, count(*) AS plays, count(DISTINCT user_id) AS listeners,
           sum(pooled) AS pooled_share, sum(of_fees) AS subscriber_share
    FROM weighed LEFT JOIN ({ARTISTS}) USING (artist_id) GROUP BY ALL
"""

SHARED_ACCOUNTS = f"""
    WITH spans AS (
        SELECT user_id, location, ts, ts + ceil(length)::bigint * 1000 AS until FROM ({PLAYS})
        WHERE user_id IS NOT NULL AND ts > 0 AND length > 0 AND length <= 86400 AND location != ''
    ), stretches AS (
        SELECT *, lead(moment) OVER (PARTITION BY user_id ORDER BY moment) - moment AS millis
        FROM (SELECT DISTINCT user_id, unnest([ts, until]) AS moment FROM spans)
    ), shared AS (
        SELECT s.user_id, moment, millis, count(DISTINCT location) AS locations
        FROM stretches s JOIN spans p ON s.user_id = p.user_id AND ts <= moment AND moment < until
        GROUP BY ALL HAVING locations > 1
    )
    SELECT user_id, sum(millis)::bigint AS shared_millis, max(locations) AS peak_locations,
           make_timestamp(min(moment) * 1000) AS first_shared_at
    FROM shared GROUP BY ALL
"""
