"""Generate a small synthetic test dataset in which nearly every row is an edge case.

Values are sampled from small pools, so ties, duplicates, nulls and near matches are common. The
JSON is deliberately corrupted.
"""

from __future__ import annotations

import json
import math
import random

from tests.support import JSON_KEYS, START_MILLIS
from tunemart.functions.clock import DAY, HOUR, MINUTE

TITLES = [
    "Rain",
    "rain",
    " Rain\t",
    "Rein",
    "Ra",
    "",
    "Café",
    "Café",
    "\U0001f3b5",
    "￮",
]
ARTISTS = ["Ana", "ANA ", "Bo", "Cy", "Di", "", "\U0001f3b8", None]
LENGTHS = [
    200.0,
    200.4,
    201.0,
    199.0,
    202.5,
    0.0,
    -1.0,
    86400.0,
    90000.0,
    math.nan,
    math.inf,
    None,
]
OFFSETS = [
    0,
    1,
    700,
    29_999,
    30_000,
    30 * MINUTE,
    HOUR - 1,
    HOUR,
    HOUR + 1,
    5 * HOUR,
    DAY - 99_000,
]
AGENTS = [
    "A/1 (Sys; tv)",
    '"A/2 ( Sys )"',
    "A (sys;x) (y)",
    "A ()",
    "A (open",
    "",
    None,
]
COORDINATES = [
    *"9.0 10.0 -0.5 -0.0 90 90.01 -180 1e1 n/a".split(),
    " 5",
    "5\n",
    "",
    None,
]
PAGES = ["NextSong"] * 9 + [
    "Like",
    "Dislike",
    "Upgrade",
    "SubmitUpgrade",
    "nextsong",
    None,
]
FILES = [
    "logs/2025/01/06/a.json",
    "logs/2025/02/30/b.json",
    "c.json",
    "x/2024/10/14/2025/01/01/d",
]


def events(rng: random.Random, count: int = 900) -> list[dict]:
    choice = rng.choice
    rows = []
    for _ in range(count):
        ts = (
            START_MILLIS
            + choice([0, 0, 0, 1, 2, 7, 8, 35, 49, 63, 69, 70, 77, 79]) * DAY
            + choice(OFFSETS)
        )
        row = {
            "artist": choice(ARTISTS + ["Ana", "Bo"] * 3),
            "auth": choice(["Logged In", "Guest", None]),
            "first_name": choice(["Al", "al", "", None]),
            "gender": choice(["F", "M", "", None]),
            "item_in_session": choice(
                [0, 1, 1, 2, 2, 5, 70_000, -(2**31), 2**31 - 1, None]
            ),
            "last_name": choice(["Zed", "Žed", None]),
            "length": choice(LENGTHS + LENGTHS[:4] * 3),
            "level": choice(["free", "free", "paid", "paid", "PAID", "", None]),
            "location": choice(["Here", "There", "", None]),
            "method": choice(["GET", None]),
            "page": choice(PAGES),
            "registration": choice([1.5e12, 0.0, math.nan, None]),
            "session_id": choice([1, 1, 1, 9, 10, 2**40, None]),
            "song": choice(TITLES + ["Rain"] * 4 + ["Unlisted", "Late song", None]),
            "status": choice([200, 399, 400, 503, None]),
            "ts": choice([ts] * 12 + [0, -1, None]),
            "user_agent": choice(AGENTS),
            "user_id": choice([7, 7, 7, 1, 12, -3, 2**40, None]),
        }
        rows += choice([[row]] * 6 + [[row, row], [row, row | {"ts": ts + 5}]])
    rng.shuffle(rows)
    return rows


def songs(rng: random.Random, count: int, titles: list[str | None]) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "num_songs": choice([1, None]),
            "artist_id": choice([f"A{rng.randrange(25)}"] * 4 + ["", None]),
            "artist_latitude": choice(COORDINATES),
            "artist_longitude": choice(COORDINATES),
            "artist_location": choice(["Here", "", None]),
            "artist_name": choice(ARTISTS + ["Ana", "Bo"]),
            "song_id": choice([f"S{rng.randrange(30)}"] * 8 + ["X", "2X", "", None]),
            "title": choice(titles),
            "duration": choice(LENGTHS + LENGTHS[:4] * 3),
            "year": choice([1999, 2000, 2009, 5, 0, -4, None]),
        }
        for _ in range(count)
    ]
    return rows + rows[:4]


def to_noisy_json(rng: random.Random, record: dict) -> str:
    """Serialise a record as JSON in a random client format, occasionally corrupting it."""
    record = {
        key: value
        for key, value in record.items()
        if not (isinstance(value, float) and not math.isfinite(value))
    }
    if rng.random() < 0.3:
        record = {
            key: str(value)
            for key, value in reversed(record.items())
            if value is not None
        }
    if rng.random() < 0.2:
        record["client"] = {"ts": 1, "flags": ["}", True]}
    if rng.random() < 0.2:
        record[rng.choice(list(record))] = rng.choice(
            ["", "two", "1.5", "007", 2**63, True]
        )
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5)
    edge_cases = [f" {text} ", text[:-7], text + text, f"[{text}]", "oops", "", " \t"]
    return rng.choice([text] * 30 + edge_cases)


def generate_dataset(seed: int) -> dict[str, list[dict]]:
    """Return generated rows keyed by table name."""
    rng = random.Random(seed)
    staged_events = events(rng)
    staged_songs = songs(
        rng, 40, ["Rain", "Rain", "Café", "", "\U0001f3b5", "Raid", None]
    )
    incoming_events = (
        events(rng, 150) + staged_events[:40] + [staged_events[0] | {"user_id": 99}]
    )
    log_lines = [
        {
            "file_path": rng.choice(FILES) if line_no > 2 else f"short-{line_no}.json",
            "line_no": line_no,
            "line": to_noisy_json(rng, dict(zip(JSON_KEYS, event.values()))),
        }
        for line_no, event in enumerate(incoming_events, start=1)
    ]
    incoming_songs = (
        songs(rng, 30, ["Rain", "Late song", "Rein", None]) + staged_songs[:5]
    )
    return {
        "staging_events": staged_events,
        "staging_songs": staged_songs,
        "event_log_lines": log_lines,
        "song_files": [
            {"file_path": f"songs/{file_no}.json", "content": to_noisy_json(rng, song)}
            for file_no, song in enumerate(incoming_songs)
        ],
    }
