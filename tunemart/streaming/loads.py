"""Append-only streaming jobs for staging events, the songplays fact table and play feedback."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tunemart.functions.clock import HOUR, millis_to_timestamp
from tunemart.functions.events import has_time
from tunemart.operators.fanout import prepare_fanout_join
from tunemart.plans import star
from tunemart.plans.staging import get_rejects_table
from tunemart.sinks.warehouse import Warehouse
from tunemart.sources.delivery import Feed
from tunemart.sources.files import with_line_numbers, with_sequence
from tunemart.sources.records import get_accepted_records, get_rejected_records
from tunemart.streaming.dedup import deduplicate_stream
from tunemart.streaming.job import StreamJob
from tunemart.tables import SONGPLAYS, STAGING_EVENTS, Table

STREAMED_EVENTS = replace(
    STAGING_EVENTS, bookkeeping="file_path string, line_no bigint"
)
STREAMED_SONGPLAYS = SONGPLAYS.plain(batched=True)

PLAY_FEEDBACK = Table(
    "play_feedback",
    """user_id bigint, session_id bigint, item_in_session int, song string, played_at timestamp,
       feedback string, feedback_at timestamp""",
    batched=True,
)


def load_events(warehouse: Warehouse, feed: Feed) -> StreamJob:
    """Build a job that appends parsed log lines to staging and quarantines rejected records."""
    rejects_table = get_rejects_table(STREAMED_EVENTS)
    warehouse.create(STREAMED_EVENTS)
    warehouse.create(rejects_table)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = replace(feed, records=with_sequence(batch_df)).parsed().persist()
        try:
            numbered_df = with_line_numbers(parsed_df)
            warehouse.write_batch(
                STREAMED_EVENTS, get_accepted_records(numbered_df), label
            )
            warehouse.write_batch(
                rejects_table, get_rejected_records(numbered_df, feed.source), label
            )
        finally:
            parsed_df.unpersist()

    return StreamJob(warehouse, "load_events", feed.records, write_batch)


def load_songplays(
    warehouse: Warehouse, events_df: DataFrame, songs_df: DataFrame
) -> StreamJob:
    """Build a job that deduplicates plays and appends their fact rows to ``songplays``.

    The song catalogue is prepared for the join once, to avoid counting it and writing to scratch
    storage in every micro-batch.
    """
    warehouse.create(STREAMED_SONGPLAYS)
    join_songs = prepare_fanout_join(
        songs_df.select("title", "song_id", "artist_id"), star.TITLE_JOIN_KEYS
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.write_batch(
            STREAMED_SONGPLAYS, star.fact_rows(join_songs(batch_df)), label
        )

    return StreamJob(
        warehouse,
        "load_songplays",
        deduplicate_stream(star.plays(events_df)),
        write_batch,
    )


def join_play_feedback(
    warehouse: Warehouse, events_df: DataFrame, max_delay_ms: int = HOUR
) -> StreamJob:
    """Build a job that joins each like or dislike to the play directly before it in its session.

    The play may start up to ``max_delay_ms`` earlier, and either event may arrive first. The join
    key includes a time bucket of that length, which avoids scanning the full history of a reused
    session ID.
    """
    warehouse.create(PLAY_FEEDBACK)
    key_cols = ["user_id", "session_id", "item_in_session"]
    valid_df = events_df.filter(has_time()).dropna(subset=key_cols)
    plays_df = deduplicate_stream(
        star.plays(valid_df).select(*key_cols, "ts", "song")
    ).selectExpr(
        *key_cols,
        "song",
        "ts AS played_ts",
        "item_in_session + 1L AS feedback_item",
        f"ts DIV {max_delay_ms} AS period",
    )
    raw_feedback_df = valid_df.filter(col("page").isin("Like", "Dislike")).select(
        *key_cols, "ts", "page"
    )
    feedback_df = deduplicate_stream(raw_feedback_df).selectExpr(
        "user_id",
        "session_id",
        "page AS feedback",
        "ts AS feedback_ts",
        "bigint(item_in_session) AS feedback_item",
        f"explode(array(ts DIV {max_delay_ms} - 1, ts DIV {max_delay_ms})) AS period",
    )
    joined_df = (
        plays_df.join(feedback_df, ["user_id", "session_id", "feedback_item", "period"])
        .filter((col("feedback_ts") - col("played_ts")).between(0, max_delay_ms))
        .withColumns(
            {
                "played_at": millis_to_timestamp("played_ts"),
                "feedback_at": millis_to_timestamp("feedback_ts"),
            }
        )
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        warehouse.write_batch(PLAY_FEEDBACK, batch_df, label)

    return StreamJob(warehouse, "attach_feedback", joined_df, write_batch)
