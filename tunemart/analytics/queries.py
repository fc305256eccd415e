"""Report entry points, each of which runs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemart.analytics import (
    audience,
    charts,
    funnels,
    matching,
    sessions,
    sketches,
    subscriptions,
    traffic,
)
from tunemart.dataset import Dataset
from tunemart.sinks.scratch import create_scratch_warehouse


def unmatched_titles(spark: SparkSession, folder: str) -> DataFrame:
    """List played titles missing from the catalogue, to prioritize additions.

    Returns each title and artist with play and listener counts, and first and last play times.
    """
    dataset = Dataset(spark, folder)
    return matching.find_unmatched_titles(dataset.events(), dataset.songs())


def title_match_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched titles that match after case, whitespace and Unicode normalization.

    Returns each title with its normalized form, minimum matching song_id and play count.
    """
    dataset = Dataset(spark, folder)
    return matching.find_normalized_matches(dataset.events(), dataset.songs())


def title_match_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the same artist's closest song for each unmatched title, within edit distance 2."""
    dataset = Dataset(spark, folder)
    return matching.find_fuzzy_matches(dataset.events(), dataset.songs())


def artist_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster artist IDs linked by shared names, to help deduplicate the artists dimension.

    Returns each ID with its cluster's minimum ID and size.
    """
    return matching.cluster_artist_ids(Dataset(spark, folder).songs())


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the top 100 songs by deduplicated plays, with titles, artists and listener counts."""
    dataset = Dataset(spark, folder)
    return charts.rank_top_songs(dataset.events(), dataset.songs())


def weekly_artist_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each week's top 20 artists, with their previous week's rank and play count."""
    dataset = Dataset(spark, folder)
    return charts.rank_artists_by_week(dataset.events(), dataset.songs())


def location_top_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each location's top three artists by listener count, with their local reach."""
    dataset = Dataset(spark, folder)
    return charts.rank_artists_by_location(dataset.events(), dataset.songs())


def plays_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Compare catalogue size and plays by release decade, including unplayed songs."""
    dataset = Dataset(spark, folder)
    return charts.aggregate_by_release_decade(dataset.events(), dataset.songs())


def artist_geo_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count artists and plays by artist location on a 10-degree latitude/longitude grid."""
    dataset = Dataset(spark, folder)
    return charts.aggregate_by_geo_grid(dataset.events(), dataset.songs())


def plays_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count plays and listeners by UTC weekday, hour and subscription level."""
    dataset = Dataset(spark, folder)
    return traffic.aggregate_by_weekday_hour(dataset.events(), dataset.songs())


def plays_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate plays, listeners and seconds by month, level and gender, with all subtotals."""
    return traffic.build_listening_cube(Dataset(spark, folder).events())


def platform_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic and failed requests by operating system."""
    return traffic.aggregate_platform_errors(Dataset(spark, folder).events())


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily peak concurrent plays for capacity planning."""
    return traffic.compute_daily_peak_concurrency(Dataset(spark, folder).events())


def active_users_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact 1-day, 7-day and 28-day active users and new users per day."""
    return audience.compute_rolling_active_users(Dataset(spark, folder).events())


def subscribers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report end-of-day paid and free user counts, with upgrades and downgrades."""
    return audience.compute_daily_subscribers(Dataset(spark, folder).events())


def artist_payout_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each artist's monthly share of subscription revenue, pro-rata and user-centric."""
    dataset = Dataset(spark, folder)
    return subscriptions.compute_payout_shares(dataset.events(), dataset.songs())


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with concurrent plays in different locations, and the overlap duration."""
    return subscriptions.detect_shared_accounts(Dataset(spark, folder).events())


def user_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each user: plays, artists, active days, longest daily streak and top artist."""
    return audience.build_listening_profiles(Dataset(spark, folder).events())


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention rate by week for each weekly cohort of new listeners."""
    return audience.compute_cohort_retention(Dataset(spark, folder).events())


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the conversion funnel from a free play, through the upgrade pages, to a paid play.

    Returns the user count, conversion rate and exact median time to convert for all four stages.
    """
    return funnels.compute_upgrade_funnel(Dataset(spark, folder).events())


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write a session fact table with start and end times, counts, and entry and exit pages."""
    summaries = sessions.summarize_sessions(Dataset(spark, folder).events())
    return create_scratch_warehouse(spark).replace(sessions.SESSIONS_TABLE, summaries)


def song_skip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute skip rates per title; a skip means the session's next play is within 30 seconds."""
    return sessions.compute_skip_rates(Dataset(spark, folder).events())


def next_song_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five most frequent next titles for each title, with transition probabilities."""
    return sessions.rank_next_songs(Dataset(spark, folder).events())


def artist_pairs_in_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find artist pairs that co-occur in at least three sessions, with support and lift."""
    return sessions.find_artist_pairs(Dataset(spark, folder).events())


def artist_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute artist PageRank over within-session transitions; the scores sum to 1."""
    return sessions.compute_artist_pagerank(Dataset(spark, folder).events())


def approx_artist_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct listeners per artist without shuffling user IDs."""
    return sketches.estimate_artist_listeners(Dataset(spark, folder).events())


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily HyperLogLog user sketches and merge them to estimate active users per period.

    Returns exact event counts and estimated user counts per day, week and month, and for all time.
    """
    daily_sketches = sketches.build_daily_audience_sketches(
        Dataset(spark, folder).events()
    )
    stored = create_scratch_warehouse(spark).replace(
        sketches.DAILY_AUDIENCES, daily_sketches
    )
    return sketches.estimate_period_audiences(stored)


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate six percentiles of played song length per month and level."""
    return sketches.estimate_length_quantiles(Dataset(spark, folder).events())


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find users, titles and artists with at least 1% of events, e.g. shared accounts or hits."""
    return sketches.find_heavy_hitters(Dataset(spark, folder).events())


def approx_similar_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Find user pairs with similar sets of played artists.

    Users with at least ten artists are paired if their Jaccard similarity is at least 0.5. The
    expected false negative rate is below 1%; the returned pairs are exact.
    """
    return audience.find_similar_listeners(Dataset(spark, folder).events())
