"""Entry points that train and apply each model on a dataset folder.

Predictive models are backtested: they train on events before ``cutoff`` (epoch milliseconds), and
the actual outcomes from the cutoff onwards are returned alongside the predictions.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tunemart.dataset import Dataset
from tunemart.functions.clock import SECOND
from tunemart.models import (
    communities,
    embeddings,
    forecast,
    propensity,
    recommend,
    segments,
)

CUTOFF = int(datetime(2024, 12, 23, tzinfo=UTC).timestamp()) * SECOND


def recommend_songs(
    spark: SparkSession, folder: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Recommend the top ten unplayed titles for each listener, best first."""
    return recommend.recommend_titles(Dataset(spark, folder).events(), cutoff)


def predict_churn(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Score how likely each recently active user is to be inactive for the next two weeks."""
    return propensity.churn_scores(Dataset(spark, folder).events(), cutoff)


def predict_upgrade(
    spark: SparkSession, folder: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Score how likely each free user is to upgrade to the paid level within two weeks."""
    return propensity.predict_upgrades(Dataset(spark, folder).events(), cutoff)


def forecast_hourly_plays(
    spark: SparkSession, folder: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Forecast hourly play counts for the next two weeks."""
    return forecast.hourly_forecast(Dataset(spark, folder).events(), cutoff)


def listener_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster listeners into five segments by the time of day they listen."""
    return segments.segment_by_daypart(Dataset(spark, folder).events())


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group artists into genre-like communities by their listeners; the catalogue has no genres."""
    return communities.detect_listening_communities(Dataset(spark, folder).events())


def song_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn an embedding per title, so titles played in similar contexts have similar vectors."""
    return embeddings.compute_title_embeddings(Dataset(spark, folder).events())
