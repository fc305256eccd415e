"""Test the models on holdout weeks, synthetic clusters and edge-case input."""

import random
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    START_MILLIS,
    assert_matches_sql,
    bag,
    create_events_df,
    make_play_event,
    run_sql,
    write_dataset,
)
from tunemart.analytics.sql import EXACT_ARTIST_LISTENERS, consecutive_plays_sql
from tunemart.dataset import Dataset
from tunemart.functions.clock import HOUR
from tunemart.models import queries, sql
from tunemart.models.communities import detect_listening_communities
from tunemart.models.embeddings import find_most_similar, compute_title_embeddings
from tunemart.models.queries import CUTOFF
from tunemart.models.recommend import recommend_titles
from tunemart.sinks.scratch import materialize


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def two_scenes(spark):
    """Return events where each user plays from one of two artist/title clusters, with 3% noise."""
    rng = random.Random(3)

    def sample_name(user: int) -> str:
        return f"{'ab'[(user + (rng.random() < 0.03)) % 2]}{rng.randrange(6)}"

    samples = [(user, n, sample_name(user)) for user in range(40) for n in range(30)]
    plays = [
        make_play_event(user_id=user, ts=START_MILLIS + n, artist=name, song=name)
        for user, n, name in samples
    ]
    return create_events_df(
        spark,
        plays
        + [make_play_event(artist=None, song=None), make_play_event(user_id=None)],
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def split_titles_at_cutoff(folder: str) -> tuple[pd.Series, pd.Series]:
    """Return each user's set of played titles before the cutoff and at or after it."""
    played = run_sql(folder, sql.PLAYED_TITLES).to_pandas()
    return tuple(
        played[played.later == is_holdout].groupby("user_id").song.agg(set)
        for is_holdout in (0, 1)
    )


def assert_valid_recommendations(
    recommendations: pd.DataFrame, train_titles: pd.Series, top_k: int
) -> None:
    all_titles = set().union(*train_titles)
    recs_by_user = dict(list(recommendations.sort_values("place").groupby("user_id")))
    assert set(recs_by_user) == {
        user for user, played in train_titles.items() if played != all_titles
    }
    for user, user_recs in recs_by_user.items():
        assert list(user_recs.place) == list(
            range(1, min(top_k, len(all_titles) - len(train_titles[user])) + 1)
        )
        assert user_recs.song.is_unique and all_titles.issuperset(user_recs.song)
        assert train_titles[user].isdisjoint(user_recs.song)
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )


def test_recommendations_outperform_popularity_baseline(spark, large):
    train_titles, holdout_titles = split_titles_at_cutoff(large)
    recommendations = queries.recommend_songs(spark, large).toPandas()
    assert_valid_recommendations(recommendations, train_titles, 10)

    listener_counts = train_titles.explode().value_counts().to_dict()
    popular_titles = sorted(
        listener_counts, key=lambda title: (-listener_counts[title], title)
    )
    recommended_titles = recommendations.groupby("user_id").song.agg(set)
    returning_users = train_titles.index.intersection(holdout_titles.index)
    hits = sum(
        bool(holdout_titles[user] & recommended_titles[user])
        for user in returning_users
    )
    baseline_hits = sum(
        bool(
            holdout_titles[user]
            & set(
                islice((t for t in popular_titles if t not in train_titles[user]), 10)
            )
        )
        for user in returning_users
    )
    assert hits > 1.2 * baseline_hits


@pytest.mark.parametrize(
    ("dataset", "places"), [("ordinary", 10), ("odd", 10), ("odd", 1)]
)
def test_recommendations_are_top_scoring_unplayed_titles(
    spark, datasets, dataset, places
):
    folder = datasets[dataset]
    recommendations = recommend_titles(
        Dataset(spark, folder).events(), CUTOFF, places
    ).toArrow()
    assert_valid_recommendations(
        recommendations.to_pandas(), split_titles_at_cutoff(folder)[0], places
    )
    assert_matches_sql(
        recommendations,
        folder,
        f"FROM ({sql.TOP_UNPLAYED_TITLES}) WHERE place <= {places}",
    )


def test_churn_auc_exceeds_recent_activity_baseline(spark, large):
    predictions = queries.predict_churn(spark, large).toPandas()
    baseline_auc = compute_roc_auc(-predictions.recent_events, predictions.churned)
    assert compute_roc_auc(predictions.score, predictions.churned) > baseline_auc + 0.03


def test_upgrade_auc_exceeds_random_baseline(spark, large):
    predictions = queries.predict_upgrade(spark, large).toPandas()
    assert compute_roc_auc(predictions.score, predictions.upgraded) > 0.6


@pytest.mark.parametrize("dataset", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.predict_churn, sql.CHURN_OUTCOMES),
        (queries.predict_upgrade, sql.UPGRADE_OUTCOMES),
    ],
    ids=["churn", "upgrade"],
)
def test_every_eligible_user_gets_a_probability(
    spark, datasets, dataset, job, statement
):
    predictions_df = job(spark, datasets[dataset])
    assert bag(predictions_df.drop("score")) == bag(
        run_sql(datasets[dataset], statement)
    )
    assert all(0 <= row.score <= 1 for row in predictions_df.collect())


def test_forecast_outperforms_seasonal_naive_baseline(spark, large):
    plays = (
        run_sql(large, sql.HOURLY_PLAYS)
        .to_pandas()
        .set_index("hours_from_cutoff")
        .plays
    )
    predictions = (
        queries.forecast_hourly_plays(spark, large).orderBy("hour_start").toPandas()
    )
    last_week = plays.reindex(range(-168, 0), fill_value=0)
    assert list(predictions.actual) == list(plays.reindex(range(336), fill_value=0))
    mae = (predictions.forecast - predictions.actual).abs().mean()
    assert mae < 0.9 * (np.tile(last_week, 2) - predictions.actual).abs().mean()


@pytest.mark.parametrize(
    "times", [[], [CUTOFF - 1], [CUTOFF + HOUR], [1, None, 0]], ids=str
)
def test_forecast_handles_sparse_or_empty_training_data(spark, tmp_path, times):
    folder = write_dataset(
        tmp_path, {"staging_events": [make_play_event(ts=ts) for ts in times]}
    )
    predictions = queries.forecast_hourly_plays(spark, folder).toPandas()
    assert len(predictions) == 336 and predictions.forecast.between(0, 1).all()


def test_forecast_uses_old_weeks_and_is_robust_to_outlier_timestamps(spark, tmp_path):
    def forecast_weekly_total(name: str, weeks_back: list[int]) -> float:
        plays = [
            make_play_event(ts=CUTOFF - weeks * 168 * HOUR) for weeks in weeks_back
        ]
        folder = write_dataset(tmp_path / name, {"staging_events": plays})
        return (
            queries.forecast_hourly_plays(spark, folder).toPandas().forecast.sum() / 2
        )

    baseline_weeks = [*range(1, 21)] * 10
    expected_increase = 100 * 0.9**20 / sum(0.9**weeks for weeks in range(1, 21))
    assert forecast_weekly_total("stray", [*baseline_weeks, 2_000]) == pytest.approx(10)
    assert forecast_weekly_total("busy", baseline_weeks + [20] * 100) == pytest.approx(
        10 + expected_increase
    )


@pytest.fixture(scope="module")
def without_the_future(ordinary, tmp_path_factory) -> str:
    events = run_sql(ordinary, f"FROM staging_events WHERE ts < {CUTOFF}").to_pylist()
    return write_dataset(tmp_path_factory.mktemp("past"), {"staging_events": events})


@pytest.mark.parametrize(
    "job",
    [
        queries.recommend_songs,
        queries.predict_churn,
        queries.predict_upgrade,
        queries.forecast_hourly_plays,
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, ordinary, without_the_future, job
):
    full_data_predictions, train_only_predictions = [
        bag(job(spark, folder).drop("churned", "upgraded", "actual"))
        for folder in (ordinary, without_the_future)
    ]
    assert full_data_predictions and full_data_predictions == train_only_predictions


def test_segments_converge_with_low_within_cluster_variance(spark, large):
    users = queries.listener_segments(spark, large).toPandas()
    features = users.filter(like="share_")
    centroids = features.groupby(users.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4] and users.plays.min() == 10
    assert np.allclose(features.sum(axis=1), 1)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_every_eligible_listener_has_a_segment_and_exact_daypart_shares(spark, odd):
    segments_df = queries.listener_segments(spark, odd).where("segment BETWEEN 0 AND 4")
    assert_matches_sql(segments_df.drop("segment"), odd, sql.DAYPART_SHARES)


def test_segmentation_handles_fewer_listeners_than_segments(spark, tmp_path):
    events = [
        make_play_event(user_id=user, ts=START_MILLIS + 5 * HOUR)
        for user in [1, 2] * 10 + [3] * 9
    ]
    segments_df = queries.listener_segments(
        spark, write_dataset(tmp_path, {"staging_events": events})
    )
    assert bag(segments_df.drop("user_id")) == {
        (10, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0): 2
    }


def test_community_detection_recovers_synthetic_clusters(two_scenes):
    artists = detect_listening_communities(two_scenes).toPandas()
    true_labels = artists.groupby("community").artist.agg(
        lambda names: {name[0] for name in names}
    )
    assert list(true_labels) == [{"a"}, {"b"}] and set(artists.community_size) == {6}


def test_every_artist_with_a_listener_has_a_community(spark, odd):
    artists_df = (
        queries.artist_communities(spark, odd).dropna().select("artist", "listeners")
    )
    assert_matches_sql(
        artists_df, odd, f"SELECT artist, listeners FROM ({EXACT_ARTIST_LISTENERS})"
    )


def test_every_title_played_in_a_session_has_an_embedding(spark, odd):
    embeddings_df = queries.song_embeddings(spark, odd).where(
        "forall(vector, x -> abs(x) <= 1)"
    )
    expected_sql = f"SELECT song, count(*) AS plays FROM ({consecutive_plays_sql('song')}) GROUP BY song"
    assert_matches_sql(embeddings_df.drop("vector"), odd, expected_sql)


def test_most_similar_titles_belong_to_same_cluster(two_scenes):
    embeddings_df = materialize(compute_title_embeddings(two_scenes))
    assert np.allclose(
        [np.linalg.norm(row.vector) for row in embeddings_df.collect()], 1
    )
    for cluster in "ab":
        nearest = find_most_similar(embeddings_df, f"{cluster}0", places=5).collect()
        assert {row.song for row in nearest} == {f"{cluster}{i}" for i in range(1, 6)}


@pytest.mark.parametrize(
    "job",
    [
        queries.recommend_songs,
        queries.listener_segments,
        queries.artist_communities,
        queries.song_embeddings,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []
