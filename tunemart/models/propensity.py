"""Churn and upgrade propensity models for the two weeks after a cutoff.

Both are logistic regressions trained on historical snapshots: user features are computed as of two
to six weeks before the cutoff, and labels come from the following two weeks. Events from the cutoff
onwards only determine the reported outcome and never leak into features or training labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
)

from tunemart.functions.clock import DAY
from tunemart.functions.events import has_time
from tunemart.plans import star
from tunemart.sinks.scratch import materialize

RECENT_DAYS = 28
HORIZON_DAYS = 14
# Training snapshot offsets, in days before the cutoff. Each yields at most one row per user.
TRAINING_DAYS_BACK = (14, 21, 28, 35, 42)

# Daily count column -> SQL predicate for the events it counts.
_COUNT_CONDITIONS = {
    "events": "true",
    "paid": "level = 'paid'",
    "offers": "page = 'Upgrade'",
    "likes": "page IN ('Like', 'AddToPlaylist')",
    "upgrades": "page = 'SubmitUpgrade'",
    "downgrades": "page = 'SubmitDowngrade'",
}

_CHURN_FEATURES = (
    *[f"recent_{name}" for name in _COUNT_CONDITIONS],
    "days_of_7",
    "days_of_14",
    "days_of_28",
    "days_ever",
    "days_silent",
)

_UPGRADE_FEATURES = (
    "all_offers",
    "all_offers / (all_events - all_paid + 30)",
    "all_events - all_paid",
    "all_paid",
    "days_of_28",
    "days_silent",
)


def churn_scores(
    events: DataFrame, cutoff: int, days_back: Sequence[int] = TRAINING_DAYS_BACK
) -> DataFrame:
    """Predict each recently active user's probability of having no events in the horizon."""
    scores = _scores(
        events, cutoff, days_back, _CHURN_FEATURES, "true", "next_events = 0"
    )
    return scores.withColumnRenamed("outcome", "churned")


def predict_upgrades(
    events: DataFrame, cutoff: int, days_back: Sequence[int] = TRAINING_DAYS_BACK
) -> DataFrame:
    """Predict the probability of a paid event for recently active users with no recent ones."""
    eligibility_expr = "recent_paid = 0"
    outcome_expr = "next_paid > 0"
    scores = _scores(
        events, cutoff, days_back, _UPGRADE_FEATURES, eligibility_expr, outcome_expr
    )
    return scores.withColumnRenamed("outcome", "upgraded")


def _scores(
    events: DataFrame,
    cutoff: int,
    days_back: Sequence[int],
    features: tuple[str, ...],
    eligibility_expr: str,
    outcome_expr: str,
) -> DataFrame:
    """Return each eligible user's ``outcome`` and ``score``, given SQL predicates on a snapshot."""
    if min(days_back) < HORIZON_DAYS:
        raise ValueError("a training moment's horizon would reach past the cutoff")
    daily_activity = _aggregate_daily_activity(events, cutoff)
    snapshots = materialize(
        _build_user_snapshots(daily_activity, days_back)
        .filter(f"recent_events > 0 AND {eligibility_expr}")
        .select(
            "user_id",
            "days_back",
            "recent_events",
            expr(outcome_expr).alias("outcome"),
            array(*[log1p(expr(feature)) for feature in features]).alias("features"),
        )
    )
    probability = _fit(snapshots.filter("days_back > 0"))
    current = snapshots.filter("days_back = 0")
    return current.select(
        "user_id", "recent_events", "outcome", probability.alias("score")
    )


def _aggregate_daily_activity(events: DataFrame, cutoff: int) -> DataFrame:
    """Count events per user and ``day``, where day 0 starts at the cutoff."""
    user_events = star.filter_signed_in_events(events).filter(
        has_time() & (col("ts") < cutoff + HORIZON_DAYS * DAY)
    )
    return user_events.groupBy(
        "user_id", floor((col("ts") - cutoff) / DAY).alias("day")
    ).agg(
        *[
            expr(f"count_if({condition})").alias(name)
            for name, condition in _COUNT_CONDITIONS.items()
        ]
    )


def _build_user_snapshots(
    daily_activity: DataFrame, days_back: Sequence[int]
) -> DataFrame:
    """Snapshot each user at the cutoff and each training offset, with activity in the horizon."""
    recent = f"age BETWEEN 1 AND {RECENT_DAYS}"
    before = "age > 0"
    after = "age <= 0"
    measures = {
        **{
            f"recent_{name}": f"sum(if({recent}, {name}, 0))"
            for name in _COUNT_CONDITIONS
        },
        **{
            f"all_{name}": f"sum(if({before}, {name}, 0))"
            for name in ("events", "paid", "offers")
        },
        **{
            f"next_{name}": f"sum(if({after}, {name}, 0))"
            for name in ("events", "paid")
        },
        **{
            f"days_of_{n_days}": f"count_if(age BETWEEN 1 AND {n_days})"
            for n_days in (7, 14, 28)
        },
        "days_ever": f"count_if({before})",
        "days_silent": f"min(if({before}, age, NULL))",
    }
    return (
        daily_activity.withColumn("days_back", explode(lit([0, *days_back])))
        .withColumn("age", -col("days_back") - col("day"))
        .filter(col("age") > -HORIZON_DAYS)
        .groupBy("user_id", "days_back")
        .agg(*[expr(f"{measure} AS {name}") for name, measure in measures.items()])
    )


def _fit(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``features``.

    Falls back to the smoothed base rate if there is only one class. Coefficients are rounded to
    six decimals so that scores don't depend on the order in which rows were summed.
    """
    n_examples, n_positives = examples.agg(count("*"), count_if("outcome")).first()
    if n_positives in (0, n_examples):
        return lit((n_positives + 1) / (n_examples + 2))
    training = examples.withColumns(
        {
            "features": array_to_vector("features"),
            "label": col("outcome").cast("double"),
        }
    )
    model = LogisticRegression(regParam=10 / n_examples, tol=1e-5).fit(training)
    terms = [
        f"{weight:.6f}D * features[{i}]" for i, weight in enumerate(model.coefficients)
    ]
    return expr(f"1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)})))")
