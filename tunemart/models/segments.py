"""Segment listeners by the time of day at which they play music."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from tunemart.functions.clock import utc_hour
from tunemart.functions.events import has_time
from tunemart.plans import star
from tunemart.sinks.scratch import materialize

_HOURS_PER_DAYPART = 4
_SHARE_COLUMN_HOURS = {
    f"share_{hour:02d}": hour for hour in range(0, 24, _HOURS_PER_DAYPART)
}


def segment_by_daypart(
    events: DataFrame, num_segments: int = 5, min_plays: int = 10
) -> DataFrame:
    """Return each regular listener's play share per four-hour UTC daypart and k-means segment."""
    shares = [
        avg(
            utc_hour("ts").between(hour, hour + _HOURS_PER_DAYPART - 1).cast("int")
        ).alias(name)
        for name, hour in _SHARE_COLUMN_HOURS.items()
    ]
    listeners = materialize(
        star.plays(star.filter_signed_in_events(events))
        .filter(has_time())
        .groupBy("user_id")
        .agg(count("*").alias("plays"), *shares)
        .filter(col("plays") >= min_plays)
    )
    # Spark's k-means fails with fewer than two distinct points.
    if len(listeners.select(*_SHARE_COLUMN_HOURS).distinct().take(2)) < 2:
        return listeners.withColumn("segment", lit(0))
    features = listeners.withColumn(
        "features", array_to_vector(array(*_SHARE_COLUMN_HOURS))
    )
    model = KMeans(
        k=num_segments, maxIter=100, tol=1e-3, seed=0, predictionCol="segment"
    ).fit(features)
    return model.transform(features).drop("features")
