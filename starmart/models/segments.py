"""Listener segmentation by volume, paid share and time of day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.scratch import materialize
from starmart.star.log import distinct_plays, is_paid

FEATURES = ("log_plays", "paid_share", "night_share", "evening_share")


def listener_features(events: DataFrame) -> DataFrame:
    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    hour = clock.hour_of_day("ts")
    features = (
        F.log(F.count("*")),
        share(is_paid()),
        share(hour <= 5),
        share(hour >= 18),
    )
    return (
        distinct_plays(events, "level")
        .groupBy("user_id")
        .agg(*features)
        .toDF("user_id", *FEATURES)
    )


def segment_listeners(
    events: DataFrame, num_segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each listener's features and k-means segment. Features are standardized to weight all four equally."""
    listeners = materialize(listener_features(events))
    stats = listeners.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev for _, stddev in stats):
        return listeners.withColumn("segment", F.lit(0))
    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    ]
    features_df = listeners.withColumn("features", array_to_vector(F.array(scaled)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=5e-3, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
