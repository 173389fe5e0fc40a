"""Named queries that train and apply a model. Predictive queries train only on data from before their cutoff."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.models import (
    anomalies,
    embeddings,
    forecast,
    propensity,
    recommend,
    segments,
)
from starmart.sources.dataset import Dataset


def recommend_artists(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 18)
) -> DataFrame:
    """Recommend ten unplayed artists to each listener based on their play history."""
    songplays = Dataset(spark, data_dir).songplays
    return recommend.build_recommendations(
        songplays.where(F.col("start_time") < clock.date_to_epoch_ms(cutoff))
    )


def predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 4)
) -> DataFrame:
    """Predict which recently active users will be inactive for the next four weeks."""
    return propensity.churn(Dataset(spark, data_dir).events, cutoff)


def predict_upgrade(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 4)
) -> DataFrame:
    """Predict which free users will subscribe within four weeks."""
    return propensity.upgrade(Dataset(spark, data_dir).events, cutoff)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into six segments by volume, paid share and time of day."""
    return segments.segment_listeners(Dataset(spark, data_dir).events)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 18)
) -> DataFrame:
    """Forecast free and paid plays for each hour of the next two weeks."""
    return forecast.forecast_hourly(Dataset(spark, data_dir).events, cutoff)


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train song embeddings on listening sessions, so that co-occurring songs have similar vectors."""
    return embeddings.train_song_embeddings(Dataset(spark, data_dir).songplays)


def detect_artificial_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for automated or inflated listening that distorts charts and usage figures."""
    return anomalies.score_accounts(Dataset(spark, data_dir).events)
