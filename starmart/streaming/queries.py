"""Named queries that run a streaming job over all available input files and return its result table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import STAGING_EVENTS, STAGING_SONGS
from starmart.sources.dataset import Dataset
from starmart.sources.feeds import LOG_LINES
from starmart.streaming import counts, ingest, songplays, users
from starmart.warehouse import Warehouse


def stream_ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming log lines, staging valid ones and quarantining invalid ones, exactly once."""
    dataset = Dataset(spark, data_dir)
    job = ingest.ingest_job(dataset.stream(LOG_LINES), dataset.log_paths)
    return job.catch_up(Warehouse.temporary(spark)).drop("delivery_date")


def stream_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match incoming plays to the catalogue and append those not already in the fact table."""
    dataset = Dataset(spark, data_dir)
    job = songplays.songplays_job(dataset.stream(STAGING_EVENTS), dataset.catalog)
    return job.catch_up(Warehouse.temporary(spark))


def stream_match_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the play and song streams, allowing a song to be delivered up to seven days after the play."""
    dataset = Dataset(spark, data_dir)
    job = songplays.two_feed_job(
        dataset.stream(STAGING_EVENTS), dataset.stream(STAGING_SONGS)
    )
    return job.catch_up(Warehouse.temporary(spark))


def stream_user_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's current level, first and last activity and running counts."""
    job = users.user_state_job(Dataset(spark, data_dir).stream(STAGING_EVENTS))
    return job.catch_up(Warehouse.temporary(spark))


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming events into visits with a 30-minute inactivity timeout."""
    job = users.visits_job(Dataset(spark, data_dir).stream(STAGING_EVENTS))
    return job.catch_up(Warehouse.temporary(spark))


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming plays per hour and level, with late arrivals counted separately."""
    job = counts.hourly_plays_job(Dataset(spark, data_dir).stream(STAGING_EVENTS))
    return job.catch_up(Warehouse.temporary(spark))


def stream_trending_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten artists in each sliding window by their gain in plays over the previous 24 hours."""
    job = counts.trending_job(Dataset(spark, data_dir).stream(STAGING_EVENTS))
    return job.catch_up(Warehouse.temporary(spark))
