"""Named queries for approximate aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sketches import audiences, distributions
from starmart.sources.dataset import Dataset
from starmart.warehouse import Warehouse


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily listener sketches per artist, then merge them to estimate monthly distinct listeners."""
    daily_table = Warehouse.temporary(spark).table(audiences.DAILY_LISTENERS)
    daily_table.replace(
        audiences.daily_listener_sketches(Dataset(spark, data_dir).songplays)
    )
    return audiences.merge_listener_sketches(
        daily_table.read(), F.trunc("play_date", "month").alias("month_start")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared listeners for each pair of the 50 most played artists."""
    return audiences.top_audience_overlaps(Dataset(spark, data_dir).songplays)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session length for each week."""
    return distributions.session_length_quantiles(Dataset(spark, data_dir).events)


def approx_heavy_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the artists, titles and users frequent enough to cause skew when used as join or partition keys."""
    return distributions.find_frequent_items(
        Dataset(spark, data_dir).events, ["artist", "song", "user_id"]
    )
