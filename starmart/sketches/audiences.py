"""Approximate distinct listener counts per artist and audience overlap between artists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.schema import BIGINT, BINARY, DATE, STRING, Field, TableSpec

DAILY_LISTENERS = TableSpec(
    "daily_listeners",
    (
        Field("artist_id", STRING),
        Field("play_date", DATE),
        Field("plays", BIGINT),
        Field("sketch", BINARY),
    ),
)

# A HyperLogLog sketch of 2^13 registers takes at most about 4 KB and has a standard error of 1.2%.
_HLL_LOG_REGISTERS = 13
# A theta sketch of 2^13 entries takes at most about 128 KB and has a standard error of 1.1%.
_THETA_LOG_ENTRIES = 13


def daily_listener_sketches(songplays: DataFrame) -> DataFrame:
    """Build ``DAILY_LISTENERS`` rows: the exact play count and an HLL sketch of listeners per artist and date."""
    return songplays.groupBy(
        "artist_id", clock.event_date("start_time").alias("play_date")
    ).agg(
        F.count("*").alias("plays"),
        F.hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("sketch"),
    )


def merge_listener_sketches(daily_df: DataFrame, *period: Column) -> DataFrame:
    """Roll up play counts and estimated listeners by artist and ``period``, or across all dates if it is omitted."""
    listeners = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("sketch")), F.lit(1))
    return daily_df.groupBy("artist_id", *period).agg(
        F.sum("plays").alias("plays"), listeners.alias("listeners")
    )


def top_audience_overlaps(songplays: DataFrame, artists: int = 50) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of the most played artists.

    At most ``artists`` sketches are compared pairwise, regardless of the number of listeners.
    """
    top_artists = (
        songplays.groupBy("artist_id")
        .count()
        .orderBy(F.desc("count"), "artist_id")
        .limit(artists)
    )
    sketches = (
        songplays.join(F.broadcast(top_artists), "artist_id")
        .groupBy("artist_id")
        .agg(F.theta_sketch_agg("user_id", _THETA_LOG_ENTRIES).alias("sketch"))
    )
    collected_df = sketches.agg(
        F.sort_array(F.collect_list(F.struct("artist_id", "sketch"))).alias("top")
    )
    indexed_df = collected_df.select("top", F.posexplode("top").alias("index", "a"))
    pairs = indexed_df.select(
        "a", F.explode(F.slice("top", F.col("index") + 2, artists)).alias("b")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.sketch", "b.sketch", _THETA_LOG_ENTRIES)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.sketch", "b.sketch")
    )
    return pairs.select(
        F.col("a.artist_id").alias("artist_a"),
        F.col("b.artist_id").alias("artist_b"),
        union_size.alias("either_listeners"),
        F.least(intersection_size, union_size).alias("both_listeners"),
    )
