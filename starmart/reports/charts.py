"""Song and artist rankings computed from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.groups import scan_table, sum_before
from starmart.operators.ranking import top_per_group
from starmart.scratch import materialize


def weekly_chart(songplays: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each week's most played songs with their listener counts and previous week's rank."""
    weekly_counts = songplays.groupBy(
        clock.week_start("start_time").alias("week_start"), "song_id"
    ).agg(F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners"))
    chart = top_per_group(
        weekly_counts, ["week_start"], [F.desc("plays"), "song_id"], top_n
    )
    song_window = Window.partitionBy("song_id").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(song_window) == F.date_sub(
        "week_start", 7
    )
    previous_rank = F.when(charted_last_week, F.lag("place").over(song_window)).alias(
        "previous_place"
    )
    return chart.select(
        "week_start", "place", "song_id", "plays", "listeners", previous_rank
    )


def local_favourites(songplays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each location's most played artists with their local play share and lift over their global share."""
    counts = (
        songplays.where(all_not_null("location"))
        .groupBy("location", "artist_id")
        .agg(F.count("*").alias("plays"))
    )
    location_totals = counts.groupBy("location").agg(
        F.sum("plays").alias("location_plays")
    )
    artist_totals = counts.groupBy("artist_id").agg(
        F.sum("plays").alias("artist_plays")
    )
    total_plays = location_totals.agg(F.sum("location_plays")).scalar()
    top_artists = top_per_group(
        counts, ["location"], [F.desc("plays"), "artist_id"], top_n
    )
    share = F.col("plays") / F.col("location_plays")
    lift = share / (F.col("artist_plays") / total_plays)
    with_totals = top_artists.join(location_totals, "location").join(
        artist_totals, "artist_id"
    )
    return with_totals.select(
        "location",
        "place",
        "artist_id",
        "plays",
        share.alias("share"),
        lift.alias("lift"),
    )


def play_concentration(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank all artists by play count, including those with no plays, and compute the cumulative share of plays."""
    artist_plays = songplays.select("artist_id", F.lit(1).alias("plays"))
    catalog_artists = catalog.where(all_not_null("artist_id")).select(
        "artist_id", F.lit(0).alias("plays")
    )
    counts = materialize(
        union_all([artist_plays, catalog_artists])
        .groupBy("artist_id")
        .agg(F.sum("plays").alias("plays"))
    )
    ranked = scan_table(
        counts.withColumn("fewer_plays", -F.col("plays")),
        ["fewer_plays", "artist_id"],
        {
            "artists_above": sum_before(F.lit(1)),
            "plays_above": sum_before(F.col("plays")),
        },
    )
    share = F.try_divide(
        F.col("plays_above") + F.col("plays"), counts.agg(F.sum("plays")).scalar()
    )
    rank = F.col("artists_above") + 1
    return ranked.select(
        "artist_id", "plays", rank.alias("place"), share.alias("cumulative_share")
    )
