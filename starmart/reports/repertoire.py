"""Catalog reports: artist audiences, coverage by decade and plays by artist location."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.ranking import greatest_row
from starmart.operators.skew import skew_join
from starmart.scratch import materialize


def _floor_to_multiple(value: Column, step: int) -> Column:
    return (value - F.pmod(value, F.lit(step))).cast("int")


def monthly_audience(songplays: DataFrame, events: DataFrame) -> DataFrame:
    """Count plays, listeners, first-time listeners and listeners by latest known gender, per artist and month."""
    monthly_plays = songplays.groupBy(
        "artist_id", "user_id", clock.month_start("start_time").alias("month_start")
    ).count()
    # Each (artist, user) pair has one row per month, so window partition size is bounded by the date range.
    first_month = F.min("month_start").over(Window.partitionBy("artist_id", "user_id"))
    monthly_plays = monthly_plays.withColumn(
        "is_new", F.col("month_start") == first_month
    )
    events_with_gender = events.where(all_not_null("user_id", "ts", "gender"))
    latest_genders = materialize(
        greatest_row(events_with_gender, ["user_id"], ["ts", "gender"]).drop("ts")
    )
    return (
        skew_join(
            monthly_plays,
            latest_genders,
            ["user_id"],
            "left",
            like=events.where(all_not_null("user_id")),
        )
        .groupBy("artist_id", "month_start")
        .agg(
            F.sum("count").alias("plays"),
            F.count("*").alias("listeners"),
            F.count_if("is_new").alias("new_listeners"),
            F.count_if(F.col("gender") == "F").alias("female_listeners"),
            F.count_if(F.col("gender") == "M").alias("male_listeners"),
        )
    )


def coverage_by_decade(songplays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count catalog songs, played songs and plays per recording decade. Year 0 is treated as unknown."""
    catalog_songs = catalog.where(all_not_null("song_id")).select(
        "song_id", F.when(F.col("year") > 0, F.col("year")).alias("year")
    )
    plays = songplays.select("song_id", F.lit(True).alias("played"))
    songs = union_all([catalog_songs, plays]).groupBy("song_id")
    songs = songs.agg(
        _floor_to_multiple(F.max("year"), 10).alias("decade"),
        F.count("played").alias("plays"),
    )
    decade_counts = songs.groupBy("decade").agg(
        F.count("*").alias("songs"),
        F.count_if(F.col("plays") > 0).alias("played_songs"),
        F.sum("plays").alias("plays"),
    )
    return decade_counts.withColumn("coverage", F.col("played_songs") / F.col("songs"))


def origin_grid(
    songplays: DataFrame, catalog: DataFrame, cell_degrees: int = 10
) -> DataFrame:
    """Count artists, plays and listeners per grid cell, using each artist's latest valid coordinates.

    Artists with no valid coordinates are grouped into a single cell with null coordinates.
    """
    has_valid_coords = F.col("artist_latitude").between(-90, 90) & F.col(
        "artist_longitude"
    ).between(-180, 180)
    latest_coords = F.max(
        F.when(
            has_valid_coords,
            F.struct("delivery_date", "artist_latitude", "artist_longitude"),
        )
    )
    cell_columns = {
        f"cell_{axis}": _floor_to_multiple(
            latest_coords[f"artist_{axis}"], cell_degrees
        )
        for axis in ("latitude", "longitude")
    }
    artist_cells = (
        catalog.where(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(*(cell_columns[name].alias(name) for name in cell_columns))
    )

    play_counts = materialize(songplays.groupBy("artist_id", "user_id").count())
    counts_with_cell = skew_join(play_counts, artist_cells, ["artist_id"]).drop(
        "artist_id"
    )
    return (
        union_all([artist_cells, counts_with_cell])
        .groupBy(*cell_columns)
        .agg(
            F.count("artist_id").alias("artists"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("plays"),
            F.count_distinct("user_id").alias("listeners"),
        )
    )
