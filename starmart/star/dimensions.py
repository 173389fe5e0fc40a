"""Build the four dimension tables and their deduplicated variants with one row per key.

A dimension holds every distinct version of its rows, so only ``time`` is unique on its key: a user seen as both
free and paid has two rows. Joining the fact table to such a dimension fans out plays; the deduplicated variants
avoid this.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null
from starmart.operators.ranking import greatest_row
from starmart.schema import ARTISTS, CATALOG_COLUMNS, SONGS, TIME, USERS, TableSpec

# Ordering columns for selecting the latest version of a row. All columns after the first are tie-breakers.
USER_RECENCY_COLUMNS = ("ts", "level", "last_name", "first_name", "gender")
SONG_RECENCY_COLUMNS = ("delivery_date", "year", "duration", "title", "artist_id")

_ARTIST_SOURCE_COLUMNS = (
    "artist_id",
    "artist_name",
    "artist_location",
    "artist_latitude",
    "artist_longitude",
)


def user_rows(events: DataFrame) -> DataFrame:
    return events.where(all_not_null("user_id")).select(USERS.columns).distinct()


def song_rows(catalog: DataFrame) -> DataFrame:
    return catalog.where(all_not_null("song_id")).select(SONGS.columns).distinct()


def artist_rows(catalog: DataFrame) -> DataFrame:
    return (
        catalog.where(all_not_null("artist_id"))
        .select(*_ARTIST_SOURCE_COLUMNS)
        .toDF(*ARTISTS.columns)
        .distinct()
    )


def time_rows(events: DataFrame) -> DataFrame:
    """Build the time dimension, with one row for each second that has an event on any page.

    Calendar attributes are derived after deduplication, so only the timestamps are shuffled.
    """
    timestamps = (
        events.where(all_not_null("ts"))
        .select(clock.event_time("ts").alias("start_time"))
        .distinct()
    )
    return timestamps.withColumns(clock.time_dimension_columns(F.col("start_time")))


def build_dimension_rows(
    events: DataFrame, catalog: DataFrame
) -> dict[TableSpec, DataFrame]:
    return {
        USERS: user_rows(events),
        SONGS: song_rows(catalog),
        ARTISTS: artist_rows(catalog),
        TIME: time_rows(events),
    }


def current_users(events: DataFrame) -> DataFrame:
    """Return one row per user, with all values taken from their latest event."""
    return greatest_row(
        events.where(all_not_null("user_id")), ["user_id"], USER_RECENCY_COLUMNS
    ).select(USERS.columns)


def current_songs(catalog: DataFrame) -> DataFrame:
    """Return one row per song, with all values taken from its latest catalog record."""
    return greatest_row(
        catalog.where(all_not_null("song_id")), ["song_id"], SONG_RECENCY_COLUMNS
    ).select(SONGS.columns)


def get_latest_artist_names(catalog: DataFrame) -> DataFrame:
    """Return one row per artist, with the name from its latest catalog record."""
    latest_df = greatest_row(
        catalog.where(all_not_null("artist_id")),
        ["artist_id"],
        ["delivery_date", "artist_name"],
    )
    return latest_df.drop("delivery_date")


def resolve_artists_by_majority(catalog: DataFrame) -> DataFrame:
    """Return one row per artist, with the most frequent name, location and coordinates in its distinct records.

    The mode of each attribute is computed independently, ignoring null and empty values. Ties go to the smallest
    value.
    """
    records = (
        catalog.where(all_not_null("artist_id")).select(CATALOG_COLUMNS).distinct()
    )
    coordinates = F.struct(
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    attributes = {
        "name": F.nullif("artist_name", F.lit("")),
        "location": F.nullif("artist_location", F.lit("")),
        "home": F.when(
            all_not_null("artist_latitude", "artist_longitude"), coordinates
        ),
    }
    value_counts = (
        records.withColumns(attributes)
        .groupingSets(
            [["artist_id", attr] for attr in attributes], "artist_id", *attributes
        )
        .agg(F.count("*").alias("votes"), (F.grouping("name") == 0).alias("on_name"))
    )
    mode_aggs = [
        F.min(F.when(all_not_null(attr), F.struct(-F.col("votes"), attr)))[attr].alias(
            attr
        )
        for attr in attributes
    ]
    record_count = F.sum(F.when(F.col("on_name"), F.col("votes"))).alias("records")
    resolved_df = value_counts.groupBy("artist_id").agg(*mode_aggs, record_count)
    return resolved_df.select("artist_id", "name", "location", "home.*", "records")
