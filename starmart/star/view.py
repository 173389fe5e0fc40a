"""Denormalize the fact table and its dimensions into one wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions import clock
from starmart.operators.frames import all_not_null
from starmart.operators.skew import is_broadcastable, skew_join
from starmart.schema import SONGPLAY_COLUMNS
from starmart.scratch import ScratchDirectory, materialize
from starmart.star.dimensions import (
    get_latest_artist_names,
    current_songs,
    current_users,
)
from starmart.star.fact import SONG_ID_COLUMNS
from starmart.star.log import filter_play_events

_COLUMNS = [
    *SONGPLAY_COLUMNS,
    *("first_name", "last_name", "current_level"),
    *("title", "duration", "artist_name"),
    *("hour", "week", "weekday"),
]


def denormalize_songplays(
    songplays: DataFrame, events: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return exactly one row per songplay, with its time attributes and current user, song and artist attributes.

    Songs and artists are joined first to save a shuffle of the fact table. Both lookup tables are materialized so
    that their actual size determines whether they are broadcast. The time dimension is a function of its key, so it is
    computed rather than joined.
    """
    users = materialize(
        current_users(events).drop("gender").withColumnRenamed("level", "current_level")
    )
    songs = materialize(_get_song_details(catalog))
    if not is_broadcastable(songs):
        # Materialize the fact table because it is read twice: once to detect hot keys and once for the join.
        songplays = ScratchDirectory(songplays.sparkSession).store_bulk(songplays)
    enriched = skew_join(songplays, songs, SONG_ID_COLUMNS, "left")
    enriched = skew_join(
        enriched, users, ["user_id"], "left", like=filter_play_events(events)
    )
    return enriched.withColumns(
        clock.time_dimension_columns(clock.event_time("start_time"))
    ).select(_COLUMNS)


def _get_song_details(catalog: DataFrame) -> DataFrame:
    """Return each (song_id, artist_id) in the catalogue with its current title, duration and artist name."""
    id_pairs = catalog.where(all_not_null(*SONG_ID_COLUMNS)).select(*SONG_ID_COLUMNS)
    songs = current_songs(catalog).select("song_id", "title", "duration")
    song_details = skew_join(id_pairs.distinct(), songs, ["song_id"], like=id_pairs)
    return skew_join(
        song_details, get_latest_artist_names(catalog), ["artist_id"], like=id_pairs
    )
