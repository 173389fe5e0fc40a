"""Normalized and fuzzy matching for plays with no exact match. Runs once per distinct track, not per play."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import normalize_text
from starmart.matching.exact import unlisted
from starmart.operators.edit_distance import edit_distance_join
from starmart.operators.frames import all_not_null
from starmart.operators.ranking import least_row
from starmart.scratch import materialize
from starmart.star.fact import select_matchable_tracks
from starmart.star.log import TRACK_KEY, select_with_request_key, filter_play_events


def find_unmatched_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the play count of each (artist, song) that has no exact match in the catalogue."""
    plays = unlisted(
        select_with_request_key(
            filter_play_events(events).where(all_not_null(*TRACK_KEY)), *TRACK_KEY
        ),
        catalog,
    )
    return plays.distinct().groupBy(*TRACK_KEY).agg(F.count("*").alias("plays"))


def find_normalized_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join unmatched tracks to catalogue songs after normalizing case, whitespace and Unicode form."""
    normalized_keys = {
        f"plain_{column}": normalize_text(F.col(column)) for column in TRACK_KEY
    }
    songs = (
        select_matchable_tracks(catalog.where(all_not_null("song_id")), "song_id")
        .withColumns(normalized_keys)
        .drop(*TRACK_KEY)
        .distinct()
    )
    tracks = find_unmatched_tracks(events, catalog).withColumns(normalized_keys)
    return tracks.join(songs, list(normalized_keys)).select(
        *TRACK_KEY, "song_id", "plays"
    )


def find_fuzzy_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each unmatched track's closest title by the same artist within two edits, breaking ties by title."""
    tracks = materialize(find_unmatched_tracks(events, catalog))
    songs = catalog.where(all_not_null("artist_name", "title", "song_id"))
    titles = songs.groupBy(F.col("artist_name").alias("artist"), "title").agg(
        F.min("song_id").alias("song_id")
    )
    nearest = find_nearest_titles(
        tracks.select(*TRACK_KEY), titles.select("artist", "title")
    )
    enriched = nearest.join(tracks, list(TRACK_KEY)).join(titles, ["artist", "title"])
    return enriched.select(*TRACK_KEY, "title", "song_id", "distance", "plays")


def find_nearest_titles(tracks: DataFrame, titles: DataFrame) -> DataFrame:
    """Return (artist, song, distance, title) for each distinct track's best fuzzy (artist, title) match, if any."""
    candidates = edit_distance_join(
        tracks.toDF("block", "probe"), titles.toDF("block", "text")
    )
    return least_row(candidates, ["block", "probe"], ["distance", "text"]).toDF(
        *TRACK_KEY, "distance", "title"
    )
