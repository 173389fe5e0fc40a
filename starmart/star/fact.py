"""Build the fact table by joining plays to the catalogue on exact title and artist name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.bloom import filter_by_bloom
from starmart.operators.codes import DictionaryEncoder
from starmart.operators.frames import all_not_null, new_rows
from starmart.operators.sizing import repartition_by_keys
from starmart.operators.skew import HotKeys, skew_join
from starmart.schema import SONGPLAY_COLUMNS
from starmart.star.log import CLIENT_COLUMNS, SESSION_KEY, TRACK_KEY, filter_play_events

SONG_ID_COLUMNS = ("song_id", "artist_id")
PLAY_COLUMNS = tuple(
    column for column in SONGPLAY_COLUMNS if column not in SONG_ID_COLUMNS
)


def select_matchable_tracks(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select catalogue rows with a non-null artist name and title, aliased to the event log's column names."""
    matchable = catalog.where(all_not_null("artist_name", "title"))
    return matchable.select(
        F.col("artist_name").alias("artist"), F.col("title").alias("song"), *columns
    )


def select_tracks_with_ids(catalog: DataFrame, *columns: str) -> DataFrame:
    """Like ``select_matchable_tracks``, but keep only rows with both ids, which a songplay requires."""
    return select_matchable_tracks(
        catalog.where(all_not_null(*SONG_ID_COLUMNS)), *SONG_ID_COLUMNS, *columns
    )


def find_new_tracks(old_catalog: DataFrame, new_catalog: DataFrame) -> DataFrame:
    """Return tracks with ids that appear only in ``new_catalog``, with their first delivery date as ``catalog_date``.

    Duplicates and corrections of existing tracks produce no new matches, however often those songs were played.
    """
    first_delivery_date = F.min("delivery_date").alias("catalog_date")
    incoming = select_tracks_with_ids(new_catalog, "delivery_date")
    return new_rows(
        incoming,
        filter_by_bloom(select_tracks_with_ids(old_catalog), incoming, ["song_id"]),
        first_delivery_date,
    )


def select_matchable_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Select the track key, the fact's play columns and ``columns`` from plays with a non-null track key."""
    plays = (
        filter_play_events(events)
        .where(all_not_null(*TRACK_KEY))
        .withColumnRenamed("ts", "start_time")
    )
    return plays.select(*TRACK_KEY, *PLAY_COLUMNS, *columns)


def match_plays_to_catalog(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return fact rows, including duplicates. A play whose track is listed under several ids yields a row for each."""
    tracks = select_tracks_with_ids(catalog).distinct()
    return skew_join(select_matchable_plays(events), tracks, TRACK_KEY).select(
        SONGPLAY_COLUMNS
    )


def songplay_rows(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the deduplicated fact rows, without their surrogate key.

    Plays are shuffled once. If the catalogue is too large to broadcast, the join and deduplication share that shuffle.
    Only rows that can have duplicates across tasks are shuffled again: hot keys, and ids listed under several tracks.
    The widest columns are dictionary-encoded, so they stay small however many tasks one client's plays are spread over.
    """
    plays = select_matchable_plays(events)
    catalog_tracks = select_tracks_with_ids(catalog)
    hot_keys = HotKeys.for_join(plays, catalog_tracks.distinct(), TRACK_KEY)
    if hot_keys.strategy == "broadcast":
        return (
            hot_keys.join(plays, catalog_tracks.distinct())
            .select(SONGPLAY_COLUMNS)
            .distinct()
        )

    may_repeat = (
        F.count("*").over(Window.partitionBy(*SONG_ID_COLUMNS)) > 1
    ) | hot_keys.is_hot()
    tracks = (
        catalog_tracks.repartition(*SONG_ID_COLUMNS)
        .distinct()
        .withColumn("may_repeat", may_repeat)
    )
    regular_tracks = tracks.where("NOT may_repeat")
    hot_or_ambiguous_tracks = tracks.where("may_repeat")
    # Put columns whose values repeat across adjacent rows first, so the shuffle can compress them as one run.
    plays = plays.select(
        *dict.fromkeys(
            (*CLIENT_COLUMNS, "level", *SESSION_KEY, *PLAY_COLUMNS, *TRACK_KEY)
        )
    )
    encoder = DictionaryEncoder.of(plays, CLIENT_COLUMNS, hot_keys.table_rows)
    selected_columns = [*encoder.columns, *SONGPLAY_COLUMNS]
    deduplicated_plays = repartition_by_keys(
        encoder.encode(hot_keys.split(plays)[0]), hot_keys.table_rows, *TRACK_KEY
    ).distinct()
    regular_matches = deduplicated_plays.join(
        regular_tracks.hint("merge"), list(TRACK_KEY)
    ).select(selected_columns)
    remaining_matches = (
        hot_keys.join(
            encoder.encode(filter_by_bloom(plays, hot_or_ambiguous_tracks, TRACK_KEY)),
            hot_or_ambiguous_tracks,
        )
        .select(selected_columns)
        .distinct()
    )
    return encoder.decode(regular_matches).union(encoder.decode(remaining_matches))
