"""Exact matching on title and artist name, consistent with the fact table's join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import all_not_null, union_all
from starmart.operators.groups import Groups, max_before, min_after
from starmart.operators.skew import skew_join
from starmart.scratch import materialize
from starmart.star.fact import (
    SONG_ID_COLUMNS,
    select_matchable_tracks,
    select_tracks_with_ids,
)
from starmart.star.log import (
    TRACK_KEY,
    select_with_request_key,
    is_play,
    filter_play_events,
)


def with_catalog_ids(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join events to the catalogue: one row per match, or one row with ``matched`` false if there is none."""
    columns = ["ts", "user_id", "session_id", "page", *TRACK_KEY]
    tracks = select_matchable_tracks(catalog, *SONG_ID_COLUMNS).withColumn(
        "matched", F.lit(True)
    )
    joined = skew_join(events.select(columns), tracks, TRACK_KEY, "left")
    return joined.select(
        *columns, *SONG_ID_COLUMNS, F.col("matched").isNotNull().alias("matched")
    )


def unlisted(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the rows whose (artist, song) is not in the catalogue. A null artist or song never matches."""
    return skew_join(
        df, select_matchable_tracks(catalog).distinct(), TRACK_KEY, "left_anti"
    ).select(df.columns)


def find_unmatched_plays(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the plays, including duplicates, that the fact table drops because they have no catalogue match."""
    plays = events.where(is_play()).select(
        "ts", "user_id", "session_id", *TRACK_KEY, "length", "delivery_date"
    )
    return unlisted(plays, catalog)


def match_plays_to_closest_song(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each play to a single song with the same title and artist name, choosing the closest duration.

    The best match is computed once per track and length, then joined back to the plays.
    """
    play_events = (
        filter_play_events(events)
        .where(all_not_null(*TRACK_KEY))
        .withColumn("seconds", F.col("length").cast("bigint"))
    )
    songs = select_tracks_with_ids(catalog, "duration").withColumn(
        "seconds", F.col("duration").cast("bigint")
    )
    best_matches = materialize(
        match_nearest_duration(play_events, songs, TRACK_KEY, SONG_ID_COLUMNS)
    )

    plays = select_with_request_key(
        play_events, "session_id", "item_in_session", *TRACK_KEY, "seconds"
    )
    matched = skew_join(
        with_length_key(plays),
        with_length_key(best_matches).drop("seconds"),
        [*TRACK_KEY, "length_key"],
    )
    deduplicated = (
        matched.drop(*TRACK_KEY, "seconds", "length_key")
        .distinct()
        .withColumnRenamed("gap", "length_gap")
    )
    return deduplicated.select(
        "ts", "user_id", "session_id", "item_in_session", *SONG_ID_COLUMNS, "length_gap"
    )


def with_length_key(df: DataFrame) -> DataFrame:
    """Add ``length_key``, a null-safe join key that wraps ``seconds`` in a struct."""
    return df.withColumn("length_key", F.struct("seconds"))


def match_nearest_duration(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
) -> DataFrame:
    """Return the nearest candidate's ids and duration ``gap`` for each distinct (keys, seconds) in ``probes``.

    Candidates must match on ``keys``. Null gaps rank last, and ties go to the smallest ids. Both inputs are sorted
    together so that each probe is compared with one candidate on either side, however many share its key.
    """
    best_candidates = candidates.groupBy(*keys, "seconds").agg(
        F.min(F.struct(*id_columns)).alias("ids")
    )
    candidate = F.when(all_not_null("ids"), F.struct("seconds", "ids"))
    combined = materialize(
        union_all([probes.select(*keys, "seconds").distinct(), best_candidates])
    )
    neighbours = {
        "below": max_before(candidate),
        "above": min_after(candidate),
        "smallest": min_after(F.col("ids")),
    }
    scanned = Groups.of(combined, keys).scan(["seconds", "ids"], neighbours).rows()

    def build_sort_key(side: str) -> Column:
        gap = F.abs(F.col("seconds") - F.col(f"{side}.seconds"))
        return F.when(
            all_not_null(side),
            F.struct(gap.isNull().alias("unknown"), gap.alias("gap"), f"{side}.ids"),
        )

    nearest = F.least(build_sort_key("below"), build_sort_key("above"))
    best_ids = F.when(all_not_null("seconds"), nearest["ids"]).otherwise(
        F.col("smallest")
    )
    matches = scanned.where(F.col("ids").isNull()).withColumns(
        {"chosen": best_ids, "gap": nearest["gap"]}
    )
    return matches.where(all_not_null("chosen")).select(
        *keys, "seconds", "chosen.*", "gap"
    )
