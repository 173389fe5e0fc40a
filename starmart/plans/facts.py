"""Incremental fact table loads. The table is append-only, so existing rows, ids and files never change.

The ``add`` functions and the backfill are idempotent: they append only the missing rows. Rerunning one, even after
a partial failure, therefore completes the table without duplicating a play.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.arrivals import LoadBounds
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.frames import new_rows
from starmart.operators.skew import is_broadcastable, skew_join
from starmart.schema import (
    BIGINT,
    DATE,
    DELIVERY_DATE,
    INT,
    SONGPLAY_COLUMNS,
    SONGPLAYS,
    Field,
    TableSpec,
)
from starmart.scratch import ScratchDirectory, materialize
from starmart.star import fact
from starmart.star.log import TRACK_KEY
from starmart.warehouse import Table

SONGPLAYS_BY_LOAD = SONGPLAYS.variant("songplays_by_load", Field("load_no", INT))
SONGPLAYS_BY_DATE = SONGPLAYS.variant(
    "songplays_by_date", Field("play_date", DATE), partition_by="play_date"
)
# An index from a track's hash to the deliveries in which it was played.
PLAYED_TRACKS = TableSpec("played_tracks", (Field("track", BIGINT), DELIVERY_DATE))


class StagedFeeds(NamedTuple):
    """Typed rows of the event and catalog feeds."""

    events: DataFrame
    catalog: DataFrame


def add_plays(
    songplays: Table, events: DataFrame, catalog: DataFrame, **further: Column
) -> None:
    """Append the songplays from these events that aren't already in the table, in one commit.

    ``further`` provides any extra columns that the table has beyond the base ``songplays`` schema.
    """
    matched = fact.match_plays_to_catalog(events, catalog)
    if songplays.is_empty():
        songplays.append(matched.distinct().withColumns(further))
    else:
        songplays.append(
            new_rows(
                matched,
                find_duplicate_candidates(
                    songplays, fact.select_matchable_plays(events)
                ),
            ).withColumns(further)
        )


def add_load(
    songplays: Table, events: DataFrame, catalog: DataFrame, load_no: int
) -> None:
    """Append a load's new plays to a ``SONGPLAYS_BY_LOAD`` table, tagging each with ``load_no``."""
    add_plays(songplays, events, catalog, load_no=F.lit(load_no))


def add_by_date(songplays: Table, events: DataFrame, catalog: DataFrame) -> None:
    """Append new and late-arriving plays to a ``SONGPLAYS_BY_DATE`` table, accessing only their date partitions."""
    add_plays(songplays, events, catalog, play_date=clock.event_date("start_time"))


def add_deliveries(
    songplays: Table,
    old: StagedFeeds,
    new: StagedFeeds,
    played_in: Callable[[DataFrame], list[date]],
) -> None:
    """Append new plays matched against the full catalog, and old plays matched against newly added tracks.

    ``played_in`` returns the delivery dates that contain plays of the given tracks. No other old events are read.
    """
    with ScratchDirectory(songplays.spark) as scratch:
        plays = fact.match_plays_to_catalog(
            new.events, old.catalog.unionByName(new.catalog)
        )
        play_keys = fact.select_matchable_plays(new.events).select(
            "user_id", "start_time"
        )
        new_tracks = scratch.store(fact.find_new_tracks(old.catalog, new.catalog))
        if not new_tracks.isEmpty():
            candidate_events = old.events.where(
                F.col("delivery_date").isin(played_in(new_tracks))
            )
            old_plays = scratch.store(
                match_plays_to_listings(candidate_events, new_tracks).select(
                    SONGPLAY_COLUMNS
                )
            )
            plays, play_keys = plays.union(old_plays), play_keys.union(
                old_plays.select(play_keys.columns)
            )
        songplays.append(
            new_rows(plays, find_duplicate_candidates(songplays, play_keys))
        )


def deliveries_playing(staging: Table, tracks: DataFrame) -> list[date]:
    """Return the delivery dates whose staged events contain a play of any of these tracks.

    The lookup index records the size of each partition it covers, and changed partitions are indexed before the
    lookup. The result is therefore correct regardless of which job loaded staging.
    """
    index = staging.warehouse.table(PLAYED_TRACKS)
    track_hash = F.xxhash64(*TRACK_KEY).alias("track")
    sizes = staging.partition_bytes()
    if changed_dates := [
        date.fromisoformat(day)
        for day, _ in sizes.items() - index.notes.get("sizes", {}).items()
    ]:
        plays = fact.select_matchable_plays(
            staging.read_partitions(changed_dates), "delivery_date"
        )
        index.append(plays.select(track_hash, "delivery_date").distinct(), sizes=sizes)
    lookup_keys = tracks.select(track_hash)
    matched = filter_by_bloom(index.read(), lookup_keys, ["track"]).join(
        lookup_keys, "track", "left_semi"
    )
    return [day for (day,) in matched.select("delivery_date").distinct().collect()]


def backfill(songplays: Table, old: StagedFeeds, late_catalog: DataFrame) -> DataFrame:
    """Backfill the fact table built from ``old`` with the songplays that only late-arriving catalog rows produce.

    Returns the added rows, each with the ``catalog_date`` of its earliest matching catalog row.
    """
    with ScratchDirectory(songplays.spark) as scratch:
        matched = scratch.store(
            match_plays_to_listings(
                old.events,
                scratch.store(fact.find_new_tracks(old.catalog, late_catalog)),
            )
        )
        min_catalog_date = F.min("catalog_date").alias("catalog_date")
        backfilled = materialize(
            new_rows(
                matched, find_duplicate_candidates(songplays, matched), min_catalog_date
            )
        )
    songplays.append(backfilled)
    return backfilled


def match_plays_to_listings(events: DataFrame, catalog_subset: DataFrame) -> DataFrame:
    """Join plays to a small subset of the catalog without shuffling all the non-matching plays."""
    plays = fact.select_matchable_plays(events)
    if is_broadcastable(catalog_subset):
        return plays.join(F.broadcast(catalog_subset), list(TRACK_KEY))
    return skew_join(
        filter_by_bloom(plays, catalog_subset, TRACK_KEY), catalog_subset, TRACK_KEY
    )


def find_duplicate_candidates(songplays: Table, plays: DataFrame) -> DataFrame:
    """Return the existing fact rows that these plays could duplicate, based on ``user_id`` and ``start_time``."""
    bounds = LoadBounds(plays, "start_time")
    partitions = bounds.weeks if songplays.spec.week_of else bounds.dates
    return bounds.narrow(songplays.read_partitions(partitions)).select(SONGPLAY_COLUMNS)
