"""Load the fact table incrementally from a stream of events."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.arrivals import LoadBounds
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.frames import all_not_null, new_rows, union_all
from starmart.operators.skew import skew_join
from starmart.plans.facts import add_plays
from starmart.schema import (
    DATE,
    DELIVERY_DATE,
    SONGPLAY_COLUMNS,
    SONGPLAY_FIELDS,
    SONGPLAYS,
    STRING,
    Field,
    TableSpec,
)
from starmart.scratch import ScratchDirectory, cached
from starmart.star import fact
from starmart.star.log import TRACK_KEY, filter_play_events
from starmart.streaming.batches import StreamJob, read_overlapping_rows
from starmart.streaming.live import WEEK
from starmart.warehouse import Table, Warehouse

MAX_WAIT_DAYS = 7

_TRACK_FIELDS = tuple(Field(name, STRING) for name in TRACK_KEY)
_PLAY_FIELDS = tuple(
    field for field in SONGPLAY_FIELDS if field.name in fact.PLAY_COLUMNS
)
_ID_FIELDS = tuple(
    field for field in SONGPLAY_FIELDS if field.name in fact.SONG_ID_COLUMNS
)

TIMELY_SONGPLAYS = TableSpec("timely_songplays", SONGPLAY_FIELDS, week_of="start_time")
KNOWN_TRACKS = TableSpec(
    "known_tracks", (*_TRACK_FIELDS, *_ID_FIELDS, Field("catalog_date", DATE))
)
# Partitioned by delivery week, since the delivery date determines whether a play can still be matched.
WAITING_PLAYS = TableSpec(
    "waiting_plays",
    (*_TRACK_FIELDS, *_PLAY_FIELDS, DELIVERY_DATE, Field(WEEK, DATE)),
    partition_by=WEEK,
)


def songplays_job(events: DataFrame, catalog: DataFrame) -> StreamJob:
    """Build the job that matches incoming plays to a static catalogue and appends new ones to ``songplays``."""

    def process_batch(warehouse: Warehouse, batch: DataFrame, _: int) -> None:
        add_plays(warehouse.table(SONGPLAYS), batch, catalog)

    # Prune unused columns here, because a batch is computed before the handler receives it.
    required_columns = [
        name
        for name in events.columns
        if name in ("page", "ts", *TRACK_KEY, *fact.PLAY_COLUMNS)
    ]
    return StreamJob(
        SONGPLAYS, filter_play_events(events).select(required_columns), process_batch
    )


def two_feed_job(
    events: DataFrame,
    catalog: DataFrame,
    max_wait_days: int = MAX_WAIT_DAYS,
    catalog_in_order: bool = False,
) -> StreamJob:
    """Build the job that joins both streams into ``timely_songplays``, allowing tracks to lag by ``max_wait_days``.

    A native stream-stream join would keep the whole catalogue in executor state indefinitely, and all buffered plays
    of a hot key in one task. Here both sides are tables, and a batch shuffles only the rows for its own tracks. Buffered
    plays are evicted only if ``catalog_in_order`` is set; otherwise an out-of-order delivery could still match them.
    """
    plays = fact.select_matchable_plays(events, "delivery_date")
    tracks = fact.select_tracks_with_ids(catalog, "delivery_date").withColumnRenamed(
        "delivery_date", "catalog_date"
    )
    process_batch = partial(
        _process_two_feed_batch, max_wait_days=max_wait_days, forget=catalog_in_order
    )
    return StreamJob(TIMELY_SONGPLAYS, union_all([plays, tracks]), process_batch)


def _process_two_feed_batch(
    warehouse: Warehouse, batch: DataFrame, _: int, max_wait_days: int, forget: bool
) -> None:
    """Append a batch's new matches and update the state tables, evicting expired plays if ``forget`` is set.

    The state tables are written last, so a replayed batch finds the same matches. Duplicates in them add no output.
    """
    tracks_table, waiting_table, result_table = (
        warehouse.table(spec)
        for spec in (KNOWN_TRACKS, WAITING_PLAYS, TIMELY_SONGPLAYS)
    )
    with cached(batch), ScratchDirectory(warehouse.spark) as scratch:
        new_plays = batch.where(all_not_null("delivery_date")).withColumn(
            WEEK, clock.monday_of(F.col("delivery_date"))
        )
        new_plays = new_plays.select(WAITING_PLAYS.columns)
        new_tracks = scratch.store(
            _find_new_or_earlier_tracks(
                batch.where(all_not_null("catalog_date")).select(KNOWN_TRACKS.columns),
                tracks_table,
            )
        )
        min_catalog_date = new_tracks.agg(F.min("catalog_date")).first()[0]

        candidate_tracks = (
            new_tracks
            if tracks_table.is_empty()
            else new_tracks.union(
                filter_by_bloom(tracks_table.read(), new_plays, TRACK_KEY)
            )
        )
        matches = _match_within_max_wait(new_plays, candidate_tracks, max_wait_days)
        if min_catalog_date and not waiting_table.is_empty():
            waiting_plays = waiting_table.read().where(
                F.col(WEEK) >= _oldest_matchable_week(min_catalog_date, max_wait_days)
            )
            matches = matches.union(
                _match_within_max_wait(
                    filter_by_bloom(waiting_plays, new_tracks, TRACK_KEY),
                    new_tracks,
                    max_wait_days,
                )
            )
        matches = matches if result_table.is_empty() else scratch.store(matches)
        result_table.append(
            new_rows(
                matches,
                read_overlapping_rows(result_table, LoadBounds(matches, "start_time")),
            )
        )
        waiting_table.append(new_plays, regroup=False)
        if min_catalog_date:
            tracks_table.append(new_tracks)
        if forget and (max_catalog_date := batch.agg(F.max("catalog_date")).first()[0]):
            weeks = map(date.fromisoformat, waiting_table.partition_bytes())
            expired_weeks = [
                week
                for week in weeks
                if week < _oldest_matchable_week(max_catalog_date, max_wait_days)
            ]
            waiting_table.replace_partitions(
                waiting_table.read().limit(0), expired_weeks
            )


def _oldest_matchable_week(catalog_date: date, max_wait_days: int) -> date:
    """Return the earliest delivery week whose plays can still match a track delivered on ``catalog_date``."""
    cutoff_date = catalog_date - timedelta(days=max_wait_days)
    return cutoff_date - timedelta(days=cutoff_date.weekday())


def _find_new_or_earlier_tracks(tracks: DataFrame, tracks_table: Table) -> DataFrame:
    """Return tracks that are missing from ``tracks_table`` or stored there only with a later ``catalog_date``."""
    existing_tracks = filter_by_bloom(
        tracks_table.read(), tracks, ["song_id"]
    ).withColumnRenamed("catalog_date", "known_since")
    min_dates = (F.min(name).alias(name) for name in ("catalog_date", "known_since"))
    track_dates = (
        union_all([tracks, existing_tracks])
        .groupBy(*TRACK_KEY, *fact.SONG_ID_COLUMNS)
        .agg(*min_dates)
    )
    is_new_or_earlier = F.coalesce(
        F.col("catalog_date") < F.col("known_since"), all_not_null("catalog_date")
    )
    return track_dates.where(is_new_or_earlier).drop("known_since")


def _match_within_max_wait(
    plays: DataFrame, tracks: DataFrame, max_wait_days: int
) -> DataFrame:
    joined = skew_join(plays, tracks, TRACK_KEY)
    return joined.where(
        F.date_diff("catalog_date", "delivery_date") <= max_wait_days
    ).select(SONGPLAY_COLUMNS)
