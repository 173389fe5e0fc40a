"""Tests that streaming results match the reference SQL regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.functions.clock import DAY_MS, MINUTE_MS, date_to_epoch_ms
from starmart.schema import STAGING_EVENTS, STAGING_SONGS
from starmart.sources.feeds import LOG_LINES
from starmart.streaming import counts, ingest, live, songplays, users
from starmart.streaming.batches import StreamJob
from starmart.warehouse import Table, Warehouse
from tests.helpers import (
    Stopped,
    make_catalog,
    make_events,
    collect_sorted_rows,
    stopped_at,
)

JOBS = {
    "stream_ingest_event_log": lambda landed, static: ingest.ingest_job(
        landed.stream(LOG_LINES), static.log_paths
    ),
    "stream_songplays": lambda landed, static: songplays.songplays_job(
        landed.stream(STAGING_EVENTS), static.catalog
    ),
    "stream_match_both_feeds": lambda landed, _: songplays.two_feed_job(
        landed.stream(STAGING_EVENTS), landed.stream(STAGING_SONGS)
    ),
    "stream_user_state": lambda landed, _: users.user_state_job(
        landed.stream(STAGING_EVENTS)
    ),
    "stream_user_visits": lambda landed, _: users.visits_job(
        landed.stream(STAGING_EVENTS)
    ),
    "stream_hourly_plays": lambda landed, _: counts.hourly_plays_job(
        landed.stream(STAGING_EVENTS)
    ),
    "stream_trending_artists": lambda landed, _: counts.trending_job(
        landed.stream(STAGING_EVENTS)
    ),
}
DELIVERY_RANGES = [
    (date.min, date(2025, 1, 3)),
    (date(2025, 1, 3), date(2025, 1, 8)),
    (date(2025, 1, 8), date.max),
]
ARRIVAL_ORDERS = {"in_order": DELIVERY_RANGES, "backwards": DELIVERY_RANGES[::-1]}
MONDAY = date(2024, 12, 2)


def land_deliveries(source_dir: str, landing_dir: Path, start: date, end: date) -> None:
    """Copy deliveries dated in [start, end) to the landing directory, as one new file per table."""
    for name in ("staged_events.parquet", "staged_songs.parquet", "log_lines.parquet"):
        (landing_dir / name).mkdir(parents=True, exist_ok=True)
        in_range = (pc.field("delivery_date") >= start) & (
            pc.field("delivery_date") < end
        )
        pq.write_table(
            pq.read_table(Path(source_dir, name), filters=in_range),
            landing_dir / name / f"{start}.parquet",
        )


def fail_before_commit(job: StreamJob, warehouse: Warehouse) -> None:
    """Fail a micro-batch after its writes but before Spark commits it, so the next run replays it."""

    def apply_then_fail(*args) -> None:
        job.apply(*args)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, apply=apply_then_fail).catch_up(warehouse)


def apply_batch(make_job, warehouse: Warehouse, *events: dict) -> list[tuple]:
    """Process the events as one micro-batch and return the sorted rows of the job's result table."""
    job = make_job(make_events(warehouse.spark, *events))
    job.apply(warehouse, job.stream, 0)
    return collect_sorted_rows(job.read(warehouse))


def test_late_event_merges_two_visits_across_week_boundary(warehouse):
    midnight = date_to_epoch_ms(MONDAY)
    gap_ms = 30 * MINUTE_MS
    assert (
        len(
            apply_batch(
                users.visits_job,
                warehouse,
                {"ts": midnight - gap_ms},
                {"ts": midnight + gap_ms},
            )
        )
        == 2
    )
    visits = apply_batch(users.visits_job, warehouse, {"ts": midnight, "page": "Home"})
    assert visits == [(1, midnight - gap_ms, midnight + gap_ms, 3, 2)]


def test_play_is_marked_late_until_duplicate_with_earlier_delivery_date_arrives(
    warehouse,
):
    play = {"ts": date_to_epoch_ms(MONDAY), "length": 100}
    late_plays = counts.LATE_PLAYS
    hourly_rows = apply_batch(
        counts.hourly_plays_job,
        warehouse,
        {**play, "delivery_date": MONDAY + timedelta(3)},
    )
    assert [row[2:] for row in hourly_rows] == [(0, 0, 1)]
    assert collect_sorted_rows(
        late_plays.read(warehouse).select("song", "delivery_date")
    ) == [("Tune", MONDAY + timedelta(3))]

    hourly_rows = apply_batch(
        counts.hourly_plays_job,
        warehouse,
        {**play, "delivery_date": MONDAY + timedelta(2)},
    )
    assert [row[2:] for row in hourly_rows] == [(1, 100, 0)]
    assert collect_sorted_rows(late_plays.read(warehouse)) == []


@pytest.mark.parametrize(
    ("make_job", "written"),
    [(counts.hourly_plays_job, 1), (users.visits_job, 1), (counts.trending_job, 8)],
)
def test_late_event_updates_only_affected_rows_even_if_interrupted(
    warehouse, monkeypatch, make_job, written
):
    events = [
        {"ts": date_to_epoch_ms(MONDAY) + day * DAY_MS, "user_id": user}
        for day in range(7)
        for user in (1, 2)
    ]
    late_event = {"ts": date_to_epoch_ms(MONDAY) + 3 * DAY_MS + 1}
    rows_before = apply_batch(make_job, warehouse, *events)
    with stopped_at(
        Table, "append", when=lambda table, _: table.spec.name.endswith("ledger")
    ):
        apply_batch(make_job, warehouse, late_event, events[0])
    versioned_table = warehouse.table(
        make_job(make_events(warehouse.spark)).result.spec
    )
    assert versioned_table.read().count() == len(rows_before) + written

    monkeypatch.setattr(live, "COMPACT_EVERY", 2)
    rows_after = apply_batch(make_job, warehouse, late_event, events[0])
    assert (
        rows_after
        == apply_batch(
            make_job, Warehouse.temporary(warehouse.spark), *events, late_event
        )
        != rows_before
    )
    assert versioned_table.read().count() == len(rows_after)


def test_user_states_are_appended_and_periodically_compacted(warehouse):
    table = warehouse.table(users.USER_STATE.spec)
    row_counts = []
    for batch_id, user_ids in (
        (0, [1, 2]),
        (1, [1, 1]),
        (live.COMPACT_EVERY - 1, [1, 1, 1]),
    ):
        job = users.user_state_job(
            make_events(
                warehouse.spark, *({"ts": 1, "user_id": user} for user in user_ids)
            )
        )
        job.apply(warehouse, job.stream, batch_id)
        row_counts.append(table.read().count())
    assert row_counts == [2, 3, 2] and collect_sorted_rows(
        job.read(warehouse).select("user_id", "rows_seen")
    ) == [(1, 3), (2, 1)]


def test_known_tracks_are_deduplicated_and_pending_plays_expire_as_catalog_advances(
    spark, warehouse
):
    for day in (MONDAY, MONDAY + timedelta(14)):
        delivery = {"delivery_date": day, "ts": date_to_epoch_ms(day)}
        job = songplays.two_feed_job(
            make_events(spark, delivery),
            make_catalog(spark, delivery),
            catalog_in_order=True,
        )
        job.apply(warehouse, job.stream, 0)
    tables = warehouse.read(
        [songplays.KNOWN_TRACKS, songplays.WAITING_PLAYS, songplays.TIMELY_SONGPLAYS]
    )
    assert [df.count() for df in tables.values()] == [1, 1, 2]
