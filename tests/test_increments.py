"""Tests that incremental jobs produce the same table for in-order, out-of-order and replayed loads."""

from __future__ import annotations

from datetime import date

import pytest

from starmart.functions.clock import DAY_MS
from starmart.operators.arrivals import LoadBounds
from starmart.operators.frames import all_not_null
from starmart.plans import facts, merges, queries
from starmart.registry import plain_sql
from starmart.schema import SONGPLAYS
from starmart.sources.dataset import Dataset, split_into_loads
from tests.helpers import (
    assert_matches_sql,
    make_catalog,
    data_file_mtimes,
    make_events,
    collect_sorted_rows,
    unreadable,
)


@pytest.mark.parametrize(
    ("merge", "feed", "query"),
    [
        (merges.merge_users, "events", queries.upsert_users),
        (merges.merge_songs, "catalog", queries.upsert_songs),
        (merges.merge_level_history, "events", queries.user_level_history),
    ],
)
def test_merge_handles_out_of_order_and_replayed_deliveries(
    spark, warehouse, odd_dir, merge, feed, query
):
    earlier_df, later_df = split_into_loads(
        getattr(Dataset(spark, odd_dir), feed), date(2025, 1, 3)
    )
    for batch_df in (later_df, earlier_df, later_df):
        merged_df = merge(warehouse, batch_df).read().drop("action", "delivery_date")
    assert_matches_sql(
        merged_df,
        f"SELECT {', '.join(merged_df.columns)} FROM ({plain_sql(query)})",
        odd_dir,
    )


def test_songs_missing_required_id_are_quarantined_once(spark, warehouse):
    for _ in range(2):
        merges.merge_songs(
            warehouse, make_catalog(spark, {}, {"song_id": None}, {"artist_id": None})
        )
    quarantined_df = warehouse.table(merges.SONGS_WITHOUT_IDS).read()
    assert collect_sorted_rows(quarantined_df.select("song_id", "artist_id")) == [
        (None, "A1"),
        ("S1", None),
    ]


def test_late_event_splits_level_history_interval(spark, warehouse):
    merges.merge_level_history(
        warehouse, make_events(spark, {"ts": 10}, {"ts": 30}, {"ts": 40})
    )
    history = merges.merge_level_history(
        warehouse, make_events(spark, {"ts": 20, "level": "paid"})
    )
    assert collect_sorted_rows(history.read()) == [
        (1, 1, "free", 10, 20),
        (1, 2, "paid", 20, 30),
        (1, 3, "free", 30, None),
    ]


def test_merge_prunes_unrelated_partitions_and_is_idempotent(spark, warehouse):
    week_ms = 7 * DAY_MS
    merges.merge_level_history(
        warehouse,
        make_events(
            spark, *({"ts": ts} for ts in (0, week_ms, 5 * week_ms, 5 * week_ms + 9))
        ),
    )
    late_events_df = make_events(
        spark, {"ts": week_ms + 1, "level": "paid"}, {"ts": week_ms}
    )
    unrelated_partitions = (
        f"{warehouse.location}/level_sightings/week_start={week_start}"
        for week_start in ("1969-12-29", "1970-02-02")
    )
    with unreadable(*unrelated_partitions):
        history = merges.merge_level_history(warehouse, late_events_df)
    assert [row[2:4] for row in collect_sorted_rows(history.read())] == [
        ("free", 0),
        ("paid", week_ms + 1),
        ("free", 5 * week_ms),
    ]
    mtimes_before = data_file_mtimes(warehouse.location)
    merges.merge_level_history(warehouse, late_events_df)
    assert (
        data_file_mtimes(warehouse.location) == mtimes_before
        and warehouse.table(merges.LEVEL_SIGHTINGS).read().count() == 5
    )


def test_add_load_is_idempotent_and_assigns_increasing_ids(spark, warehouse):
    songplays = warehouse.table(facts.SONGPLAYS_BY_LOAD)
    catalog_df = make_catalog(spark, {})
    first_event = {"ts": 5000, "level": None, "session_id": None}
    for load_no, rows in (
        (1, [first_event]),
        (2, [first_event, {"ts": -1}]),
        (2, [first_event, {"ts": -1}]),
    ):
        facts.add_load(songplays, make_events(spark, *rows), catalog_df, load_no)
    assert collect_sorted_rows(
        songplays.read().select("songplay_id", "start_time", "load_no")
    ) == [(0, 5000, 1), (1, -1, 2)]


def test_backfill_is_idempotent(spark, warehouse):
    songplays = warehouse.table(SONGPLAYS)
    existing_feeds = facts.StagedFeeds(
        make_events(spark, {"ts": 1}), make_catalog(spark, {})
    )
    facts.add_plays(songplays, *existing_feeds)
    late_catalog_df = make_catalog(spark, {}, {"song_id": "S2"})
    assert [
        facts.backfill(songplays, existing_feeds, late_catalog_df).count()
        for _ in range(2)
    ] == [1, 0]
    assert collect_sorted_rows(songplays.read().select("songplay_id", "song_id")) == [
        (0, "S1"),
        (1, "S2"),
    ]


def test_late_plays_are_written_only_to_their_date_partitions(spark, warehouse):
    songplays = warehouse.table(facts.SONGPLAYS_BY_DATE)
    catalog_df = make_catalog(spark, {})
    facts.add_by_date(
        songplays, make_events(spark, {"ts": 0}, {"ts": DAY_MS}), catalog_df
    )
    mtimes_before = data_file_mtimes(songplays.location)
    facts.add_by_date(
        songplays,
        make_events(spark, {"ts": 0}, {"ts": DAY_MS + 1}, {"ts": 2 * DAY_MS}),
        catalog_df,
    )
    mtimes_after = data_file_mtimes(songplays.location)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {path.split("/")[0] for path in mtimes_after.keys() - mtimes_before} == {
        "play_date=1970-01-02",
        "play_date=1970-01-03",
    }


@pytest.mark.parametrize("max_listed_rows", [0, 50, 10**6])
def test_load_bounds_filter_keeps_all_potential_duplicates(
    spark, odd_dir, max_listed_rows
):
    events_df = Dataset(spark, odd_dir).events.where(all_not_null("user_id", "ts"))
    existing_df = events_df.select("user_id", "ts")
    incoming_df = split_into_loads(events_df, date(2024, 12, 30))[0].select(
        "user_id", "ts"
    )
    candidate_keys = set(
        LoadBounds(incoming_df, max_listed_rows=max_listed_rows)
        .narrow(existing_df)
        .collect()
    )
    incoming_keys = set(incoming_df.collect())
    assert incoming_keys <= candidate_keys < set(existing_df.collect())
    assert (candidate_keys == incoming_keys) == (max_listed_rows > incoming_df.count())
