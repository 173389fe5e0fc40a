"""Tests for delivery retraction, user erasure and schema evolution, using synthetic rows.

The resulting star schema must match a full rebuild, even after an interrupted run.
"""

from __future__ import annotations

import json
from datetime import date

import pyarrow.parquet as pq

from starmart.functions.clock import date_to_epoch_ms
from starmart.plans import builds, etl, evolution, removals
from starmart.quality import audit
from starmart.schema import SONGPLAYS, STAGING_EVENTS, STAR_TABLES, USERS
from starmart.sources.feeds import LOG_LINES
from starmart.sources.path_map import JsonPath
from starmart.warehouse import Table, Warehouse
from tests.helpers import (
    make_catalog,
    data_file_mtimes,
    make_events,
    make_df,
    collect_sorted_rows,
    stopped_at,
)
from tests.odd_data import LOG_KEYS

BAD_DELIVERY_DATE = date(2024, 12, 9)
RECENT_MS = date_to_epoch_ms(BAD_DELIVERY_DATE)


def assert_star_equals_a_rebuild(warehouse: Warehouse) -> None:
    report_df = audit.diff_tables(
        warehouse.read(STAR_TABLES), builds.star_rows(*etl.staged_rows(warehouse))
    )
    assert report_df.where("missing_rows + surplus_rows > 0").isEmpty()


def test_interrupted_retraction_resumes_and_preserves_remaining_play_ids(
    spark, warehouse
):
    bad_delivery = {"delivery_date": BAD_DELIVERY_DATE}
    events_df = make_events(
        spark,
        {"ts": 1},
        {"ts": 1, **bad_delivery},
        {"ts": RECENT_MS, **bad_delivery},
        {"ts": 5000, "song": "Two"},
    )
    etl.append_load(
        warehouse,
        events_df,
        make_catalog(spark, {}, {"song_id": "S2", "title": "Two", **bad_delivery}),
    )
    expected_plays = collect_sorted_rows(
        warehouse.table(SONGPLAYS).read().where("start_time = 1")
    )
    with stopped_at(
        Table,
        "replace_partitions",
        after=True,
        when=lambda table, *_: table.spec == STAGING_EVENTS,
    ):
        removals.retract(warehouse, [BAD_DELIVERY_DATE])

    assert removals.retract(warehouse.reopened(), [BAD_DELIVERY_DATE]).isEmpty()
    assert [df.count() for df in etl.staged_rows(warehouse)] == [2, 1]
    assert collect_sorted_rows(warehouse.table(SONGPLAYS).read()) == expected_plays
    assert_star_equals_a_rebuild(warehouse)


def test_interrupted_erasure_resumes_and_purges_user_from_all_files(
    spark, warehouse, tmp_path
):
    events_df = make_events(
        spark,
        {"ts": 1, "location": "Home"},
        {"ts": 2, "user_id": 2},
        {"ts": RECENT_MS, "user_id": 2},
    )
    etl.append_load(warehouse, events_df, make_catalog(spark, {}))
    expected_plays = collect_sorted_rows(
        warehouse.table(SONGPLAYS).read().where("user_id = 2")
    )
    with stopped_at(Table, "replace", when=lambda table, _: table.spec == USERS):
        removals.erase_inactive(warehouse, BAD_DELIVERY_DATE)

    reopened_warehouse = Warehouse.open(
        spark, warehouse.location, f"{warehouse.database}_next"
    )
    assert collect_sorted_rows(
        removals.erase_inactive(reopened_warehouse, BAD_DELIVERY_DATE)
    ) == [(1, 1, 1, 0, 1)]
    stored_rows = [
        row
        for path in tmp_path.rglob("part-*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert {row.get("user_id") for row in stored_rows} == {None, 2} and not any(
        row.get("location") for row in stored_rows
    )
    assert (
        collect_sorted_rows(reopened_warehouse.table(SONGPLAYS).read())
        == expected_plays
        and reopened_warehouse.table(STAGING_EVENTS).read().count() == 3
    )
    assert_star_equals_a_rebuild(reopened_warehouse)


def test_added_columns_are_backfilled_once_and_populated_by_later_loads(
    spark, warehouse
):
    def make_log_lines(file_path: str, *contexts: object):
        bodies = (json.dumps({"ts": 1, "context": context}) for context in contexts)
        return make_df(
            spark,
            LOG_LINES,
            [
                {
                    "file_path": file_path,
                    "delivery_date": BAD_DELIVERY_DATE,
                    "body": body,
                }
                for body in bodies
            ],
        )

    paths = [JsonPath(key) for key in LOG_KEYS]
    new_fields = {"origin": "$['context']['page']"}
    initial_lines_df = make_log_lines(
        "old.json",
        {"page": "Home"},
        {"page": 7},
        {"page": None},
        '{"page": "inside a string"}',
    )
    etl.stage_log(warehouse, initial_lines_df, paths)
    evolution.add_log_fields(warehouse, initial_lines_df, paths, new_fields)
    mtimes_before = data_file_mtimes(warehouse.location)
    evolution.add_log_fields(warehouse, initial_lines_df, paths, new_fields)
    assert data_file_mtimes(warehouse.location) == mtimes_before

    reopened_warehouse = Warehouse.open(
        spark, warehouse.location, f"{warehouse.database}_next"
    )
    etl.stage_log(
        reopened_warehouse, make_log_lines("new.json", {"page": "Search"}), paths
    )
    origins_df = (
        reopened_warehouse.table(STAGING_EVENTS)
        .read(whole=True)
        .select("origin", "page")
    )
    assert collect_sorted_rows(origins_df) == [
        (None, None),
        (None, None),
        ("7", None),
        ("Home", None),
        ("Search", None),
    ]
