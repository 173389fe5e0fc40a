"""Idempotency and failure recovery tests for loads and builds, using synthetic records (some intentionally malformed)."""

from __future__ import annotations

import gzip
import json
import os
import re
from datetime import date

import pytest

from starmart.functions.clock import DAY_MS
from starmart.plans import builds, etl, inventory
from starmart.plans.colocation import ColocatedStaging
from starmart.plans.deliveries import (
    CATALOG_QUARANTINE,
    DeliveryJournal,
    stage_catalog_leniently,
    stage_deliveries,
)
from starmart.quality import audit, constraints
from starmart.schema import (
    ARTISTS,
    BIGINT,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    USERS,
    WAREHOUSE_TABLES,
    Field,
    TableSpec,
)
from starmart.sources.feeds import LOG_LINES, SONG_FILES, Feeds
from starmart.sources.folders import list_files, read_whole_files
from starmart.sources.path_map import JsonPath
from starmart.sources.records import parse_catalog
from starmart.star.dimensions import build_dimension_rows
from starmart.star.fact import songplay_rows
from starmart.warehouse import Table
from tests.helpers import (
    assert_same_rows,
    make_catalog,
    data_file_mtimes,
    make_events,
    make_df,
    plan_of,
    collect_sorted_rows,
    stopped_at,
    unreadable,
)
from tests.odd_data import LOG_KEYS

FIRST, SECOND = date(2025, 2, 1), date(2025, 2, 2)
PATHS = [JsonPath(key) for key in LOG_KEYS]


def make_play_record(delivery_date: date, ts: int, song: str = "Tune") -> dict:
    body = {"page": "NextSong", "userId": "1", "ts": ts, "artist": "Band", "song": song}
    return {"delivery_date": delivery_date, "body": json.dumps(body)}


def make_song_record(delivery_date: date, title: str) -> dict:
    body = {
        "artist_id": "A1",
        "artist_name": "Band",
        "song_id": f"S-{title}",
        "title": title,
    }
    return {"delivery_date": delivery_date, "body": json.dumps(body)}


def make_truncated_record(delivery_date: date) -> dict:
    return {"file_path": "cut.json", "delivery_date": delivery_date, "body": '{"ts": 1'}


def make_feeds(spark, log_lines: list[dict], song_files: list[dict]) -> Feeds:
    return Feeds(
        make_df(spark, LOG_LINES, log_lines),
        PATHS,
        make_df(spark, SONG_FILES, song_files),
    )


def sizes(warehouse, specs=WAREHOUSE_TABLES) -> list[int]:
    row_counts = dict(
        inventory.collect_table_metrics(
            warehouse, specs, row_count=inventory.rows
        ).collect()
    )
    return [row_counts[spec.name] for spec in specs]


def read_staged_timestamps(warehouse) -> list[int]:
    return sorted(
        row.ts for row in warehouse.reopened().table(STAGING_EVENTS).read().collect()
    )


def test_delivery_with_malformed_record_is_rejected_until_fixed(
    spark, warehouse, caplog
):
    log_lines = [
        make_play_record(FIRST, 1),
        make_play_record(FIRST, 1),
        make_play_record(SECOND, 2),
    ]
    results = etl.stage_log(
        warehouse,
        make_df(spark, LOG_LINES, [*log_lines, make_truncated_record(SECOND)]),
        PATHS,
    )
    assert [result[1:5] for result in results] == [
        (FIRST, "accepted", 2, 0),
        (SECOND, "refused", 2, 1),
    ]
    assert "refused the delivery of 2025-02-02" in caplog.text
    assert read_staged_timestamps(warehouse) == [1, 1]

    etl.stage_log(warehouse, make_df(spark, LOG_LINES, log_lines), PATHS)
    assert read_staged_timestamps(warehouse) == [1, 1, 2]


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_the_move", "after_the_move"]
)
def test_retry_after_interrupted_commit_loads_exactly_once(spark, warehouse, after):
    lines_df = make_df(
        spark, LOG_LINES, [make_play_record(FIRST, 1), make_play_record(SECOND, 2)]
    )
    with stopped_at(Table, "move_in", after=after):
        etl.stage_log(warehouse, lines_df, PATHS)
    etl.stage_log(warehouse.reopened(), lines_df, PATHS)
    assert read_staged_timestamps(warehouse) == [1, 2]


def test_daily_loads_match_full_build_after_interruption(spark, warehouse):
    log_lines = [make_play_record(FIRST, 1000), make_play_record(FIRST, 2000, "Late")]
    song_files = [make_song_record(FIRST, "Tune")]
    etl.daily_load(warehouse, make_feeds(spark, log_lines, song_files))
    initial_plays = collect_sorted_rows(warehouse.table(SONGPLAYS).read())

    feeds = make_feeds(
        spark,
        [*log_lines, make_play_record(SECOND, 1000), make_play_record(SECOND, 3000)],
        [*song_files, make_song_record(SECOND, "Late")],
    )
    with stopped_at(builds, "extend_star", after=True):
        etl.daily_load(warehouse, feeds)
    etl.daily_load(warehouse, feeds)

    events_df, catalog_df = etl.staged_rows(warehouse)
    plays = collect_sorted_rows(warehouse.table(SONGPLAYS).read())
    assert [row[0] for row in plays] == [0, 1, 2] and plays[:1] == initial_plays
    assert_same_rows([row[1:] for row in plays], songplay_rows(events_df, catalog_df))
    for spec, expected_df in build_dimension_rows(events_df, catalog_df).items():
        assert_same_rows(warehouse.table(spec).read(), expected_df)

    mtimes_before = data_file_mtimes(warehouse.location)
    assert etl.daily_load(warehouse, feeds) == []
    assert data_file_mtimes(warehouse.location) == mtimes_before


def test_stages_new_files_once_without_rereading_loaded_files(
    spark, warehouse, tmp_path, caplog
):
    def write_song_file(name: str, content: bytes, mtime: int) -> None:
        (tmp_path / "songs" / name).write_bytes(content)
        os.utime(tmp_path / "songs" / name, (mtime, mtime))

    def stage_and_read_titles(default_date: date) -> list[str]:
        root = str(tmp_path / "songs")
        staging = warehouse.table(STAGING_SONGS)
        files = list_files(spark, root, default_date)
        records_df = read_whole_files(spark, root, default_date)
        stage_deliveries(
            staging, DeliveryJournal(warehouse), records_df, parse_catalog, files
        )
        return sorted(row.title for row in staging.read().collect())

    (tmp_path / "songs").mkdir()
    write_song_file("a.json.gz", gzip.compress(b'{"title": "A"}'), 1000)
    write_song_file("b.json", b'{"title": "B"}', 3000)
    assert stage_and_read_titles(FIRST) == ["A", "B"]

    write_song_file(
        "a.json.gz", b"corrupted on purpose, so that opening it would fail", 1000
    )
    write_song_file("c.json", b'{"title": "C"}', 2000)
    write_song_file("empty.json", b"", 500)
    assert (
        stage_and_read_titles(FIRST) == ["A", "B"]
        and "empty.json has 1 bad records" in caplog.text
    )
    write_song_file("empty.json", b'{"title": "D"}', 4000)
    assert (
        stage_and_read_titles(FIRST)
        == stage_and_read_titles(SECOND)
        == ["A", "B", "C", "D"]
    )


def test_daily_load_prunes_unrelated_partitions(spark, warehouse):
    week_ms, third_date = 7 * DAY_MS, date(2025, 2, 3)
    log_lines = [
        make_play_record(FIRST, 10 * week_ms),
        make_play_record(SECOND, 20 * week_ms, "Late"),
    ]
    etl.daily_load(
        warehouse, make_feeds(spark, log_lines, [make_song_record(FIRST, "Tune")])
    )
    unrelated_partitions = [
        f"{warehouse.location}/{table}/week_start=1970-03-09"
        for table in ("songplays", "time")
    ]
    with unreadable(
        *unrelated_partitions,
        f"{warehouse.location}/staging_events/delivery_date={FIRST}",
    ):
        etl.daily_load(
            warehouse,
            make_feeds(
                spark,
                [make_play_record(third_date, 30 * week_ms)],
                [make_song_record(third_date, "Late")],
            ),
        )
    assert sizes(warehouse, STAR_TABLES) == [3, 1, 2, 1, 3]


def test_dimension_is_filtered_to_incoming_keys_before_shuffle(spark, warehouse):
    users = warehouse.table(USERS)
    users.append(
        make_df(spark, USERS, [{"user_id": user_id} for user_id in range(100)])
    )
    missing_df = builds.missing_rows(
        users, make_df(spark, USERS, [{"user_id": 5}, {"user_id": 5, "level": "paid"}])
    )
    assert re.search(
        r"BroadcastHashJoin .* LeftSemi.*\n.*FileScan parquet \S*users",
        plan_of(missing_df),
    )
    assert collect_sorted_rows(missing_df) == [(5, None, None, None, "paid")]


def test_colocated_loads_preserve_layout_and_join_without_shuffling_staging(
    spark, warehouse, as_if_huge
):
    log_lines = [make_play_record(FIRST, ts) for ts in range(60)] + [
        make_play_record(FIRST, 0, "Late")
    ]
    song_files = [make_song_record(FIRST, "Tune")]
    with stopped_at(Table, "move_in"):
        etl.colocated_load(
            ColocatedStaging(warehouse, 4), make_feeds(spark, log_lines, song_files)
        )
    staging = ColocatedStaging(warehouse.reopened(), 4)
    etl.colocated_load(
        staging,
        make_feeds(
            spark,
            [*log_lines, make_play_record(SECOND, 99)],
            [*song_files, make_song_record(SECOND, "Late")],
        ),
    )

    assert [df.count() for df in staging.rows()] == [62, 2] and sizes(
        warehouse, [SONGPLAYS]
    ) == [62]
    assert (
        staging.events.read().where("song = 'Tune'").select("shard").distinct().count()
        > 1
    )
    with staging.songplay_rows() as songplays_df:
        assert (
            "Exchange" not in plan_of(songplays_df).partition("SortMergeJoin")[2] != ""
        )


def test_resume_keeps_completed_tables_and_discards_partial_write(spark, warehouse):
    events_df = make_events(spark, {"ts": 1000}, {"ts": 2000})
    catalog_df = make_catalog(spark, {})
    assert builds.refresh(warehouse, events_df, catalog_df, stop_after="users") == [
        "songplays",
        "users",
    ]
    mtimes_before = [
        data_file_mtimes(warehouse.table(spec).location) for spec in (SONGPLAYS, USERS)
    ]
    warehouse.table(SONGS).append(make_df(spark, SONGS, [{"song_id": "half-written"}]))

    assert builds.resume(warehouse.reopened(), events_df, catalog_df) == [
        "songs",
        "artists",
        "time",
    ]
    assert builds.resume(warehouse.reopened(), events_df, catalog_df) == []
    assert [
        data_file_mtimes(warehouse.table(spec).location) for spec in (SONGPLAYS, USERS)
    ] == mtimes_before
    assert sizes(warehouse, STAR_TABLES) == [2, 1, 1, 1, 2]


def test_failed_write_aborts_build_and_keeps_earlier_commits(spark, warehouse):
    feeds = make_feeds(
        spark, [make_play_record(FIRST, 1000)], [make_song_record(FIRST, "Tune")]
    )
    with stopped_at(Table, "replace", when=lambda table, _: table.spec == ARTISTS):
        etl.full_load(warehouse, feeds)
    assert sizes(warehouse) == [1, 1, 1, 1, 1, 0, 0]


def test_audit_detects_duplicate_and_missing_rows(spark, warehouse):
    play = {"ts": 1000, "level": None}
    catalog_df = make_catalog(spark, {})
    for _ in range(2):
        builds.append_star(warehouse, make_events(spark, play), catalog_df)
    expected_tables = builds.star_rows(
        make_events(spark, play, {"ts": 1001}), catalog_df
    )
    report_df = audit.diff_tables(warehouse.read(STAR_TABLES), expected_tables)
    duplicate_only_diffs = [(name, 2, 0, 1) for name in ("songs", "artists", "time")]
    assert_same_rows(
        report_df, [("songplays", 2, 1, 1), ("users", 2, 1, 1), *duplicate_only_diffs]
    )


def test_reset_empties_only_staging_and_star_tables(spark, warehouse):
    unrelated_table = warehouse.table(TableSpec("other", (Field("id", BIGINT),)))
    unrelated_table.append(spark.range(3))
    etl.append_load(
        warehouse,
        make_events(spark, {"ts": 1000}, {"user_id": None}),
        make_catalog(spark, {}, {}),
    )
    for _ in range(2):
        assert etl.reset(warehouse) == []
        expected_columns = [
            (spec.name, column_no, field.name, field.data_type.simpleString(), 0)
            for spec in WAREHOUSE_TABLES
            for column_no, field in enumerate(spec.fields, start=1)
        ]
        assert_same_rows(
            inventory.describe_tables(warehouse, WAREHOUSE_TABLES), expected_columns
        )
    assert unrelated_table.read().count() == 3


def test_reset_reports_failed_step_and_continues(spark, warehouse, tmp_path):
    (tmp_path / "warehouse" / "users").mkdir()
    (tmp_path / "warehouse" / "users" / "in the way.txt").touch()
    assert etl.reset(warehouse) == ["create users"]
    assert spark.catalog.tableExists(f"{warehouse.database}.time")


def test_lenient_load_stages_or_quarantines_every_file(spark, warehouse):
    staging = stage_catalog_leniently(
        warehouse,
        make_df(
            spark,
            SONG_FILES,
            [make_song_record(FIRST, "Tune"), make_truncated_record(FIRST)],
        ),
    )
    assert collect_sorted_rows(staging.read().select("title")) == [("Tune",)]
    assert collect_sorted_rows(warehouse.table(CATALOG_QUARANTINE).read()) == [
        ("cut.json", FIRST, "malformed", None, '{"ts": 1')
    ]


@pytest.mark.parametrize(
    ("check", "broken"),
    [
        (constraints.null_counts, {"song_id": "S2"}),
        (constraints.repeated_keys, {"song_id": "S1", "artist_id": "A1", "year": 1999}),
        (
            lambda tables, enforce: constraints.find_orphans(tables, tables, enforce),
            {"song_id": "S2", "artist_id": "a1"},
        ),
    ],
    ids=["required", "primary", "foreign"],
)
def test_enforced_constraint_raises_only_when_violated(spark, check, broken):
    artists_df = make_df(spark, ARTISTS, [{"artist_id": "A1"}])
    valid_song = {"song_id": "S1", "artist_id": "A1"}
    check(
        {ARTISTS: artists_df, SONGS: make_df(spark, SONGS, [valid_song])}, enforce=True
    )
    with pytest.raises(constraints.ConstraintViolation):
        check(
            {ARTISTS: artists_df, SONGS: make_df(spark, SONGS, [valid_song, broken])},
            enforce=True,
        )
