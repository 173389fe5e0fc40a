"""Small synthetic input tables with a high proportion of edge cases.

The data contains many nulls, duplicates and ties, and is skewed: one session, one track and one day each
account for about a third of the events. Timestamps cover second, visit, day, week and year boundaries,
as well as times before the Unix epoch.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.functions.clock import DAY_MS, EPOCH, MINUTE_MS, date_to_epoch_ms
from starmart.schema import (
    CATALOG_COLUMNS,
    LOG_COLUMNS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TableSpec,
)
from starmart.sources.feeds import LOG_LINES, SONG_FILES
from tests.helpers import row_to_tuple

NAMES = [
    "Band",
    "band",
    "Bänd",
    "Bänd",
    "",
    "The  Duo",
    "Trio feat. Band",
    "Ａ Act",
    "\U0001f3b5",
    "x" * 300,
]
TITLES = [
    "Tune",
    "Tuen",
    " tune ",
    "Tunes",
    "Café",
    "Café",
    "",
    "a",
    "Long Way Home",
    "Long Way Hom",
    "Ода",
]
PAGES = ["NextSong"] * 9 + [
    "Home",
    "Upgrade",
    "Submit Upgrade",
    "nextsong",
    "NextSong ",
    "",
]
AGENTS = [
    "App/1 (Phone; X)",
    '"App/2 (Phone)"',
    " Web /3 ( TV",
    "",
    "plain",
    "/ ()",
    "A (b/c) (d)",
]
DAYS = [date(2024, 11, 30) + timedelta(days) for days in (0, 2, 9, *range(28, 39))]
OFFSETS_MS = [
    -30 * MINUTE_MS,
    -1,
    0,
    1,
    999,
    30 * MINUTE_MS,
    60 * MINUTE_MS + 1,
    360 * MINUTE_MS,
]

LOG_KEYS = [
    head + "".join(map(str.title, rest))
    for head, *rest in (column.split("_") for column in LOG_COLUMNS)
]


def _with_nulls(rng: Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _random_event(rng: Random) -> dict:
    is_hot_session, is_hot_track, is_hot_day = (rng.random() < 0.35 for _ in range(3))
    day = DAYS[5] if is_hot_day else rng.choice(DAYS)
    offset_ms = (
        rng.choice(OFFSETS_MS)
        if rng.random() < 0.5
        else rng.randrange(0, DAY_MS, 50_000)
    )
    ts = (
        rng.randint(-2100, 1100)
        if rng.random() < 0.03
        else date_to_epoch_ms(day) + offset_ms
    )
    user_id = 1 if is_hot_session else rng.randint(1, 25)
    row = {
        "artist": "Band" if is_hot_track else rng.choice(NAMES),
        "auth": "Logged In",
        "first_name": rng.choice(["Ann", "ann", ""]),
        "gender": rng.choice("FMx"),
        "item_in_session": rng.choice(
            [rng.randint(-3, 40)] * 30 + [2**31 - 1, -(2**31)]
        ),
        "last_name": rng.choice(["Lee", "Ørn"]),
        "length": rng.choice([0, 100, 100, 101, 150, 200, 250, -5]),
        "level": rng.choice(["free", "free", "paid", "paid", "Paid"]),
        "location": rng.choice(["Here", "Here", "There", "here", ""]),
        "method": "PUT",
        "page": rng.choice(PAGES),
        "registration": rng.choice(
            [-1.0, 5e12, float(date_to_epoch_ms(DAYS[user_id % 7])) - user_id % 2 / 2]
        ),
        "session_id": 1 if is_hot_session else rng.randint(1, 6),
        "song": "Tune" if is_hot_track else rng.choice(TITLES),
        "status": rng.choice(
            [200, 200, 399, 400, 500] if offset_ms == 0 else [200] * 30 + [404]
        ),
        "ts": ts,
        "user_agent": rng.choice(AGENTS),
        "user_id": user_id,
    }
    base_date = max(DAYS[0], EPOCH + timedelta(milliseconds=ts))
    return {
        **_with_nulls(rng, row),
        "delivery_date": base_date + timedelta(rng.choice([0, 0, 1, 2, 3, 9])),
    }


def _random_song(rng: Random) -> dict:
    name_index = rng.randrange(len(NAMES) - 1)
    row = {
        "num_songs": 1,
        "artist_id": f"A{name_index * 2 + rng.choice([0] * 9 + [1] * 9 + [2])}",
        "artist_latitude": rng.choice([-90, -3, 0, 9, 90, 91]),
        "artist_longitude": rng.choice([-181, -180, -10, 15, 180]),
        "artist_location": rng.choice(["", "Town", "town"]),
        "artist_name": [*NAMES[:3], *NAMES[4:]][name_index],
        "song_id": f"S{rng.randint(1, 60)}",
        "title": rng.choice(TITLES[::2]),
        "duration": rng.choice([0, 50, 100, 150, 150, 200, 300]),
        "year": rng.choice([0, -1, 1999, 2000, 2009]),
    }
    return {
        **_with_nulls(rng, row),
        "delivery_date": rng.choice(DAYS) + timedelta(rng.choice([0, 7, 8])),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 8) if rows else []
    delays = (timedelta(rng.choice([0, 4, 40])) for _ in duplicates)
    return rows + [
        {**row, "delivery_date": row["delivery_date"] + delay}
        for row, delay in zip(duplicates, delays)
    ]


def _make_raw_bodies(
    rng: Random, records: list[dict], numeric_key: str, varchar_key: str
) -> list[tuple[date, str]]:
    """Return (date, body) pairs for two valid deliveries (one on an already staged date) and one with corrupt records."""
    valid_entries = [
        (rng.choice([DAYS[-1], date(2025, 2, 1), date(2025, 2, 2)]), json.dumps(record))
        for record in records
    ]
    corrupt_bodies = [
        '{"a": 1}{"a": 2}',
        "[{}]",
        '{"cut',
        json.dumps({numeric_key: "7x"}),
        json.dumps({varchar_key: "é" * 129}),
    ]
    return valid_entries + [
        (date(2025, 2, 2), body) for body in corrupt_bodies if records
    ]


def write_table(path: Path, spec: TableSpec, rows: list[dict]) -> None:
    records = [dict(zip(spec.columns, row_to_tuple(spec, row))) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spec.schema)), path)


def make_staged_rows(size: int = 1500, seed: int = 0) -> tuple[list[dict], list[dict]]:
    rng = Random(seed)
    events = _with_duplicates(rng, [_random_event(rng) for _ in range(size)])
    return events, _with_duplicates(rng, [_random_song(rng) for _ in range(size // 16)])


def write_tables(output_dir: Path, size: int = 1500, seed: int = 0) -> str:
    """Write all five input tables as Parquet, splitting each staging table into several part files."""
    events, catalog = make_staged_rows(size, seed)
    for name, spec, rows in (
        ("staged_events", STAGING_EVENTS, events),
        ("staged_songs", STAGING_SONGS, catalog),
    ):
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            write_table(
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
                spec,
                rows[part::3],
            )

    rng = Random(seed + 1)
    log_records = [
        dict(zip(LOG_KEYS, _random_event(rng).values())) for _ in range(size // 8)
    ]
    blank_lines = [(date(2025, 2, 1), " "), (date(2025, 2, 3), "")] if size else []
    lines = _make_raw_bodies(rng, log_records, "userId", "page") + blank_lines
    song_records = [
        dict(zip(CATALOG_COLUMNS, _random_song(rng).values()))
        for _ in range(size // 50)
    ]
    for spec, bodies in (
        (LOG_LINES, lines),
        (SONG_FILES, _make_raw_bodies(rng, song_records, "year", "title")),
    ):
        rows = [
            {
                "file_path": f"f{file_no}",
                "line_no": 1,
                "delivery_date": day,
                "body": body,
            }
            for file_no, (day, body) in enumerate(bodies)
        ]
        write_table(output_dir / f"{spec.name}.parquet", spec, rows)

    paths = [
        {"column_no": column_no, "json_path": f"$.{key}"}
        for column_no, key in enumerate(LOG_KEYS, start=1)
    ]
    pq.write_table(pa.Table.from_pylist(paths[::-1]), output_dir / "log_paths.parquet")
    return str(output_dir)
