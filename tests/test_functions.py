"""Tests for date/time, text and hashing column expressions."""

from __future__ import annotations

import unicodedata
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from starmart.functions import clock, text
from starmart.functions.hashing import fingerprint
from starmart.operators.frames import local_dataframe


def test_date_parts_match_python_datetime(spark):
    year_boundary_ms = 1735516800000
    sunday_end_ms = 1735430400999
    dst_gap_ms = 1710037800000
    timestamps = [
        -86_400_001,
        -1999,
        -999,
        0,
        999,
        year_boundary_ms,
        sunday_end_ms,
        dst_gap_ms,
        253402300799999,
    ]
    event_time_col = clock.event_time("ts")
    df = local_dataframe(spark, zip(timestamps), "ts bigint")
    for ts, *date_parts in df.select(
        "ts",
        event_time_col,
        clock.week_start("ts"),
        *clock.time_dimension_columns(event_time_col).values(),
    ).head(9):
        dt = datetime(1970, 1, 1) + timedelta(seconds=int(ts / 1000))
        week_start = dt.date() - timedelta(dt.weekday())
        iso_week = dt.isocalendar().week
        assert date_parts == [
            dt,
            week_start,
            dt.hour,
            dt.day,
            iso_week,
            str(dt.month),
            dt.year,
            dt.strftime("%w"),
        ]


def test_normalize_text_matches_python_unicodedata(spark):
    values = [
        "  Two   Words ",
        "Café",
        "CAFÉ",
        "İSTANBUL",
        "ΟΔΟΣ",
        "Å",
        "a\tb ",
        "하",
        "",
    ]
    df = local_dataframe(spark, zip([*values, None]), "value string").select(
        "value", text.normalize_text(F.col("value"))
    )
    lowercased = {
        value: unicodedata.normalize("NFC", value).lower() for value in values
    }
    expected = {
        value: " ".join(filter(None, lower.split(" ")))
        for value, lower in lowercased.items()
    }
    assert dict(df.collect()) == {**expected, None: None}


def test_fingerprint_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        (None, "x"),
        ("x", None),
        ("", "x"),
        ("x", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    fingerprints_df = local_dataframe(spark, rows * 2, "a string, b string").select(
        *fingerprint(["a", "b"]).values()
    )
    assert len(set(fingerprints_df.collect())) == len(rows)
