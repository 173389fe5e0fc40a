"""Check strict parsing of raw JSON into typed columns. All records are synthetic, some deliberately corrupted."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from starmart.operators.frames import local_dataframe
from starmart.quality.feeds import key_drift
from starmart.schema import CATALOG_FIELDS, INT, Field, text, with_decimal_places
from starmart.sources.feeds import Feeds
from starmart.sources.path_map import JsonPath
from starmart.sources.records import parse_catalog, parse_log, parse_records
from tests.odd_data import DAYS, LOG_KEYS

PATHS = [JsonPath(key) for key in LOG_KEYS]

VALID_LINES = [
    ('{"userId": "39"}', "user_id", 39),
    ('{"userId": " +39 "}', "user_id", 39),
    ('{"userId": ""}', "user_id", None),
    ('{"userId": "  "}', "user_id", None),
    ('{"userId": null}', "user_id", None),
    ('{"userid": "x"}', "user_id", None),
    ('{"extra": {"userId": "x"}}', "user_id", None),
    ("  {}  ", "user_id", None),
    ('{"ts": 9223372036854775807}', "ts", 2**63 - 1),
    ('{"status": -2147483648}', "status", -(2**31)),
    ('{"registration": 1.5409e12}', "registration", 1.5409e12),
    ('{"length": 218.93179}', "length", 219),
    ('{"length": 2.5}', "length", 3),
    ('{"length": -0.5}', "length", -1),
    ('{"length": "2.5E1"}', "length", 25),
    ('{"length": 2.49999999999999999999}', "length", 2),
    ('{"length": 999999999999999999.4}', "length", 10**18 - 1),
    ('{"length": 1e-999999999}', "length", 0),
    ('{"song": ""}', "song", ""),
    ('{"song": " a}{b "}', "song", " a}{b "),
    (r'{"song": "\"Café\" \\ 🎵"}', "song", '"Café" \\ \U0001f3b5'),
    (r'{"song": "escaped key"}', "song", "escaped key"),
    ('{"song": 1999}', "song", "1999"),
    ('{"song": true}', "song", "true"),
    (json.dumps({"song": "é" * 128}), "song", "é" * 128),
    (json.dumps({"artist": "x" * 65535, "length": 0.5}), "artist", "x" * 65535),
]

MALFORMED_LINES = [
    '{"ts": 1}{"ts": 2}',
    '{"ts": 1},{"ts": 2}',
    '{"ts": 1} trailing',
    '{"ts": 1}]',
    '{"ts": 1,}',
    '{"ts": 01}',
    '{"length": NaN}',
    '{"song": "cut',
    '{"extra": [1, }',
    "{'ts': 1}",
    '[{"ts": 1}]',
    "null",
    "7",
    '"text"',
    "plain text",
]

INVALID_VALUE_LINES = [
    ('{"ts": 1.0}', "bad_number", "ts"),
    ('{"ts": 1e3}', "bad_number", "ts"),
    ('{"ts": 9223372036854775808}', "bad_number", "ts"),
    ('{"status": 2147483648}', "bad_number", "status"),
    ('{"status": true}', "bad_number", "status"),
    ('{"status": [200]}', "bad_number", "status"),
    (r'{"status": "200\n"}', "bad_number", "status"),
    ('{"userId": "٣"}', "bad_number", "user_id"),
    ('{"length": "1d"}', "bad_number", "length"),
    ('{"length": 999999999999999999.5}', "bad_number", "length"),
    ('{"length": 1e999999999}', "bad_number", "length"),
    ('{"registration": "NaN"}', "bad_number", "registration"),
    ('{"registration": 1e999}', "bad_number", "registration"),
    ('{"gender": "é"}', "too_long", "gender"),
    ('{"level": "free "}', "too_long", "level"),
    (json.dumps({"song": "é" * 128 + "x"}), "too_long", "song"),
    ('{"userId": "x", "method": "POST"}', "too_long", "method"),
]


def make_raw_df(spark, bodies):
    return local_dataframe(
        spark, [(DAYS[0], body) for body in bodies], "delivery_date date, body string"
    )


def shortened(value) -> str:
    return str(value)[:40]


@pytest.fixture(scope="module")
def parsed(spark):
    bodies = [
        *(case[0] for case in VALID_LINES + INVALID_VALUE_LINES),
        *MALFORMED_LINES,
        "",
        "   ",
    ]
    return {
        row.body: row for row in parse_log(make_raw_df(spark, bodies), PATHS).collect()
    }


@pytest.mark.parametrize(("body", "column", "value"), VALID_LINES, ids=shortened)
def test_valid_line_parses_to_typed_value(parsed, body, column, value):
    assert (parsed[body].reason, parsed[body][column]) == (None, value)


@pytest.mark.parametrize("body", MALFORMED_LINES)
def test_line_is_malformed_unless_single_json_object(parsed, body):
    assert (parsed[body].reason, parsed[body].column_name) == ("malformed", None)


@pytest.mark.parametrize(
    ("body", "reason", "column"), INVALID_VALUE_LINES, ids=shortened
)
def test_reports_first_invalid_column(parsed, body, reason, column):
    assert (parsed[body].reason, parsed[body].column_name) == (reason, column)


def test_blank_log_line_is_skipped_but_blank_catalog_file_is_malformed(spark, parsed):
    assert not {"", "   "} & parsed.keys()
    assert [
        row.reason for row in parse_catalog(make_raw_df(spark, ["", " \n"])).collect()
    ] == ["malformed"] * 2


def test_decimal_scale_follows_schema(spark):
    bodies = [
        '{\n  "duration": 1.000005,\n  "artist_latitude": "-1.000005"\n}\n',
        '{"duration": 1e13}',
    ]
    records = parse_catalog(
        make_raw_df(spark, bodies), with_decimal_places(CATALOG_FIELDS, 5)
    )
    rows = {row.body: row for row in records.collect()}
    valid, overflow = (rows[body] for body in bodies)
    assert (valid.reason, valid.duration, valid.artist_latitude) == (
        None,
        Decimal("1.00001"),
        Decimal("-1.00001"),
    )
    assert overflow.reason == "bad_number"


def test_json_paths_support_nested_repeated_and_dotted_keys(spark):
    fields = [Field("inner", INT), text("listed"), text("dotted"), text("upper")]
    paths = [
        JsonPath.of(path) for path in ("$['a']['n']", "$['a']['l'][1]", "$.a.n", "$.A")
    ]
    raw_df = make_raw_df(
        spark, ['{"a": {"n": "5", "l": ["x", "y"]}, "a.n": "flat", "A": "other"}']
    )
    assert parse_records(raw_df, fields, paths).drop(*raw_df.columns).first() == (
        5,
        "y",
        "flat",
        "other",
        None,
        None,
    )


def test_rejects_incomplete_path_map_and_invalid_path(spark):
    with pytest.raises(ValueError, match="17 paths for 18 columns"):
        parse_log(make_raw_df(spark, ["{}"]), PATHS[1:])
    with pytest.raises(ValueError, match="not a JSON path"):
        JsonPath.of("artist")


def test_key_drift_distinguishes_types_and_counts_duplicate_keys_once(spark):
    body = r'{"ts": "1", "ts": "2", "a\"b": 1, "TS": null, "l": [], "o": {"inner": 1}, "b": false, "s": "\\"}'
    drift = key_drift(
        Feeds(make_raw_df(spark, [body, "[1]"]), PATHS, make_raw_df(spark, []))
    )
    assert {
        row.json_key: (row.json_type, row.records, row.declared)
        for row in drift.collect()
    } == {
        "ts": ("string", 1, True),
        'a"b': ("number", 1, False),
        "TS": ("null", 1, False),
        "l": ("array", 1, False),
        "o": ("object", 1, False),
        "b": ("boolean", 1, False),
        "s": ("string", 1, False),
    }
