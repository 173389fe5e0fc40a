"""End-to-end CLI tests, from loading synthetic JSON files to querying the warehouse."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.cli import main
from tests.odd_data import LOG_KEYS


def write_delivery(
    root: Path, date_path: str, plays: dict[int, str], title: str
) -> None:
    event_defaults = {
        "page": "NextSong",
        "userId": "7",
        "level": "free",
        "artist": "Band",
    }
    song_record = {
        "artist_id": "A1",
        "artist_name": "Band",
        "song_id": f"S-{title}",
        "title": title,
    }
    contents = {
        "log": "\n".join(
            json.dumps({**event_defaults, "ts": ts, "song": song})
            for ts, song in plays.items()
        ),
        "catalog": json.dumps(song_record, indent=2),
    }
    for feed, content in contents.items():
        (root / feed / date_path).mkdir(parents=True)
        (root / feed / date_path / "part.json").write_text(content)


@pytest.fixture
def job(spark, tmp_path):
    """Provide a callable that runs a CLI job with a config file and returns its exit code."""
    (tmp_path / "paths.json").write_text(
        json.dumps({"jsonpaths": [f"$['{key}']" for key in LOG_KEYS]})
    )
    locations = {
        "warehouse": "warehouse",
        "log": "log",
        "catalog": "catalog",
        "path_map": "paths.json",
    }
    config_path = tmp_path / "jobs.toml"
    config_path.write_text(
        "\n".join(
            f'{name} = "{tmp_path / location}"' for name, location in locations.items()
        )
    )
    write_delivery(tmp_path, "2025/02/01", {1000: "Tune", 2000: "Late"}, "Tune")
    return lambda *args: main([*args, "--config", str(config_path)])


def read_stored_column(root: Path, table: str, column: str) -> list:
    return sorted(pq.read_table(root / "warehouse" / table)[column].to_pylist())


def test_warehouse_lifecycle_end_to_end(job, tmp_path):
    assert job("etl") == 0
    assert read_stored_column(tmp_path, "songplays", "start_time") == [1000]

    write_delivery(tmp_path, "2025/02/02", {1000: "Tune", 3000: "Tune"}, "Late")
    assert job("daily") == 0
    assert read_stored_column(tmp_path, "songplays", "start_time") == [1000, 2000, 3000]
    assert (
        job("check", "--enforce", "required", "primary", "foreign") == job("audit") == 0
    )

    assert job("merge") == job("stream", "user-state") == 0
    assert (
        read_stored_column(tmp_path, "current_users", "last_ts")
        == read_stored_column(tmp_path, "user_state", "last_ts")
        == [3000]
    )

    assert job("query", "weekly_song_chart", "--output", str(tmp_path / "chart")) == 0
    chart = pq.read_table(tmp_path / "chart").sort_by("place")
    assert chart["song_id"].to_pylist() == ["S-Tune", "S-Late"]
    assert (
        job(
            "sql",
            "SELECT DISTINCT weekday FROM time",
            "--output",
            str(tmp_path / "days"),
        )
        == 0
    )
    assert pq.read_table(tmp_path / "days").to_pydict() == {"weekday": ["4"]}

    assert job("reset") == 0
    assert not list((tmp_path / "warehouse" / "songplays").rglob("*.parquet"))


def test_duplicate_append_fails_audit_until_star_schema_is_rebuilt(job, odd_dir):
    assert (
        job("append", "--staging", odd_dir) == job("append", "--staging", odd_dir) == 0
    )
    assert job("audit") == 1
    assert (
        job("refresh")
        == job("resume")
        == job("backfill", "--since", "2025-01-01")
        == job("audit")
        == 0
    )


def test_malformed_line_is_reported_quarantined_and_excluded_from_stream(
    job, tmp_path, capsys
):
    # The second line is intentionally truncated.
    (tmp_path / "log/2025/02/01/cut.json").write_text('{"ts": 5}\n{"ts": 6')
    assert job("validate") == job("quarantine") == job("ingest") == 0
    assert "false|" in capsys.readouterr().out
    assert read_stored_column(tmp_path, "log_quarantine", "line_no") == [2]
    assert read_stored_column(tmp_path, "staging_events", "ts") == [5, 1000, 2000]
    assert read_stored_column(tmp_path, "streamed_quarantine", "body") == ['{"ts": 6']
    assert read_stored_column(tmp_path, "streamed_quarantine", "line_no") == [2]


def test_raw_files_stream_through_staging_into_fact_table(job, tmp_path):
    assert job("etl") == 0
    write_delivery(tmp_path, "2025/02/02", {1000: "Tune", 3000: "Tune"}, "Late")
    assert job("ingest") == job("stream", "songplays") == 0
    songplays = pq.read_table(tmp_path / "warehouse" / "songplays").sort_by(
        "songplay_id"
    )
    assert songplays.select(["songplay_id", "start_time"]).to_pydict() == {
        "songplay_id": [0, 1],
        "start_time": [1000, 3000],
    }

    assert job("daily") == job("audit") == 0
    streamed_events = pq.read_table(
        tmp_path / "warehouse/staging_events/delivery_date=2025-02-02"
    ).sort_by("line_no")
    assert (
        streamed_events["line_no"].to_pylist() == [1, 2]
        and streamed_events["file_path"].null_count == 0
    )
    assert read_stored_column(tmp_path, "staging_events", "ts") == [
        1000,
        1000,
        2000,
        3000,
    ]


def test_undated_feeds_support_reload_schema_evolution_and_erasure(job, tmp_path):
    (tmp_path / "log/loose.json").write_text('{"ts": 7, "userId": 7, "appBuild": 412}')
    assert job("reload") == job("widen", "--field", "app_build", "$.appBuild") == 0
    assert job("erase", "--inactive-since", "2025-01-01") == 0
    events = pq.read_table(tmp_path / "warehouse" / "staging_events").sort_by("ts")
    assert events["user_id"].null_count == 3 and events["app_build"].to_pylist() == [
        "412",
        None,
        None,
    ]


def test_reports_missing_or_unknown_config_key(spark, tmp_path, caplog):
    (tmp_path / "jobs.toml").write_text('wherehouse = "x"')
    assert (
        main(["refresh"])
        == main(["refresh", "--config", str(tmp_path / "jobs.toml")])
        == 1
    )
    assert "needs the setting warehouse" in caplog.text and "wherehouse" in caplog.text
