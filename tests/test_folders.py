"""Tests for reading and writing raw feed files in nested directories."""

from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starmart.session import overridden
from starmart.sources.dataset import Dataset
from starmart.sources.feeds import read_catalog
from starmart.sources.folders import read_lines, read_whole_files, write_lines
from tests.helpers import assert_same_rows, plan_of, collect_sorted_rows


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_write_and_read_lines_round_trip(spark, odd_dir, tmp_path):
    lines_df = Dataset(spark, odd_dir).log_lines.select("delivery_date", "body")
    root = str(tmp_path / "log")
    write_lines(lines_df, root)
    assert_same_rows(read_lines(spark, root).select(lines_df.columns), lines_df)


def test_delivery_date_is_parsed_from_path_relative_to_root(spark, tmp_path):
    root = tmp_path / "export 2020-01-01"
    write_file(root / "2025/02/01/deep/er/a.json", b"slashes\n")
    write_file(root / "2025/02/2025-02-02-events.json.gz", gzip.compress(b"name\r\n"))
    write_file(root / "loose.json", b"undated")
    lines_df = read_lines(spark, str(root), undated=date(2025, 3, 1)).select(
        "body", "delivery_date"
    )
    assert dict(lines_df.collect()) == {
        "slashes": date(2025, 2, 1),
        "name": date(2025, 2, 2),
        "undated": date(2025, 3, 1),
    }
    with pytest.raises(PySparkException, match="no delivery date in .*loose.json"):
        read_lines(spark, str(root)).collect()


@pytest.mark.parametrize("read", [read_lines, read_whole_files])
def test_delivery_date_filter_prunes_files(spark, tmp_path, read):
    write_file(
        tmp_path / "2025/02/01/old.json.gz",
        b"corrupted on purpose, so that opening it would fail",
    )
    write_file(tmp_path / "2025/02/02/new.json", b"{}")
    assert collect_sorted_rows(
        read(spark, str(tmp_path)).where("delivery_date != '2025-02-01'").select("body")
    ) == [("{}",)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    write_file(
        tmp_path / "2025-02-01.json", "\n".join(map(str, range(1, 501))).encode()
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_lines(
            spark, str(tmp_path / "2025-02-01.json"), numbered=True
        ).collect()
    assert sorted((row.line_no, int(row.body)) for row in lines) == [
        (line_no, line_no) for line_no in range(1, 501)
    ]


def test_multiline_catalog_file_is_read_as_one_record(spark, tmp_path):
    write_file(tmp_path / "2025-02-01/A/B é/100% one.json", b'{\n  "year": 1999\n}\n')
    write_file(tmp_path / "2025-02-01/A/empty.json", b"")
    assert collect_sorted_rows(
        read_whole_files(spark, str(tmp_path)).select("body")
    ) == [("",), ('{\n  "year": 1999\n}\n',)]


def test_read_catalog_supports_json_lines(spark, tmp_path):
    write_file(tmp_path / "2025-02-01/packed.json", b'{"year": 1}\n\n{"year": 2}\n')
    records_df = read_catalog(spark, str(tmp_path), per_line=True)
    assert collect_sorted_rows(records_df.select("body")) == [
        ('{"year": 1}',),
        ('{"year": 2}',),
    ]


def test_catalog_directory_is_scanned_without_join_or_shuffle(spark, tmp_path):
    write_file(tmp_path / "2025-02-01/one.json", b"{}")
    plan = plan_of(read_whole_files(spark, str(tmp_path)))
    assert (
        "LocalTableScan" not in plan and "Join" not in plan and "Exchange" not in plan
    )


def test_logs_skipped_data_in_hidden_paths(spark, tmp_path, caplog):
    write_file(tmp_path / "2025-02-01/seen.json", b"{}")
    write_file(tmp_path / "2025-02-01/_SUCCESS", b"")
    assert read_lines(spark, str(tmp_path)).count() == 1 and not caplog.text
    write_file(tmp_path / "_late/2025-02-01.json", b"{}\n")
    assert (
        read_lines(spark, str(tmp_path)).count() == 1
        and "3 bytes are not read" in caplog.text
    )
