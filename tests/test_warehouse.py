"""Tests for table durability across overwrites, failures and session restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart import files, scratch
from starmart.operators.frames import local_dataframe
from starmart.schema import BIGINT, DELIVERY_DATE, SONGPLAYS, Field, TableSpec
from starmart.session import run_concurrently
from starmart.warehouse import Table, Warehouse
from tests.helpers import (
    data_file_mtimes,
    make_df,
    collect_sorted_rows,
    stopped_at,
    unreadable,
)

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
UNPARTITIONED_SPEC = TableSpec("plain", (Field("n", BIGINT), DELIVERY_DATE))
PARTITIONED_SPEC = UNPARTITIONED_SPEC.variant("dated", partition_by="delivery_date")

both_layouts = pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)


def make_numbers_df(spark, *rows):
    return local_dataframe(spark, rows, UNPARTITIONED_SPEC.schema)


def reopen_in_new_database(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse location under a new database with no registered tables."""
    return Warehouse.open(
        warehouse.spark, warehouse.location, f"{warehouse.database}_next"
    )


@both_layouts
def test_new_session_can_read_replace_and_drop_existing_table(spark, warehouse, spec):
    warehouse.table(spec).append(make_numbers_df(spark, (1, MONDAY), (2, TUESDAY)))

    second_warehouse = reopen_in_new_database(warehouse)
    table = second_warehouse.table(spec)
    table.replace(table.read().where("n = 2").withColumn("n", F.col("n") * 10))
    assert collect_sorted_rows(table.read()) == [(20, TUESDAY)]
    assert table.greatest("n") == 20

    third_warehouse = reopen_in_new_database(second_warehouse)
    third_warehouse.drop(spec)
    assert collect_sorted_rows(third_warehouse.table(spec).read()) == []
    assert third_warehouse.table(spec).greatest("n") is None


@both_layouts
def test_failed_replace_preserves_existing_rows(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.append(make_numbers_df(spark, (1, MONDAY)))
    with pytest.raises(PySparkException, match="unreadable"):
        table.replace(
            table.read().withColumn("n", F.raise_error("unreadable").cast("bigint"))
        )
    assert collect_sorted_rows(warehouse.reopened().table(spec).read()) == [(1, MONDAY)]
    table.replace(make_numbers_df(spark, (2, TUESDAY)))
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY)]


@both_layouts
def test_new_session_completes_replace_interrupted_twice(spark, warehouse, spec):
    table = warehouse.table(spec)
    table.append(make_numbers_df(spark, (1, MONDAY)))
    with stopped_at(Table, "_publish_pending"):
        table.replace(make_numbers_df(spark, (2, MONDAY), (3, TUESDAY)))
    second_warehouse = reopen_in_new_database(warehouse)
    with stopped_at(files, "move", after=True):
        second_warehouse.table(spec)
    assert collect_sorted_rows(
        reopen_in_new_database(second_warehouse).table(spec).read()
    ) == [(2, MONDAY), (3, TUESDAY)]


def test_orphaned_files_from_killed_write_are_not_committed_by_next_write(
    spark, warehouse
):
    table = warehouse.table(UNPARTITIONED_SPEC)
    make_numbers_df(spark, (1, MONDAY)).write.parquet(
        f"{table.location}/_temporary/0/task_202502030000_0000_m_000009"
    )
    table.replace(make_numbers_df(spark, (2, TUESDAY)))
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY)]


def test_concurrent_appends_commit_only_their_own_rows_without_changing_session_config(
    spark, warehouse
):
    fast_table, slow_table = (
        warehouse.table(spec) for spec in (UNPARTITIONED_SPEC, PARTITIONED_SPEC)
    )
    for table in (fast_table, slow_table):
        # Skip scratch directory cleanup to simulate a killed job.
        with pytest.MonkeyPatch.context() as patch, stopped_at(
            Table, "_write", after=True
        ):
            patch.setattr(scratch.ScratchDirectory, "__exit__", lambda *_: None)
            table.append(make_numbers_df(spark, (-1, MONDAY)))
        make_numbers_df(spark, (-2, MONDAY)).write.parquet(
            f"{table.location}/_temporary/0/task_202502030000_0000_m_000009"
        )
    original_conf = dict(spark.conf.getAll)
    slow_df = spark.range(30_000_000).agg(
        F.max(F.hash("id") % 3).alias("n"), F.lit(MONDAY).alias("delivery_date")
    )
    run_concurrently(
        spark,
        lambda: fast_table.append(make_numbers_df(spark, (1, MONDAY))),
        lambda: slow_table.append(slow_df),
    )
    tables = reopen_in_new_database(warehouse).read(
        [UNPARTITIONED_SPEC, PARTITIONED_SPEC]
    )
    assert [collect_sorted_rows(df) for df in tables.values()] == [
        [(1, MONDAY)],
        [(2, MONDAY)],
    ]
    assert dict(spark.conf.getAll) == original_conf


def test_interrupted_commit_is_recovered_without_surrogate_key_gaps(spark, warehouse):
    table = warehouse.table(SONGPLAYS)
    table.append(make_df(spark, SONGPLAYS, [{"start_time": 0}]).drop("songplay_id"))
    multi_week_df = make_df(
        spark, SONGPLAYS, [{"start_time": ts} for ts in (1, 10**12, 2**62, -(2**62))]
    ).drop("songplay_id")
    with stopped_at(
        files, "move", after=True, when=lambda _, source, __: "week_start=" in source
    ):
        table.append(multi_week_df)
    recovered_table = reopen_in_new_database(warehouse).table(SONGPLAYS)
    with unreadable(recovered_table.location):
        recovered_table.append(multi_week_df)
    assert sorted(row.songplay_id for row in recovered_table.read().collect()) == list(
        range(9)
    )


@pytest.mark.parametrize(
    "after", [False, True], ids=["before_emptying", "after_emptying"]
)
def test_self_referencing_partition_overwrite_recovers_from_interruption(
    spark, warehouse, after
):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(make_numbers_df(spark, (1, MONDAY), (2, TUESDAY)))
    with stopped_at(Table, "_empty_partitions", after=after):
        table.replace_partitions(
            table.read_partitions([MONDAY]).withColumn("n", F.col("n") * 10),
            step="done",
        )
    recovered_table = reopen_in_new_database(warehouse).table(PARTITIONED_SPEC)
    assert collect_sorted_rows(recovered_table.read()) == [
        (10, MONDAY),
        (2, TUESDAY),
    ] and recovered_table.notes == {"step": "done"}


def test_only_specified_partitions_are_replaced_or_emptied(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    sunday = date(2025, 2, 2)
    table.append(make_numbers_df(spark, (0, sunday), (1, MONDAY), (2, TUESDAY)))
    table.replace_partitions(make_numbers_df(spark, (10, MONDAY)), [MONDAY, TUESDAY])
    assert collect_sorted_rows(table.read()) == [(0, sunday), (10, MONDAY)]


def test_unmanaged_directory_is_not_modified(warehouse, tmp_path):
    unmanaged_file = tmp_path / "warehouse" / UNPARTITIONED_SPEC.name / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("someone else's")
    warehouse.drop(UNPARTITIONED_SPEC)
    with pytest.raises(PySparkException, match="LOCATION_ALREADY_EXISTS"):
        warehouse.table(UNPARTITIONED_SPEC)
    assert unmanaged_file.read_text() == "someone else's"


def test_open_rejects_existing_database_name_at_different_location(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="exists already"):
        Warehouse.open(spark, str(tmp_path / "elsewhere"), warehouse.database)


def test_intermediate_tables_are_written_to_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch.ScratchDirectory(spark) as scratch_dir:
        scratch_dir.store(spark.range(3))
        assert Path(scratch_dir.folder).is_relative_to(
            checkpoint_dir
        ) and data_file_mtimes(scratch_dir.folder)
    assert not Path(scratch_dir.folder).exists()
    assert Path(checkpoint_dir).exists()
