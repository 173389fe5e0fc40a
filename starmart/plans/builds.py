"""Full refresh, append and incremental writes of the five star schema tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.frames import new_rows
from starmart.operators.sizing import task_count
from starmart.plans.facts import StagedFeeds, add_deliveries, deliveries_playing
from starmart.schema import (
    INT,
    SONGPLAYS,
    STAGING_EVENTS,
    STRING,
    TIME,
    Field,
    TableSpec,
)
from starmart.scratch import cached
from starmart.session import run_concurrently
from starmart.star import fact
from starmart.star.dimensions import build_dimension_rows
from starmart.star.log import filter_play_events
from starmart.warehouse import Table, Warehouse, partition_week

# One row when a build starts (with a null table name) and one for each table that it has committed.
BUILD_JOURNAL = TableSpec(
    "build_journal",
    (Field("build_no", INT), Field("run_no", INT), Field("table_name", STRING)),
)

_MAX_FILES_PER_TASK = 64


@dataclass(frozen=True)
class _BuildRun:
    """One attempt at a build, and the tables that the build has finished so far."""

    build_no: int
    run_no: int
    finished: frozenset[str] = frozenset()


def star_rows(events: DataFrame, catalog: DataFrame) -> dict[TableSpec, DataFrame]:
    """Return the DataFrames of all five tables in build order. The fact rows have no surrogate key yet."""
    return {
        SONGPLAYS: fact.songplay_rows(events, catalog),
        **build_dimension_rows(events, catalog),
    }


def refresh(
    warehouse: Warehouse,
    events: DataFrame,
    catalog: DataFrame,
    stop_after: str | None = None,
) -> list[str]:
    """Start a new build that overwrites each star schema table in its own commit. Returns the tables written.

    A failed write aborts the run and leaves earlier commits in place; ``stop_after`` stops it deliberately after
    the named table. In both cases ``resume`` completes the build.
    """
    return store_star(warehouse, star_rows(events, catalog), stop_after, events)


def store_star(
    warehouse: Warehouse,
    star_tables: dict[TableSpec, DataFrame],
    stop_after: str | None = None,
    events: DataFrame | None = None,
) -> list[str]:
    """Like ``refresh``, but takes the five tables' DataFrames. Passing their source ``events`` can avoid a shuffle."""
    journal = warehouse.table(BUILD_JOURNAL)
    run = _BuildRun(_latest_run(journal).build_no + 1, 1)
    journal.append_values([(run.build_no, run.run_no, None)])
    return _write_star(journal, run, star_tables, events, stop_after)


def resume(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> list[str]:
    """Resume the latest build from its journal. Returns the tables written.

    Finished tables are skipped. Unfinished tables are overwritten, which discards any partial write.
    """
    journal = warehouse.table(BUILD_JOURNAL)
    latest = _latest_run(journal)
    if not latest.build_no:
        return refresh(warehouse, events, catalog)
    run = _BuildRun(latest.build_no, latest.run_no + 1, latest.finished)
    return _write_star(journal, run, star_rows(events, catalog), events)


def append_star(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Append all star schema rows built from these staged rows, even if already stored. Fact keys keep incrementing."""
    star_tables = star_rows(events, catalog)
    skip_repartition = _tables_skipping_repartition(events)
    appends = (
        partial(warehouse.table(spec).append, rows, spec not in skip_repartition)
        for spec, rows in star_tables.items()
    )
    run_concurrently(warehouse.spark, *appends)


def extend_star(warehouse: Warehouse, old: StagedFeeds, new: StagedFeeds) -> None:
    """Incrementally update the star schema from newly staged rows, giving the same result as a full build."""
    find_delivery_dates = partial(deliveries_playing, warehouse.table(STAGING_EVENTS))
    run_concurrently(
        warehouse.spark,
        partial(
            add_deliveries, warehouse.table(SONGPLAYS), old, new, find_delivery_dates
        ),
        *(
            partial(_append_missing, warehouse.table(spec), rows)
            for spec, rows in build_dimension_rows(*new).items()
        ),
    )


def missing_rows(dimension: Table, rows: DataFrame) -> DataFrame:
    """Return the rows not yet in the dimension. A Bloom filter on the key prunes existing rows before the shuffle."""
    key = dimension.spec.key
    if dimension.spec != TIME:
        return new_rows(rows, filter_by_bloom(dimension.read(), rows, [key]))
    # All other columns are derived from the timestamp key, and only these timestamps' partitions can hold a match.
    existing_keys = dimension.read_partitions(dimension.weeks_of(rows)).select(key)
    return new_rows(
        rows.select(key), filter_by_bloom(existing_keys, rows, [key])
    ).withColumns(clock.time_dimension_columns(F.col(key)))


def _append_missing(dimension: Table, rows: DataFrame) -> None:
    with cached(rows):
        dimension.append(
            rows if dimension.is_empty() else missing_rows(dimension, rows)
        )


def _latest_run(journal: Table) -> _BuildRun:
    """Return the latest run recorded in the journal, or build 0 if the journal is empty."""
    entries = [] if journal.is_empty() else journal.read().collect()
    build_no, run_no = max(
        ((entry.build_no, entry.run_no) for entry in entries), default=(0, 0)
    )
    return _BuildRun(
        build_no,
        run_no,
        frozenset(entry.table_name for entry in entries if entry.build_no == build_no),
    )


def _tables_skipping_repartition(events: DataFrame | None) -> list[TableSpec]:
    """Return the tables that can skip repartitioning by week: the fact table, unless too many small files result."""
    if (
        events is None
        or (num_tasks := task_count(events.sparkSession, events.count())) <= 1
    ):
        return []
    num_tasks = max(num_tasks, events.sparkSession.sparkContext.defaultParallelism)
    plays = filter_play_events(events).select(F.col("ts").alias("start_time"))
    # Safe to collect: there is only one row per calendar week.
    weekly_counts = [
        count for _, count in plays.groupBy(partition_week(SONGPLAYS)).count().collect()
    ]
    num_files = sum(min(num_tasks, count) for count in weekly_counts)
    return (
        [SONGPLAYS]
        if num_files
        <= _MAX_FILES_PER_TASK * task_count(events.sparkSession, sum(weekly_counts))
        else []
    )


def _write_star(
    journal: Table,
    run: _BuildRun,
    star_tables: dict[TableSpec, DataFrame],
    events: DataFrame | None,
    stop_after: str | None = None,
) -> list[str]:
    written = []
    skip_repartition = _tables_skipping_repartition(events)
    for spec, rows in star_tables.items():
        if spec.name not in run.finished:
            journal.warehouse.table(spec).replace(
                rows, regroup=spec not in skip_repartition
            )
            journal.append_values([(run.build_no, run.run_no, spec.name)])
            written.append(spec.name)
        if spec.name == stop_after:
            break
    return written
