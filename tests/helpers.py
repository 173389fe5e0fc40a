"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from starmart.operators.frames import local_dataframe
from starmart.registry import expand_includes
from starmart.schema import STAGING_EVENTS, STAGING_SONGS, TableSpec

INPUT_TABLES = ("staged_events", "staged_songs", "log_lines", "song_files", "log_paths")

# Settings that force even a few hundred rows through the code paths for hot keys and large tables.
LARGE_SCALE_CONF = {
    "spark.starmart.maxGroupRows": "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def large_scale_session(spark: SparkSession) -> SparkSession:
    """Create an isolated session with ``LARGE_SCALE_CONF``, for work that runs concurrently with other tests."""
    session = spark.newSession()
    for name, value in LARGE_SCALE_CONF.items():
        session.conf.set(name, value)
    return session


def row_to_tuple(spec: TableSpec, row: dict) -> tuple:
    """Convert a dict to a tuple in schema order, with nulls for missing columns."""
    values = ((field, row.get(field.name)) for field in spec.fields)
    return tuple(
        Decimal(v) if v is not None and isinstance(f.data_type, DecimalType) else v
        for f, v in values
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return local_dataframe(
        spark, [row_to_tuple(spec, row) for row in rows], spec.schema
    )


def make_events(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build staged events. Each row defaults to a free-tier play of the same song in the same session."""
    defaults = {
        "page": "NextSong",
        "user_id": 1,
        "session_id": 1,
        "level": "free",
        "artist": "Band",
        "song": "Tune",
    }
    return make_df(
        spark,
        STAGING_EVENTS,
        [{**defaults, "delivery_date": date(2024, 11, 1), **row} for row in rows],
    )


def make_catalog(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build staged song catalog rows. Each row defaults to the song used by ``make_events``."""
    defaults = {
        "artist_name": "Band",
        "title": "Tune",
        "song_id": "S1",
        "artist_id": "A1",
    }
    return make_df(
        spark,
        STAGING_SONGS,
        [{**defaults, "delivery_date": date(2024, 11, 1), **row} for row in rows],
    )


def _row_sort_key(row: Sequence) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted((tuple(row) for row in rows), key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a relative tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            (
                math.isclose(a, b, rel_tol=1e-9)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def sql_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a DuckDB query over the input tables in ``data_dir``. The query may include the library's SQL files."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_includes(query)).fetchall()


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that the result matches the query's schema and rows, and that its surrogate key, if any, has no gaps."""
    if "songplay_id" in result.columns:
        ids = sorted(row.songplay_id for row in result.select("songplay_id").collect())
        assert ids == list(range(len(ids)))
        result = result.drop("songplay_id")
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [str(duck_type).lower() for duck_type in expected.types]
        assert result.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert_same_rows(result, expected.fetchall())


def plan_of(result: DataFrame) -> str:
    """Return the initial physical plan, or the final plan if the result has been collected."""
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each Spark stage run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    attempts = (
        store.lastStageAttempt(stage)
        for stage in sorted(stage_ids)
        if tracker.getStageInfo(stage)
    )
    stages.extend(stage for stage in attempts if stage.numCompleteTasks())


def data_file_mtimes(location: str) -> dict[str, int]:
    """Return the modification time of each Parquet file under a local directory, keyed by relative path."""
    root = Path(location.removeprefix("file:"))
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("part-*.parquet")
    }


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Corrupt the Parquet files under the given local directories for the duration of the block."""
    paths = [
        path
        for folder in folders
        for path in Path(folder.removeprefix("file:")).rglob("part-*.parquet")
    ]
    contents = {path: path.read_bytes() for path in paths}
    assert len(paths) >= len(folders)
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_at(
    owner: object, step: str, after: bool = False, when: Callable = lambda *_: True
) -> Iterator[None]:
    """Inject a failure just before (or ``after``) a call to ``owner.step`` and expect the block to raise it."""
    original = getattr(owner, step)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, inject_failure)
        yield
