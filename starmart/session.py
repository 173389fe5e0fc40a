"""SparkSession setup for the CLI and tests, and access to the session settings that operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS_SETTING = "spark.starmart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 50_000

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads, streams and iterative jobs rerun more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on any setting applied here."""
    builder = SparkSession.builder.appName("starmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the number of rows allowed per key in a single task, however small the rest of the table is."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, so that small jobs can use cores that a large job leaves idle.

    Waits for all actions to finish, then raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
