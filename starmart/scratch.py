"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmart import files
from starmart.operators.sizing import read_in_splits

RUN_ID = uuid.uuid4().hex[:12]
BULK_COMPRESSION = "zstd"


def run_folder(spark: SparkSession) -> str:
    """The folder under ``spark.checkpoint.dir`` that holds everything this process writes for itself."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="starmart-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/starmart-{RUN_ID}"


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the run directory."""
    return f"{run_folder(spark)}/{uuid.uuid4().hex[:12]}"


def remove_run_folder(spark: SparkSession) -> None:
    """Delete this process's scratch data. Call only after all results have been consumed."""
    fs, path = files.resolve_path(spark, run_folder(spark))
    fs.delete(path, True)


class ScratchDirectory:
    """A unique directory for intermediate tables, deleted on exit when used as a context manager.

    It is placed under the run directory by default. If its files will be renamed into place, pass a ``parent``
    near the destination.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._kept = False
        self.folder = f"{parent}/{uuid.uuid4().hex}" if parent else new_folder(spark)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and return a DataFrame backed by the written files."""
        location = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(location)
        return self._spark.read.schema(rows.schema).parquet(location)

    def store_bulk(self, rows: DataFrame, *hidden_columns: str) -> DataFrame:
        """Like ``store``, with stronger compression and small read splits for tables as large as the event log."""
        location = f"{self.folder}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(location, compression=BULK_COMPRESSION)
        return read_in_splits(self._spark, rows.schema, location, *hidden_columns)

    @contextmanager
    def kept_on_failure(self) -> Iterator[None]:
        """Skip cleanup if the block raises, so that a later run can use the directory for recovery."""
        self._kept = True
        yield
        self._kept = False

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *_: object) -> None:
        if not self._kept:
            fs, path = files.resolve_path(self._spark, self.folder)
            fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back. The files remain for the rest of the run."""
    return ScratchDirectory(rows.sparkSession).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
