"""An LSM-style keyed table stored as levels of sorted runs, each a bucketed Parquet table.

Each batch adds a run at level 0, and ``fanout`` runs at one level are compacted into one run at the next. After n
batches there are O(log n) runs, and each row has been rewritten O(log n) times. Because runs are bucketed and sorted
by key, joining a batch to them is a sort-merge join that shuffles only the batch.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import files
from starmart.operators.frames import union_all
from starmart.session import shuffle_partitions
from starmart.warehouse import sql_string_literal

_COMMITS_DIR = "receipts"


@dataclass(frozen=True)
class Run:
    """Metadata for the run covering batches ``first`` to ``last``. ``name`` is both its directory and table name."""

    name: str
    first: int
    last: int
    level: int
    buckets: int
    columns: str


class SortedRuns:
    """A single-writer store of sorted runs in a directory. ``merge_exprs`` aggregate rows that share a key across runs.

    A run becomes visible once its commit file is written, so a killed job leaves the existing runs intact. When used
    as a context manager, it drops the runs' tables from the catalog on exit but keeps their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        keys: Sequence[str],
        merge_exprs: Sequence[Column],
        fanout: int,
    ):
        if fanout < 2:
            raise ValueError("compaction needs at least two runs")
        self._spark = spark
        self._folder = files.qualify_path(spark, base_dir)
        self._keys = list(keys)
        self._merges = list(merge_exprs)
        self._fanout = fanout
        self._written: set[Run] = set()
        self.runs = self._live_runs()
        self.buckets = self.runs[-1].buckets if self.runs else shuffle_partitions(spark)
        for run in self.runs:
            self._declare(run)

    @property
    def batches(self) -> int:
        """The number of batches appended so far."""
        return self.runs[-1].last + 1 if self.runs else 0

    def bucketed(self, df: DataFrame) -> DataFrame:
        """Repartition to match the runs' bucketing, so later joins, aggregations and writes need no further shuffle."""
        return df.repartition(self.buckets, *self._keys)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in any run."""
        for run in self.runs:
            df = df.join(
                self._spark.table(run.name).select(self._keys).hint("merge"),
                self._keys,
                "left_anti",
            )
        return df

    def merged(self, runs: Sequence[Run] | None = None) -> DataFrame:
        """Merge the given runs (all runs by default) into one row per key."""
        # Spark 4.1 plans a union of bucketed tables as bucketed, but only aligns their buckets under row-based
        # execution. This always-true filter forces that mode.
        has_key = F.coalesce(*self._keys).isNotNull()
        tables = (
            self._spark.table(run.name).where(has_key) for run in runs or self.runs
        )
        return union_all(tables).groupBy(self._keys).agg(*self._merges)

    def append(self, df: DataFrame) -> None:
        """Append a batch with unique, non-null keys, and compact every level that becomes full."""
        self.runs.append(self._write(df, self.batches, self.batches, 0))
        while (
            len(candidates := self.runs[-self._fanout :]) == self._fanout
            and candidates[0].level == candidates[-1].level
        ):
            compacted = self._write(
                self.merged(candidates),
                candidates[0].first,
                candidates[-1].last,
                candidates[0].level + 1,
            )
            self.runs[-self._fanout :] = [compacted]
            for run in candidates:
                self._retire(run)

    def __enter__(self) -> SortedRuns:
        return self

    def __exit__(self, *_: object) -> None:
        for run in self.runs:
            self._spark.sql(f"DROP TABLE IF EXISTS {run.name}")

    def _live_runs(self) -> list[Run]:
        """Return the committed runs, oldest first, excluding those superseded by compaction."""
        commits_dir = f"{self._folder}/{_COMMITS_DIR}"
        names = files.list_visible_names(self._spark, commits_dir)
        commits = (
            files.read_text(self._spark, f"{commits_dir}/{name}") for name in names
        )
        live_runs = []
        for run in sorted(
            (Run(**json.loads(text)) for text in commits),
            key=lambda run: (run.first, -run.last),
        ):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def _write(
        self, df: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> Run:
        schema_ddl = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        run = Run(
            f"starmart_run_{uuid.uuid4().hex}",
            first_batch,
            last_batch,
            level,
            self.buckets,
            schema_ddl,
        )
        self._declare(run)
        self.bucketed(df).write.insertInto(run.name)
        files.publish_bytes(
            self._spark,
            f"{self._folder}/{_COMMITS_DIR}/{run.name}",
            json.dumps(asdict(run)).encode(),
        )
        self._written.add(run)
        return run

    def _declare(self, run: Run) -> None:
        keys = ", ".join(self._keys)
        location = sql_string_literal(f"{self._folder}/{run.name}")
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {run.name} ({run.columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION {location}"
        )

    def _retire(self, run: Run) -> None:
        """Drop a superseded run from the catalog. Its files are deleted only if this instance wrote them."""
        self._spark.sql(f"DROP TABLE IF EXISTS {run.name}")
        if run in self._written:
            for location in (
                f"{self._folder}/{_COMMITS_DIR}/{run.name}",
                f"{self._folder}/{run.name}",
            ):
                fs, path = files.resolve_path(self._spark, location)
                fs.delete(path, True)
