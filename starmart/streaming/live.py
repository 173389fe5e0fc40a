"""Merge-on-read tables updated by every batch. Rows are versioned, so a batch writes only the rows it changes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.bloom import filter_by_bloom
from starmart.schema import BIGINT, BOOLEAN, WEEK_START, Field, TableSpec
from starmart.scratch import cached
from starmart.warehouse import Warehouse

WEEK = WEEK_START.name
COMPACT_EVERY = 16

_VERSIONING_FIELDS = (Field("version", BIGINT), Field("removed", BOOLEAN))


@dataclass(frozen=True)
class LiveTable:
    """A table where each key resolves to its highest ``version``, unless that row is a tombstone (``removed``)."""

    name: str
    keys: Sequence[Field]
    values: Sequence[Field]
    weekly: bool = True

    @property
    def spec(self) -> TableSpec:
        base_spec = TableSpec(
            self.name, (*self.keys, *self.values, *_VERSIONING_FIELDS)
        )
        return (
            base_spec.variant(self.name, WEEK_START, partition_by=WEEK)
            if self.weekly
            else base_spec
        )

    def read(
        self, warehouse: Warehouse, weeks: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current rows, optionally limited to the partitions for ``weeks``."""
        table = warehouse.table(self.spec)
        current_rows = self.newest(
            table.read() if weeks is None else table.read_partitions(weeks)
        )
        return current_rows.select([field.name for field in (*self.keys, *self.values)])

    def newest(self, versions: DataFrame) -> DataFrame:
        keys = [field.name for field in self.keys] + [WEEK] * self.weekly
        latest_values = (
            F.max_by(field.name, "version").alias(field.name)
            for field in (*self.values, *_VERSIONING_FIELDS)
        )
        return versions.groupBy(keys).agg(*latest_values).where(~F.col("removed"))


class Revision:
    """The changes that one batch makes to week-partitioned live tables.

    Changes are computed from earlier versions only, so retrying after a failure is idempotent: it appends the
    same rows again and leaves the result unchanged.
    """

    def __init__(self, warehouse: Warehouse, version: int):
        self.warehouse = warehouse
        self.version = version
        self._touched: dict[LiveTable, Collection[date]] = {}

    def before(
        self, live_table: LiveTable, weeks: Collection[date], lookup_keys: DataFrame
    ) -> DataFrame:
        """Read the pre-revision rows in ``weeks`` that match ``lookup_keys``, plus any Bloom filter false positives."""
        versions = (
            self.warehouse.table(live_table.spec)
            .read_partitions(weeks)
            .where(F.col("version") < self.version)
        )
        return live_table.newest(
            filter_by_bloom(versions, lookup_keys, lookup_keys.columns)
        )

    def upsert(
        self, live_table: LiveTable, rows: DataFrame, weeks: Collection[date]
    ) -> None:
        """Upsert ``rows``, which must fall within ``weeks``. Rows marked ``removed`` delete their key."""
        rows = (
            rows
            if "removed" in rows.columns
            else rows.withColumn("removed", F.lit(False))
        )
        self.warehouse.table(live_table.spec).append(
            rows.withColumn("version", F.lit(self.version))
        )
        self._touched[live_table] = weeks

    def add(
        self, live_table: LiveTable, deltas: DataFrame, weeks: Collection[date]
    ) -> None:
        """Increment the stored values by ``deltas``, which must have one row per key."""
        if self.warehouse.table(live_table.spec).is_empty():
            self.upsert(live_table, deltas, weeks)
            return
        keys = [field.name for field in live_table.keys]
        with cached(deltas):
            previous_totals = self.before(
                live_table, weeks, deltas.select(keys)
            ).select(deltas.columns)
            sums = (F.sum(field.name).alias(field.name) for field in live_table.values)
            self.upsert(
                live_table,
                deltas.union(previous_totals).groupBy(*keys, WEEK).agg(*sums),
                weeks,
            )

    def compact_if_due(self) -> None:
        """Periodically drop superseded versions from the weeks just updated. Call only after the batch is committed."""
        if self.version % COMPACT_EVERY == 0:
            for live_table, weeks in self._touched.items():
                table = self.warehouse.table(live_table.spec)
                table.replace_partitions(
                    live_table.newest(table.read_partitions(weeks)), weeks
                )
