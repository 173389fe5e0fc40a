"""Shared helpers for starting streaming jobs and processing each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.functions import clock
from starmart.operators.arrivals import LoadBounds
from starmart.operators.frames import new_rows
from starmart.schema import BIGINT, Field, TableSpec
from starmart.scratch import cached
from starmart.star.log import REQUEST_KEY
from starmart.streaming.live import WEEK, LiveTable, Revision
from starmart.warehouse import Table, Warehouse

REQUEST_KEY_FIELDS = tuple(Field(name, BIGINT) for name in REQUEST_KEY)


def read_overlapping_rows(table: Table, bounds: LoadBounds) -> DataFrame:
    """Read the rows of a week-partitioned table that incoming rows within ``bounds`` could duplicate."""
    return (
        table.read().limit(0)
        if table.is_empty()
        else bounds.narrow(table.read_partitions(bounds.weeks))
    )


def make_deduplicating_handler(
    ledger_spec: TableSpec,
    update_tables: Callable[[Revision, DataFrame, list[date]], None],
    get_new_entries: Callable[[DataFrame, DataFrame], DataFrame] = new_rows,
) -> Callable[[Warehouse, DataFrame, int], None]:
    """Build a batch handler that deduplicates against a ledger and passes new entries and weeks to ``update_tables``.

    The entries are committed to the ledger last, together with the revision's version. A batch that fails before that
    commit is replayed as the same revision, and one replayed after it yields no new entries.
    """

    def process_batch(warehouse: Warehouse, batch: DataFrame, _: int) -> None:
        ledger = warehouse.table(ledger_spec)
        revision = Revision(warehouse, ledger.notes.get("version", 0) + 1)
        with cached(batch), cached(
            get_new_entries(batch, read_overlapping_rows(ledger, LoadBounds(batch)))
        ) as entries:
            if weeks := ledger.weeks_of(entries):
                update_tables(
                    revision, entries.withColumn(WEEK, clock.week_start("ts")), weeks
                )
                ledger.append(entries, version=revision.version)
                revision.compact_if_due()

    return process_batch


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by its result table, input stream and micro-batch handler."""

    result: TableSpec | LiveTable
    stream: DataFrame
    apply: Callable[[Warehouse, DataFrame, int], None]
    output_mode: str = "append"

    def start(
        self, warehouse: Warehouse, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the job's checkpoint, triggering at ``trigger_interval`` or, if unset, running until caught up."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(warehouse.reopened(batch.sparkSession), batch, batch_id)

        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(
            checkpointLocation=f"{warehouse.location}/_checkpoints/{self.result.name}"
        )

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the current result table, with any provenance columns first."""
        if isinstance(self.result, LiveTable):
            return self.result.read(warehouse.reopened())
        columns = [
            field.name for field in (*self.result.provenance, *self.result.fields)
        ]
        return warehouse.reopened().table(self.result).read(whole=True).select(columns)

    def catch_up(self, warehouse: Warehouse) -> DataFrame:
        """Process all available files and return the result."""
        self.start(warehouse).awaitTermination()
        return self.read(warehouse)
