"""Parse log lines into typed rows as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.deliveries import (
    LOG_QUARANTINE,
    DeliveryJournal,
    stage_deliveries,
    drop_valid_bodies,
)
from starmart.schema import BIGINT, STAGING_EVENTS, Field
from starmart.scratch import cached
from starmart.sources.folders import with_line_numbers
from starmart.sources.path_map import JsonPath
from starmart.sources.records import is_bad, is_valid, parse_log
from starmart.streaming.batches import StreamJob
from starmart.warehouse import Warehouse

STREAMED_QUARANTINE = LOG_QUARANTINE.variant(
    "streamed_quarantine", Field("batch_id", BIGINT), partition_by="batch_id"
)


def ingest_job(lines: DataFrame, paths: Sequence[JsonPath]) -> StreamJob:
    """Build the job that writes valid lines to ``staging_events`` and invalid ones to ``streamed_quarantine``.

    Invalid lines don't fail the job. Files are recorded in the delivery journal as in any other load, so neither a
    replayed batch nor a daily load of the same folder stages them twice. The daily load then only adds the streamed
    rows to the star schema.
    """
    return StreamJob(STAGING_EVENTS, lines, partial(_write_batch, paths=paths))


def _write_batch(
    warehouse: Warehouse, lines: DataFrame, batch_id: int, paths: Sequence[JsonPath]
) -> None:
    if "line_no" in lines.columns:
        # When the source is a table of lines, one file may be split across several batches.
        lines = lines.withColumn("edition", F.lit(f"batch {batch_id}"))
    else:
        lines = with_line_numbers(lines)
    staging = warehouse.table(STAGING_EVENTS)
    with cached(
        drop_valid_bodies(parse_log(lines, paths, staging.added_columns))
    ) as records:
        bad_lines = records.where(is_bad()).withColumn("batch_id", F.lit(batch_id))
        warehouse.table(STREAMED_QUARANTINE).replace_partitions(bad_lines)
        stage_deliveries(
            staging,
            DeliveryJournal(warehouse),
            records,
            lambda parsed: parsed.where(is_valid()),
        )
