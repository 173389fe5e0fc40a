"""Exactly-once ingestion of raw files into staging. A delivery's new files are loaded all or nothing.

Records are parsed once and written to a landing directory, along with a file manifest. Deliveries with no bad
records are then renamed into the staging table, and their manifests into its loaded-files table. A journal
tracks the state of every load. It holds a few rows per feed, date and run, so it is safe to collect.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.sizing import for_unsorted_write
from starmart.operators.skew import skew_join
from starmart.schema import (
    BIGINT,
    BODY,
    CATALOG_FIELDS,
    DELIVERY_DATE,
    FILE_PATH,
    LINE_NO,
    STRING,
    VERDICT_FIELDS,
    Field,
    TableSpec,
    with_decimal_places,
)
from starmart.scratch import BULK_COMPRESSION, ScratchDirectory, cached
from starmart.sources.folders import UNLIMITED_FILE_AGE
from starmart.sources.records import is_bad, is_valid, parse_catalog
from starmart.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

REFUSED = "refused"
ACCEPTED = "accepted"
STAGED = "staged"
PUBLISHED = "published"

DELIVERY_JOURNAL = TableSpec(
    "delivery_journal",
    (
        Field("table_name", STRING),
        DELIVERY_DATE,
        Field("state", STRING),
        Field("records", BIGINT),
        Field("bad_records", BIGINT),
        Field("files", BIGINT),
        Field("landing", STRING),
    ),
)
LOG_QUARANTINE = TableSpec(
    "log_quarantine", (FILE_PATH, LINE_NO, DELIVERY_DATE, *VERDICT_FIELDS, BODY)
)
CATALOG_QUARANTINE = TableSpec(
    "catalog_quarantine", (FILE_PATH, DELIVERY_DATE, *VERDICT_FIELDS, BODY)
)
PRECISE_SONGS = TableSpec(
    "staging_songs_precise", (FILE_PATH, *with_decimal_places(CATALOG_FIELDS, 5))
)

# A file in a directory is identified by its path. In a raw text table, the same path may recur on another date.
_FILE_KEY = ["file_path", "edition"]
_REPORTED_FILES = 20


class Delivery(NamedTuple):
    """A journal entry for the files that one run found for a feed and date, with their state and landing directory."""

    table_name: str
    delivery_date: date
    state: str
    records: int
    bad_records: int
    files: int
    landing: str | None = None


class DeliveryJournal:
    """A write-through cache of the journal table, which is read only once."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(DELIVERY_JOURNAL)
        rows = [] if self._table.is_empty() else self._table.read().collect()
        self._entries = {Delivery(*row) for row in rows}

    def interrupted(self, spec: TableSpec) -> list[Delivery]:
        """Return the deliveries that an earlier run accepted but never marked as staged."""
        return self._stuck(spec, ACCEPTED, STAGED)

    def unpublished(self, spec: TableSpec) -> set[date]:
        """Return the delivery dates that are staged but not yet marked as published to the star schema."""
        return {entry.delivery_date for entry in self._stuck(spec, STAGED, PUBLISHED)}

    def record(self, entries: Iterable[Delivery]) -> None:
        if new_entries := set(entries) - self._entries:
            self._table.append_values(new_entries)
            self._entries.update(new_entries)

    def record_published(self) -> None:
        """Mark every staged delivery as published to the star schema."""
        self.record(
            entry._replace(state=PUBLISHED)
            for entry in self._entries
            if entry.state == STAGED
        )

    def _stuck(self, spec: TableSpec, state: str, next_state: str) -> list[Delivery]:
        candidates = (
            entry
            for entry in self._entries
            if (entry.table_name, entry.state) == (spec.name, state)
        )
        return [
            entry
            for entry in candidates
            if entry._replace(state=next_state) not in self._entries
        ]


def loaded_files(staging: TableSpec) -> TableSpec:
    """Return the spec of the table with one row for each raw file loaded into a staging table."""
    count_fields = (Field(name, BIGINT) for name in ("records", "bad_records"))
    fields = (FILE_PATH, Field("edition", STRING), *count_fields, DELIVERY_DATE)
    return TableSpec(f"{staging.name}_files", fields, partition_by=DELIVERY_DATE.name)


def stage_deliveries(
    staging: Table,
    journal: DeliveryJournal,
    raw: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    file_listing: DataFrame | None = None,
) -> list[Delivery]:
    """Append the new files in ``raw`` to staging. One bad record rejects all new files for its delivery date.

    Returns the validation result for each date. The next run revalidates rejected files, as they may have been
    fixed by then. Given a directory's ``file_listing``, new files are found without opening those already loaded.
    """
    loaded_files_table = staging.warehouse.table(loaded_files(staging.spec))
    _move_to_staging(
        staging, loaded_files_table, journal, journal.interrupted(staging.spec)
    )
    raw, source_files = _with_file_key(raw), _with_file_key(
        raw if file_listing is None else file_listing
    )
    with ScratchDirectory(
        staging.spark, parent=f"{staging.warehouse.location}/_landing"
    ) as landing:
        if not loaded_files_table.is_empty():
            raw, source_files = _find_new_files(
                raw, source_files, loaded_files_table.read(), landing
            )
        deliveries = _write_to_landing(
            parse(raw), source_files, staging.spec, landing.folder
        )
        with landing.kept_on_failure():
            journal.record(deliveries)
            _move_to_staging(
                staging,
                loaded_files_table,
                journal,
                [entry for entry in deliveries if entry.state == ACCEPTED],
            )
    return deliveries


def _with_file_key(rows: DataFrame) -> DataFrame:
    is_file_source = "modified" in rows.columns
    defaults = {
        "edition": (
            F.lit("") if is_file_source else F.col("delivery_date").cast("string")
        ),
        "modified": F.lit(0),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in rows.columns
    }
    return rows.withColumns(
        {"file_path": F.coalesce("file_path", F.lit("")), **missing_columns}
    )


def _find_new_files(
    raw: DataFrame,
    source_files: DataFrame,
    loaded: DataFrame,
    scratch: ScratchDirectory,
) -> tuple[DataFrame, ...]:
    """Return the raw records and the listing of the files not yet loaded.

    Filtering on their delivery dates and earliest modification time prunes nearly all loaded files before any is
    opened. Only loaded files that pass both filters, usually none, have to be removed by an anti join.
    """
    loaded_keys = loaded.select(*_FILE_KEY, F.lit(True).alias("is_loaded"))
    files = (
        source_files.select(*_FILE_KEY, "delivery_date", "modified")
        .distinct()
        .join(loaded_keys.hint("merge"), _FILE_KEY, "left")
    )
    files = scratch.store(files)
    new_files = files.where(F.col("is_loaded").isNull())
    dates, min_modified = new_files.agg(
        F.collect_set("delivery_date"), F.min("modified")
    ).first()
    may_be_new = F.col("delivery_date").isin(dates) & (
        F.col("modified") >= min_modified
    )
    raw = raw.where(may_be_new | (F.col("modified") == UNLIMITED_FILE_AGE))
    already_loaded = files.where(F.col("is_loaded") & may_be_new).select(_FILE_KEY)
    return (
        raw
        if already_loaded.isEmpty()
        else skew_join(raw, already_loaded, _FILE_KEY, "left_anti")
    ), new_files


def _write_to_landing(
    records: DataFrame, files: DataFrame, spec: TableSpec, landing_dir: str
) -> list[Delivery]:
    """Write parsed records partitioned by validity and date, and validate each delivery from its per-file counts."""
    reader = records.sparkSession.read
    flagged = records.withColumn("bad", is_bad()).drop(
        "body", "modified", *(field.name for field in VERDICT_FIELDS)
    )
    writer = for_unsorted_write(flagged).write.partitionBy("bad", "delivery_date")
    writer.parquet(f"{landing_dir}/rows", compression=BULK_COMPRESSION)

    # Include files with no records, and files that arrived after the directory was listed.
    landed = (
        reader.schema(flagged.schema)
        .parquet(f"{landing_dir}/rows")
        .select(*_FILE_KEY, "delivery_date", "bad")
    )
    counts = union_all([landed, files.select(*_FILE_KEY, "delivery_date")]).groupBy(
        *_FILE_KEY, "delivery_date"
    )
    counts = counts.agg(
        F.count("bad").alias("records"), F.count_if("bad").alias("bad_records")
    )
    counts.write.partitionBy("delivery_date").parquet(f"{landing_dir}/files")
    counts = reader.schema(counts.schema).parquet(f"{landing_dir}/files")

    deliveries = []
    totals = counts.groupBy("delivery_date").agg(
        F.sum("records"), F.sum("bad_records"), F.count("*")
    )
    for day, record_count, bad_count, file_count in sorted(totals.collect()):
        if bad_count:
            logger.warning(
                "%s: refused the delivery of %s, as %d of %d records are bad",
                spec.name,
                day,
                bad_count,
                record_count,
            )
            deliveries.append(
                Delivery(spec.name, day, REFUSED, record_count, bad_count, file_count)
            )
        else:
            deliveries.append(
                Delivery(
                    spec.name,
                    day,
                    ACCEPTED,
                    record_count,
                    bad_count,
                    file_count,
                    landing_dir,
                )
            )
    if any(
        delivery.state == REFUSED for delivery in deliveries
    ) and logger.isEnabledFor(logging.WARNING):
        for file in (
            counts.where(F.col("bad_records") > 0)
            .orderBy("file_path")
            .take(_REPORTED_FILES)
        ):
            logger.warning(
                "%s has %d bad records; the job 'quarantine' stores all",
                file.file_path,
                file.bad_records,
            )
    return deliveries


def _move_to_staging(
    staging: Table,
    loaded_files_table: Table,
    journal: DeliveryJournal,
    accepted: list[Delivery],
) -> None:
    for landing_dir in {entry.landing for entry in accepted}:
        dates = [
            entry.delivery_date for entry in accepted if entry.landing == landing_dir
        ]
        staging.move_in(f"{landing_dir}/rows/bad=false", dates)
        loaded_files_table.move_in(f"{landing_dir}/files", dates)
    journal.record(entry._replace(state=STAGED) for entry in accepted)


def quarantine(table: Table, records: DataFrame) -> None:
    """Overwrite ``table`` with the bad records in ``records``, including their raw body and rejection reason."""
    table.replace(records.where(is_bad()))


def drop_valid_bodies(records: DataFrame) -> DataFrame:
    """Set the raw body of valid records to null, as it is not worth caching."""
    return records.withColumn("body", F.when(is_bad(), F.col("body")))


def stage_catalog_leniently(
    warehouse: Warehouse, song_files: DataFrame, spec: TableSpec = PRECISE_SONGS
) -> Table:
    """Overwrite a staging table with the valid catalog files and quarantine the rest.

    Catalog columns are parsed with the types and decimal scale declared in ``spec``.
    """
    fields = [field for field in spec.fields if field.name not in song_files.columns]
    staging = warehouse.table(spec)
    with cached(drop_valid_bodies(parse_catalog(song_files, fields))) as records:
        staging.replace(records.where(is_valid()))
        quarantine(warehouse.table(CATALOG_QUARANTINE), records)
    return staging
