"""A single-writer warehouse: one Spark database of Parquet tables under a common location.

Tables are created, replaced and dropped through Spark catalog DDL, so they can be queried in SQL. The warehouse
keeps a small state marker for each table it created. The marker lets a session without a persistent metastore
re-register the table, and prevents the warehouse from taking over a directory it does not own.

Each write is staged in its own directory and committed by renaming it. Its files are then moved into the table.
If a job is killed before the rename, its rows never become visible. If it is killed after the rename, the next
job to open the table moves the remaining files.
"""

from __future__ import annotations

import hashlib
import io
import json
import math
import uuid
from collections.abc import Collection, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import files, scratch
from starmart.functions import clock
from starmart.operators.frames import arrow_table, local_dataframe
from starmart.operators.keys import numbered
from starmart.operators.sizing import for_unsorted_write, read_in_splits, task_count
from starmart.schema import STRING, TIMESTAMP, Field, TableSpec

# Table states: no replacement in progress; new rows staged in the pending table; new rows staged and old rows deleted.
_READY = "ready"
_REPLACING = "replacing"
_EMPTIED = "emptied"

# Staging directory names by commit phase: uncommitted; removing old partitions; moving files in; complete.
_WRITING = "writing"
_SUPERSEDING = "superseding"
_ADDING = "adding"
_DONE = "done"
_NOTES_DIR = "_notes"
_SUPERSEDED = "_superseded"

_SCRATCH_DATABASE_PREFIX = f"starmart_scratch_{scratch.RUN_ID}_"


def sql_string_literal(value: str) -> str:
    """Quote and escape a value as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _state_marker_path(location: str, spec: TableSpec) -> str:
    """Return the marker directory. It holds one empty file named after the state, so a rename updates it atomically."""
    return f"{location}/_tables/{spec.name}"


def table_exists(spark: SparkSession, location: str, spec: TableSpec) -> bool:
    """Return whether the warehouse at ``location`` has created this table."""
    return files.exists(spark, _state_marker_path(location, spec))


def partition_week(spec: TableSpec) -> Column:
    """Return a row's weekly partition value (a Monday), clamping timestamps to the supported date range."""
    if spec.schema[spec.week_of].dataType == TIMESTAMP:
        ts = clock.timestamp_to_epoch_second(F.col(spec.week_of)) * clock.SECOND_MS
    else:
        ts = F.col(spec.week_of)
    min_ts, max_ts = (
        F.lit(clock.date_to_epoch_ms(day)) for day in (date.min, date.max)
    )
    return clock.week_start(F.greatest(F.least(ts, max_ts), min_ts))


class Warehouse:
    """A per-job warehouse handle. Each table's metadata is refreshed the first time the job opens it."""

    def __init__(self, spark: SparkSession, location: str, database: str):
        self.spark = spark
        self.location = location
        self.database = database
        self._opened: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, database: str | None = None
    ) -> Warehouse:
        """Open or create the warehouse at ``location``. The default database name is derived from the location."""
        location = files.qualify_path(spark, location)
        database = (
            database or f"starmart_{hashlib.sha256(location.encode()).hexdigest()[:12]}"
        )
        if not spark.catalog.databaseExists(database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {sql_string_literal(location)}"
            )
        elif (
            files.qualify_path(spark, spark.catalog.getDatabase(database).locationUri)
            != location
        ):
            raise ValueError(
                f"database {database} exists already, and not at {location}"
            )
        return cls(spark, location, database)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in this run's subdirectory of the checkpoint directory."""
        location = scratch.new_folder(spark)
        return cls.open(
            spark, location, _SCRATCH_DATABASE_PREFIX + location.rpartition("/")[2]
        )

    def reopened(self, spark: SparkSession | None = None) -> Warehouse:
        """Return a new handle that sees other sessions' writes, optionally bound to a different session."""
        return Warehouse(spark or self.spark, self.location, self.database)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it with its declared schema if it does not exist."""
        table = Table(self, spec)
        table.ensure(refresh=spec.name not in self._opened)
        self._opened.add(spec.name)
        return table

    def read(self, specs: Iterable[TableSpec]) -> dict[TableSpec, DataFrame]:
        return {spec: self.table(spec).read() for spec in specs}

    def drop(self, spec: TableSpec) -> None:
        """Drop a table and its data, if it exists."""
        Table(self, spec).drop()


def drop_temporary_warehouses(spark: SparkSession) -> None:
    """Drop the temporary warehouses and intermediate tables created by this process."""
    for database in spark.catalog.listDatabases(f"{_SCRATCH_DATABASE_PREFIX}*"):
        spark.sql(f"DROP DATABASE `{database.name}` CASCADE")
    scratch.remove_run_folder(spark)


class Table:
    """A warehouse table. Each write is a separate commit."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"`{warehouse.database}`.`{spec.name}`"
        self.location = f"{warehouse.location}/{spec.name}"
        self._pending_spec = replace(spec, name=f"{spec.name}_pending")
        self._writes = f"{warehouse.location}/_writes/{spec.name}"

    def read(self, whole: bool = False) -> DataFrame:
        """Read the declared columns. With ``whole``, also include the provenance, added and week columns."""
        df = self.spark.table(self.name)
        return df if whole else df.select(self.spec.columns)

    def snapshot(self, whole: bool = False) -> DataFrame:
        """Read a snapshot of the current rows. Files are listed once for all readers, and Spark knows their size."""
        if whole:
            return read_in_splits(
                self.spark, self.read(whole=True).schema, self.location
            )
        return read_in_splits(self.spark, self.spec.schema, self.location).select(
            self.spec.columns
        )

    def read_partitions(
        self, partition_values: Collection[date], whole: bool = False
    ) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing the files of the others."""
        df = self.read(whole=True).where(
            F.col(self.spec.partition.name).isin(list(partition_values))
        )
        return df if whole else df.select(self.spec.columns)

    def weeks_of(self, rows: DataFrame) -> list[date]:
        """Collect the distinct weekly partition values of ``rows``. The supported date range bounds their number."""
        return [
            week
            for (week,) in rows.select(partition_week(self.spec)).distinct().collect()
        ]

    def partition_bytes(self) -> dict[str, int]:
        """Map each partition value, as a string, to its size in bytes, using only file system metadata."""
        folders = files.list_visible_names(self.spark, self.location)
        return {
            name.partition("=")[2]: files.get_total_bytes(
                self.spark, f"{self.location}/{name}"
            )
            for name in folders
        }

    @property
    def notes(self) -> dict:
        """The key-value metadata that commits have recorded along with their rows."""
        return json.loads(
            files.read_text(self.spark, f"{self.location}/{_NOTES_DIR}") or "{}"
        )

    @property
    def added_columns(self) -> dict[str, str]:
        """The string columns added by ``add_columns``, mapped to their recorded sources."""
        return self.notes.get("added_columns", {})

    def is_empty(self) -> bool:
        """Return True if nothing has been written yet. Only lists the directory and does not trigger a Spark job."""
        return not any(files.list_visible_names(self.spark, self.location))

    def greatest(self, column: str) -> int | None:
        """Return the maximum of a bigint column from Parquet footer statistics, without scanning rows."""
        if self.is_empty():
            return None
        pushdown_session = self.spark.newSession()
        pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
        pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
        reader = pushdown_session.read.schema(f"`{column}` bigint").option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.location).agg(F.max(column)).first()[0]

    def append(self, rows: DataFrame, regroup: bool = True, **metadata: object) -> None:
        """Append rows and record ``metadata`` in the same commit. Surrogate keys continue from the last one assigned.

        Pass ``regroup=False`` if the rows are already clustered by partition, to save a shuffle and a sort.
        """
        self._commit(rows, regroup, metadata)

    def append_values(self, rows: Iterable[Sequence[object]]) -> None:
        """Append a few rows, such as journal entries, as a single file without triggering a Spark job."""
        buffer = io.BytesIO()
        pq.write_table(arrow_table(rows, self.spec.schema), buffer)
        files.publish_bytes(
            self.spark,
            f"{self.location}/part-{uuid.uuid4()}.parquet",
            buffer.getvalue(),
        )
        self.spark.catalog.refreshTable(self.name)

    def move_in(self, folder: str, partition_values: Collection[date]) -> None:
        """Move in the given partitions from a directory with the table's layout. A retry moves any remaining files."""
        names = [self._partition_folder(value) for value in partition_values]
        for name in set(names) & set(files.list_visible_names(self.spark, folder)):
            files.move(self.spark, f"{folder}/{name}", f"{self.location}/{name}")
        self._declare_partitions(
            [
                name
                for name in names
                if files.exists(self.spark, f"{self.location}/{name}")
            ]
        )

    def replace(self, rows: DataFrame, regroup: bool = True) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        The new rows are first fully staged in a pending table. If the job fails after that, the next job to open
        the table completes the swap, so either the old or the new rows are always preserved.
        """
        if self.is_empty():
            self.append(rows, regroup)
            return
        self.warehouse.drop(self._pending_spec)
        self.warehouse.table(self._pending_spec).append(rows, regroup)
        self._mark(_REPLACING)
        self._publish_pending()

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_values: Collection[date] = (),
        regroup: bool = True,
        **metadata: object,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and truncate any others listed in ``partition_values``.

        This is a single commit, and the rows may be derived from the partitions being overwritten.
        """
        self._commit(
            rows,
            regroup,
            metadata,
            superseded=[self._partition_folder(value) for value in partition_values],
        )

    def add_columns(self, sources: dict[str, str]) -> None:
        """Add any of the given string columns that are missing from the schema. They are null in existing rows."""
        if conflicts := {name.lower() for name in sources} & {
            field.name for field in self._stored_fields(())
        }:
            raise ValueError(
                f"{self.spec.name} has its own {', '.join(sorted(conflicts))}"
            )
        if sources.keys() - self.added_columns.keys():
            self.append(
                self.read().limit(0), added_columns={**sources, **self.added_columns}
            )
        self._declare_added_columns()

    def ensure(self, refresh: bool = True) -> None:
        """Create or re-register the table, and complete any interrupted commits or replacement."""
        state = self._state()
        if self.spark.catalog.tableExists(self.name):
            if refresh:
                self.spark.catalog.refreshTable(self.name)
        elif state is not None and files.exists(self.spark, self.location):
            self._create(found=True)
        else:
            self._create()
            self._mark(state or _READY)
        if state in (_REPLACING, _EMPTIED):
            self._publish_pending()
        for write_dir, phase in self._unfinished_writes():
            self._finish(write_dir, phase)
            if self.spec.partition:
                self.spark.catalog.recoverPartitions(self.name)
        if refresh and state is not None:
            self._declare_added_columns()

    def drop(self) -> None:
        state = self._state()
        if state in (_REPLACING, _EMPTIED):
            self._mark(_READY)
            self.warehouse.drop(self._pending_spec)
        for write_dir, phase in self._unfinished_writes():
            files.move(self.spark, f"{write_dir}/{phase}", f"{write_dir}/{_DONE}")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if state is not None:
            self._empty_if_kept()

    def _commit(
        self,
        rows: DataFrame,
        regroup: bool,
        metadata: dict,
        superseded: list[str] | None = None,
    ) -> None:
        needs_keys = self.spec.is_generated and self.spec.key not in rows.columns
        rows = self._laid_out(
            rows, regroup, without=self.spec.key if needs_keys else None
        )
        with scratch.ScratchDirectory(self.spark, parent=self._writes) as staging:
            folder = f"{staging.folder}/{_WRITING}"
            with (
                numbered(rows, self.spec.key, self._next_key())
                if needs_keys
                else nullcontext()
            ) as keyed:
                self._write(keyed.rows if keyed else rows, folder, regroup)
            if metadata := (
                {**metadata, "next_key": keyed.next_number} if keyed else metadata
            ):
                files.write_bytes(
                    self.spark,
                    f"{folder}/{_NOTES_DIR}",
                    json.dumps({**self.notes, **metadata}).encode(),
                )
            if superseded is not None:
                partition_dirs = sorted(
                    {*superseded, *files.list_visible_names(self.spark, folder)}
                )
                files.write_bytes(
                    self.spark,
                    f"{folder}/{_SUPERSEDED}",
                    json.dumps(partition_dirs).encode(),
                )
            phase = _ADDING if superseded is None else _SUPERSEDING
            with staging.kept_on_failure():
                files.move(self.spark, folder, f"{staging.folder}/{phase}")
                self._finish(staging.folder, phase)

    def _next_key(self) -> int:
        if self.is_empty():
            return 0
        if (recorded_key := self.notes.get("next_key")) is not None:
            return recorded_key
        return 0 if (max_key := self.greatest(self.spec.key)) is None else max_key + 1

    def _write(self, rows: DataFrame, folder: str, rebalanced: bool) -> None:
        if self.spec.partition and not (rebalanced or self.spec.bucket_by):
            rows = for_unsorted_write(rows)
        writer = rows.write.option("compression", scratch.BULK_COMPRESSION)
        if not self.spec.bucket_by:
            writer.parquet(
                folder, partitionBy=self.spec.partition and self.spec.partition.name
            )
            return
        # Spark only writes buckets for catalog tables. Use a temporary external table, whose files survive the drop.
        temp_table = f"`{self.warehouse.database}`.`write_{uuid.uuid4().hex}`"
        writer.bucketBy(*self.spec.bucket_by).saveAsTable(
            temp_table, "parquet", path=folder
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _unfinished_writes(self) -> list[tuple[str, str]]:
        write_dirs = (
            f"{self._writes}/{name}"
            for name in files.list_visible_names(self.spark, self._writes)
        )
        phases = (
            (path, phase)
            for path in write_dirs
            for phase in files.list_visible_names(self.spark, path)
        )
        return [
            (path, phase) for path, phase in phases if phase in (_SUPERSEDING, _ADDING)
        ]

    def _finish(self, write_dir: str, phase: str) -> None:
        """Apply a committed write to the table. Safe to retry after an interruption at any point."""
        folder = f"{write_dir}/{_ADDING}"
        if phase == _SUPERSEDING:
            self._empty_partitions(
                json.loads(
                    files.read_text(self.spark, f"{write_dir}/{phase}/{_SUPERSEDED}")
                )
            )
            files.move(self.spark, f"{write_dir}/{phase}", folder)
        partition_dirs = (
            list(files.list_visible_names(self.spark, folder))
            if self.spec.partition
            else []
        )
        self._take_in(folder)
        self._declare_partitions(partition_dirs)
        files.move(self.spark, folder, f"{write_dir}/{_DONE}")

    def _take_in(self, folder: str) -> None:
        files.move(self.spark, folder, self.location)
        if metadata_json := files.read_text(self.spark, f"{folder}/{_NOTES_DIR}"):
            files.write_bytes(
                self.spark, f"{self.location}/{_NOTES_DIR}", metadata_json.encode()
            )

    def _declare_partitions(self, names: Sequence[str]) -> None:
        if names:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(map(_partition_clause, names))}"
            )
        else:
            self.spark.catalog.refreshTable(self.name)

    def _declare_added_columns(self) -> None:
        if missing := [
            f"`{name}` string"
            for name in self.added_columns
            if name not in self.read(whole=True).columns
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(missing)})"
            )

    def _empty_partitions(self, names: Sequence[str]) -> None:
        """Delete partition data. External table partitions are overwritten, as dropping them leaves their files."""
        clauses = [
            _partition_clause(name)
            for name in names
            if files.exists(self.spark, f"{self.location}/{name}")
        ]
        if clauses and self._is_managed():
            self.spark.sql(
                f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(clauses)} PURGE"
            )
            return
        for clause in clauses:
            nulls = ", ".join("NULL" for _ in self.read(whole=True).columns[:-1])
            self.spark.sql(
                f"INSERT OVERWRITE {self.name} {clause} SELECT {nulls} WHERE false"
            )

    def _publish_pending(self) -> None:
        """Replace this table with the pending table. Safe to retry after an interruption at any point."""
        if files.exists(
            self.spark, f"{self.warehouse.location}/{self._pending_spec.name}"
        ):
            pending = self.warehouse.table(self._pending_spec)
            if (
                self._state() == _REPLACING
                and self._is_managed()
                and pending._is_managed()
            ):
                self.spark.sql(f"DROP TABLE {self.name}")
                self.spark.sql(f"ALTER TABLE {pending.name} RENAME TO {self.name}")
            else:
                self._take_files_of(pending)
        self._mark(_READY)
        self.warehouse.drop(self._pending_spec)

    def _take_files_of(self, pending: Table) -> None:
        """Swap in the pending table's files one by one, as renaming an external table does not move its directory."""
        if self._state() == _REPLACING:
            self.spark.sql(f"DROP TABLE {self.name}")
            self._empty_if_kept()
            self._create(found=files.exists(self.spark, self.location))
            self._mark(_EMPTIED)
        self._take_in(pending.location)
        if self.spec.partition:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _is_managed(self) -> bool:
        return self.spark.catalog.getTable(self.name).tableType == "MANAGED"

    def _empty_if_kept(self) -> None:
        """Delete any data left after dropping an external table by overwriting it with an empty DataFrame."""
        if self.is_empty() and not files.exists(
            self.spark, f"{self.location}/{_NOTES_DIR}"
        ):
            return
        self._create(found=True)
        local_dataframe(self.spark, [], self.read(whole=True).schema).write.insertInto(
            self.name, overwrite=True
        )
        self.spark.sql(f"DROP TABLE {self.name}")

    def _create(self, found: bool = False) -> None:
        """Register a new managed table or, if ``found``, an external table over the existing location."""
        columns = ", ".join(
            f"`{field.name}` {field.data_type.simpleString()}"
            for field in self._stored_fields(())
        )
        clauses = ["OPTIONS (partitionOverwriteMode 'static')"]
        if self.spec.partition:
            clauses.append(f"PARTITIONED BY (`{self.spec.partition.name}`)")
        if self.spec.bucket_by:
            num_buckets, *bucket_columns = self.spec.bucket_by
            clauses.append(
                f"CLUSTERED BY ({', '.join(bucket_columns)}) INTO {num_buckets} BUCKETS"
            )
        if found:
            clauses.append(f"LOCATION {sql_string_literal(self.location)}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet {' '.join(clauses)}"
        )
        if found and self.spec.partition:
            self.spark.catalog.recoverPartitions(self.name)

    def _stored_fields(self, added_columns: Iterable[str]) -> list[Field]:
        fields = [
            *self.spec.fields,
            *self.spec.provenance,
            *(Field(name, STRING) for name in added_columns),
        ]
        return [*fields, self.spec.partition] if self.spec.week_of else fields

    def _laid_out(
        self, rows: DataFrame, regroup: bool, without: str | None
    ) -> DataFrame:
        """Cast to the storage schema and repartition: one file per small bucket or partition, several per large one."""
        if self.spec.week_of:
            rows = rows.withColumn(self.spec.partition.name, partition_week(self.spec))
        input_columns = {*rows.columns, *self.spec.columns}
        exprs = {
            field: f"`{field.name}`" if field.name in input_columns else "NULL"
            for field in self._stored_fields(self.added_columns)
            if field.name != without
        }
        rows = rows.selectExpr(
            *(
                f"CAST({e} AS {f.data_type.simpleString()}) AS `{f.name}`"
                for f, e in exprs.items()
            )
        )
        if self.spec.bucket_by:
            num_buckets, *bucket_columns = self.spec.bucket_by
            # Use a multiple of the bucket count so that each task still holds rows from only one bucket.
            files_per_bucket = max(
                1, math.ceil(task_count(self.spark, rows.count()) / num_buckets)
            )
            return rows.repartition(num_buckets * files_per_bucket, *bucket_columns)
        if regroup and self.spec.partition:
            rows = rows.hint("rebalance", self.spec.partition.name)
        # Sort each week by time so that date filters can skip row groups.
        return (
            rows.sortWithinPartitions(self.spec.partition.name, self.spec.week_of)
            if self.spec.week_of
            else rows
        )

    def _partition_folder(self, value: date) -> str:
        return f"{self.spec.partition.name}={value.isoformat()}"

    def _state(self) -> str | None:
        """Return the state recorded by the marker, or None if this warehouse never created the table."""
        return next(
            files.list_visible_names(
                self.spark, _state_marker_path(self.warehouse.location, self.spec)
            ),
            None,
        )

    def _mark(self, state: str) -> None:
        marker_dir = _state_marker_path(self.warehouse.location, self.spec)
        current_state = self._state()
        if current_state is None:
            files.write_bytes(self.spark, f"{marker_dir}/{state}", b"")
        elif current_state != state:
            files.move(
                self.spark, f"{marker_dir}/{current_state}", f"{marker_dir}/{state}"
            )


def _partition_clause(folder: str) -> str:
    column, _, value = folder.partition("=")
    return f"PARTITION (`{column}` = {sql_string_literal(value)})"
