"""Input tables for the named queries, read from a single directory."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.sizing import read_in_splits
from starmart.schema import (
    SONGPLAY_COLUMNS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TableSpec,
)
from starmart.sources.feeds import LOG_LINES, SONG_FILES, Feeds
from starmart.sources.folders import MAX_BATCH_BYTES, stream_table
from starmart.sources.path_map import JsonPath, read_path_map
from starmart.star.fact import songplay_rows
from starmart.warehouse import table_exists

_EXPORTED_NAMES = {
    STAGING_EVENTS.name: "staged_events",
    STAGING_SONGS.name: "staged_songs",
}


class Dataset:
    """A warehouse or a directory of exported tables, read with explicit schemas.

    An export contains a ``NAME.parquet`` file or directory for each of the typed tables ``staged_events`` and
    ``staged_songs``, the raw tables ``log_lines`` and ``song_files``, and the path map ``log_paths``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def events(self) -> DataFrame:
        return self._read(STAGING_EVENTS)

    @cached_property
    def catalog(self) -> DataFrame:
        return self._read(STAGING_SONGS)

    @cached_property
    def log_lines(self) -> DataFrame:
        return self._read(LOG_LINES)

    @cached_property
    def song_files(self) -> DataFrame:
        return self._read(SONG_FILES)

    @cached_property
    def log_paths(self) -> list[JsonPath]:
        return read_path_map(self.spark, f"{self.folder}/log_paths.parquet")

    @property
    def feeds(self) -> Feeds:
        return Feeds(self.log_lines, self.log_paths, self.song_files)

    @cached_property
    def songplays(self) -> DataFrame:
        """The fact table without its surrogate key, read from the warehouse if present or else built from staging."""
        if table_exists(self.spark, self.folder, SONGPLAYS):
            return self._read(SONGPLAYS).select(SONGPLAY_COLUMNS)
        return songplay_rows(self.events, self.catalog)

    def stream(
        self, spec: TableSpec, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> DataFrame:
        """Stream a table's files, oldest first, in size-limited micro-batches."""
        return stream_table(self.spark, self._location(spec), spec, max_batch_bytes)

    def _read(self, spec: TableSpec) -> DataFrame:
        return read_in_splits(self.spark, spec.schema, self._location(spec))

    def _location(self, spec: TableSpec) -> str:
        if table_exists(self.spark, self.folder, spec):
            return f"{self.folder}/{spec.name}"
        return f"{self.folder}/{_EXPORTED_NAMES.get(spec.name, spec.name)}.parquet"


def split_into_loads(df: DataFrame, *cutoff_dates: date) -> list[DataFrame]:
    """Split rows into consecutive load batches by ``delivery_date``.

    ``cutoff_dates`` are exclusive upper bounds in ascending order. The last batch holds the remaining rows.
    """
    batches = []
    for cutoff in cutoff_dates:
        batches.append(df.where(F.col("delivery_date") < cutoff))
        df = df.where(F.col("delivery_date") >= cutoff)
    return [*batches, df]
