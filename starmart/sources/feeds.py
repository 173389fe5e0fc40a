"""Read the raw log and catalog feeds, and the log's path map, from their configured locations.

A feed location ending in ``.parquet`` is read as a raw text table; any other is read as a directory of JSON files.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schema import BODY, DELIVERY_DATE, FILE_PATH, LINE_NO, TableSpec
from starmart.sources.folders import (
    list_files,
    read_lines,
    read_whole_files,
    stream_lines,
    stream_table,
)
from starmart.sources.path_map import JsonPath, read_path_map
from starmart.sources.records import is_blank

LOG_LINES = TableSpec("log_lines", (FILE_PATH, LINE_NO, DELIVERY_DATE, BODY))
SONG_FILES = TableSpec("song_files", (FILE_PATH, DELIVERY_DATE, BODY))


def _is_parquet_path(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def read_log(
    spark: SparkSession,
    location: str,
    undated: date | None = None,
    numbered: bool = False,
) -> DataFrame:
    if _is_parquet_path(location):
        return spark.read.schema(LOG_LINES.schema).parquet(location)
    return read_lines(spark, location, undated, numbered)


def stream_log(
    spark: SparkSession, location: str, undated: date | None = None
) -> DataFrame:
    if _is_parquet_path(location):
        return stream_table(spark, location, LOG_LINES)
    return stream_lines(spark, location, undated)


def read_catalog(
    spark: SparkSession,
    location: str,
    undated: date | None = None,
    per_line: bool = False,
) -> DataFrame:
    """Read raw catalog records: one per file, or one per line (JSON Lines) if ``per_line`` is set."""
    if _is_parquet_path(location):
        return spark.read.schema(SONG_FILES.schema).parquet(location)
    if per_line:
        return read_lines(spark, location, undated).where(~is_blank())
    return read_whole_files(spark, location, undated)


@dataclass(frozen=True)
class Feeds:
    """Raw records from both feeds. Directory sources include a file listing taken before the records were read."""

    log_lines: DataFrame
    log_paths: list[JsonPath]
    song_files: DataFrame
    log_listing: DataFrame | None = None
    catalog_listing: DataFrame | None = None

    def as_delivery_of(self, delivery_date: date) -> Feeds:
        """Return a copy with one ``delivery_date`` and a blank ``edition``, so files are identified by path alone."""
        overrides = {"delivery_date": F.lit(delivery_date), "edition": F.lit("")}
        dataframes = {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, DataFrame)
        }
        return replace(
            self, **{name: df.withColumns(overrides) for name, df in dataframes.items()}
        )


@dataclass(frozen=True)
class FeedLocations:
    """Source locations of the feeds. ``undated`` is the default delivery date for files with no date in their path."""

    log: str
    path_map: str
    catalog: str
    undated: date | None = None
    catalog_per_line: bool = False

    def open(self, spark: SparkSession, numbered: bool = False) -> Feeds:
        """Read both feeds. Set ``numbered`` to ensure that log lines include ``line_no``."""
        listings = [
            None if _is_parquet_path(path) else list_files(spark, path, self.undated)
            for path in (self.log, self.catalog)
        ]
        log_lines = read_log(spark, self.log, self.undated, numbered)
        catalog_records = read_catalog(
            spark, self.catalog, self.undated, self.catalog_per_line
        )
        return Feeds(
            log_lines, read_path_map(spark, self.path_map), catalog_records, *listings
        )
