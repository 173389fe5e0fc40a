"""Named queries that run data quality checks on the feeds, staging tables and star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmart import scratch
from starmart.plans.builds import append_star, star_rows
from starmart.plans.deliveries import CATALOG_QUARANTINE, LOG_QUARANTINE, quarantine
from starmart.quality import audit, constraints, feeds, staging
from starmart.schema import SONGPLAYS, SONGS, STAR_TABLES
from starmart.sources.dataset import Dataset, split_into_loads
from starmart.sources.folders import read_lines, write_lines
from starmart.sources.records import parse_catalog, parse_log
from starmart.star.dimensions import build_dimension_rows, song_rows
from starmart.warehouse import Warehouse


def not_null_violations(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """Count the nulls in each required column of the star schema."""
    data = Dataset(spark, data_dir)
    return constraints.null_counts(
        {SONGPLAYS: data.songplays, **build_dimension_rows(data.events, data.catalog)},
        enforce,
    )


def primary_key_duplicates(
    spark: SparkSession, data_dir: str, enforce: bool = False
) -> DataFrame:
    """List duplicate primary keys in each dimension."""
    data = Dataset(spark, data_dir)
    return constraints.repeated_keys(
        build_dimension_rows(data.events, data.catalog), enforce
    )


def foreign_key_orphans(
    spark: SparkSession,
    data_dir: str,
    dimension_cutoff: date = date(2025, 1, 1),
    enforce: bool = False,
) -> DataFrame:
    """List orphaned foreign keys when the dimensions are built only from deliveries before the cutoff."""
    data = Dataset(spark, data_dir)
    parents = build_dimension_rows(
        split_into_loads(data.events, dimension_cutoff)[0],
        split_into_loads(data.catalog, dimension_cutoff)[0],
    )
    return constraints.find_orphans(
        {SONGPLAYS: data.songplays, SONGS: song_rows(data.catalog)}, parents, enforce
    )


def audit_star(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Build the star schema from deliveries before the cutoff and count the rows that differ from a full rebuild."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    append_star(
        warehouse,
        split_into_loads(data.events, cutoff)[0],
        split_into_loads(data.catalog, cutoff)[0],
    )
    return audit.diff_tables(
        warehouse.read(STAR_TABLES), star_rows(data.events, data.catalog)
    )


def event_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list every log line that would fail a strict load, with the reason and the column."""
    data = Dataset(spark, data_dir)
    table = Warehouse.temporary(spark).table(LOG_QUARANTINE)
    quarantine(table, parse_log(data.log_lines, data.log_paths))
    return table.read().drop("body")


def song_catalog_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list every catalog file that would fail a strict load, with the reason and the column."""
    table = Warehouse.temporary(spark).table(CATALOG_QUARANTINE)
    quarantine(table, parse_catalog(Dataset(spark, data_dir).song_files))
    return table.read().drop("body")


def validate_log_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log to date-partitioned directories and validate each delivery from those files alone."""
    data = Dataset(spark, data_dir)
    root = scratch.new_folder(spark)
    write_lines(data.log_lines, root)
    return feeds.validate_deliveries(read_lines(spark, root), data.log_paths)


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types in the raw feeds, including those that the loads ignore."""
    return feeds.key_drift(Dataset(spark, data_dir).feeds)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column for nulls, distinct values, skew and width."""
    data = Dataset(spark, data_dir)
    tables = {"staged_events": data.events, "staged_songs": data.catalog}
    return staging.profile_columns(
        {name: df.drop("delivery_date") for name, df in tables.items()}
    )


def songplay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each delivery's events with the fact table, reporting why any were excluded."""
    data = Dataset(spark, data_dir)
    return staging.reconcile_events(data.events, data.catalog)


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing log rows from gaps in each session's request sequence numbers."""
    return staging.find_item_gaps(Dataset(spark, data_dir).events)


def ambiguous_catalog_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (artist name, title) pairs that map to multiple ids, and how much they inflate play counts."""
    data = Dataset(spark, data_dir)
    return staging.find_ambiguous_tracks(data.events, data.catalog)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delivery latency of requests in days, and how often they are redelivered."""
    return staging.arrival_delays(Dataset(spark, data_dir).events)
