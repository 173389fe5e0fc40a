"""Named queries that run a job end to end in a temporary warehouse and return the result.

Incremental jobs receive the input deliveries in two or more loads, split at the dates in their signatures.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import (
    local_dataframe,
    repartition_if_underparallelized,
    union_all,
)
from starmart.operators.sizing import with_sized_partitions
from starmart.operators.skew import skew_join
from starmart.plans import (
    builds,
    deliveries,
    etl,
    evolution,
    facts,
    inventory,
    merges,
    removals,
)
from starmart.plans.colocation import ColocatedStaging
from starmart.schema import (
    BIGINT,
    DATE,
    LOG_FIELDS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    STAR_TABLES,
    USERS,
    WAREHOUSE_TABLES,
    Field,
    TableSpec,
)
from starmart.scratch import ScratchDirectory, materialize
from starmart.session import shuffle_partitions
from starmart.sources.dataset import Dataset, split_into_loads
from starmart.sources.feeds import Feeds
from starmart.sources.records import is_bad, parse_catalog, parse_log
from starmart.star import fact, log
from starmart.warehouse import Warehouse

NEW_YEAR = date(2025, 1, 1)
NEW_LOG_FIELDS = {
    "app_build": "$.appBuild",
    "offline": "$.offline",
    "context_page": "$['context']['page']",
}

COMPACT_EVENTS = TableSpec(
    "compact_events",
    (*LOG_FIELDS, Field("first_delivery", DATE), Field("copies", BIGINT)),
)


def run_full_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw feeds, build the star schema and return row and distinct key counts per table."""
    warehouse = Warehouse.temporary(spark)
    etl.full_load(warehouse, Dataset(spark, data_dir).feeds)
    return inventory.collect_table_metrics(
        warehouse,
        WAREHOUSE_TABLES,
        row_count=inventory.rows,
        key_count=inventory.distinct_keys,
    )


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and reset a warehouse, then return the schemas of its seven empty tables."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    etl.append_load(warehouse, data.events, data.catalog)
    etl.reset(warehouse)
    return inventory.describe_tables(warehouse, WAREHOUSE_TABLES)


def load_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log lines using the JSONPath mapping, all-or-nothing per delivery, and return the staging table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    etl.stage_log(warehouse, data.log_lines, data.log_paths)
    return warehouse.table(STAGING_EVENTS).read()


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw catalog files by JSON key name, all-or-nothing per delivery, and return the staging table."""
    warehouse = Warehouse.temporary(spark)
    etl.stage_catalog(warehouse, Dataset(spark, data_dir).song_files)
    return warehouse.table(STAGING_SONGS).read()


def load_song_catalog_precise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid catalog files with five decimal places and quarantine invalid ones."""
    return deliveries.stage_catalog_leniently(
        Warehouse.temporary(spark), Dataset(spark, data_dir).song_files
    ).read()


def refresh_star(
    spark: SparkSession, data_dir: str, divide: date = NEW_YEAR
) -> DataFrame:
    """Build the star schema from early deliveries, run a full refresh and return the counts before and after."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builds.append_star(
        warehouse,
        split_into_loads(data.events, divide)[0],
        split_into_loads(data.catalog, divide)[0],
    )
    before = inventory.collect_table_metrics(
        warehouse, STAR_TABLES, rows_before=inventory.rows
    )
    builds.refresh(warehouse, data.events, data.catalog)
    after = inventory.collect_table_metrics(
        warehouse,
        STAR_TABLES,
        rows_after=inventory.rows,
        keys_after=inventory.distinct_keys,
    )
    return before.join(after, "table_name")


def rerun_etl_append(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Repeat the append load without a reset and return table row counts and the maximum songplay id per run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    metrics = {"row_count": inventory.rows, "max_id": inventory.greatest_songplay_id}
    reports = []
    for run_no in range(1, num_runs + 1):
        etl.append_load(warehouse, data.events, data.catalog)
        report = inventory.collect_table_metrics(warehouse, WAREHOUSE_TABLES, **metrics)
        reports.append(report.select(F.lit(run_no).alias("run_no"), "*"))
    return union_all(reports)


def resume_stopped_etl(
    spark: SparkSession, data_dir: str, stop_after: str = USERS.name
) -> DataFrame:
    """Interrupt a star schema build between commits, resume it and return each table's run number and row count."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    builds.refresh(warehouse, data.events, data.catalog, stop_after)
    builds.resume(warehouse, data.events, data.catalog)
    journal = (
        warehouse.table(builds.BUILD_JOURNAL)
        .read()
        .select("table_name", F.col("run_no").alias("written_by_run"))
    )
    return journal.join(
        inventory.collect_table_metrics(
            warehouse, STAR_TABLES, row_count=inventory.rows
        ),
        "table_name",
    )


def load_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw deliveries into a warehouse populated from staged rows and return the added row count per table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    etl.append_load(warehouse, data.events, data.catalog)
    before = inventory.collect_table_metrics(
        warehouse, WAREHOUSE_TABLES, rows_before=inventory.rows
    )
    etl.daily_load(warehouse, data.feeds)
    after = inventory.collect_table_metrics(
        warehouse, WAREHOUSE_TABLES, rows_after=inventory.rows
    )
    rows_added = (F.col("rows_after") - F.col("rows_before")).alias("rows_added")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", rows_added
    )


def append_new_songplays(
    spark: SparkSession,
    data_dir: str,
    split_dates: Sequence[date] = (date(2024, 12, 1), NEW_YEAR),
) -> DataFrame:
    """Load the fact table incrementally, skipping redelivered plays, and return it with each row's load number."""
    data = Dataset(spark, data_dir)
    songplays = Warehouse.temporary(spark).table(facts.SONGPLAYS_BY_LOAD)
    for load_no, events in enumerate(
        split_into_loads(data.events, *split_dates), start=1
    ):
        facts.add_load(songplays, events, data.catalog, load_no)
    return songplays.read()


def backfill_late_catalog(
    spark: SparkSession, data_dir: str, divide: date = date(2024, 12, 15)
) -> DataFrame:
    """Build the fact table from the early catalog, then backfill and return plays matching late catalog rows."""
    data = Dataset(spark, data_dir)
    songplays = Warehouse.temporary(spark).table(SONGPLAYS)
    early, late = split_into_loads(data.catalog, divide)
    songplays.append(fact.songplay_rows(data.events, early))
    return facts.backfill(songplays, facts.StagedFeeds(data.events, early), late)


def rewrite_late_days(
    spark: SparkSession, data_dir: str, divide: date = NEW_YEAR
) -> DataFrame:
    """Load later deliveries into a fact table partitioned by play date and return each date's change status."""
    data = Dataset(spark, data_dir)
    songplays = Warehouse.temporary(spark).table(facts.SONGPLAYS_BY_DATE)
    early, late = split_into_loads(data.events, divide)
    facts.add_by_date(songplays, early, data.catalog)
    initial_counts = songplays.read().groupBy("play_date").count().collect()
    before = local_dataframe(
        spark, initial_counts, "play_date date, rows_before bigint"
    )
    facts.add_by_date(songplays, late, data.catalog)
    after = songplays.read().groupBy("play_date").agg(F.count("*").alias("rows_after"))
    action = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") > F.col("rows_before"), "changed")
        .otherwise("untouched")
    )
    counts_by_date = after.join(before, "play_date", "left").fillna(0, "rows_before")
    return counts_by_date.select(
        "play_date", "rows_before", "rows_after", action.alias("action")
    )


def upsert_users(
    spark: SparkSession, data_dir: str, divide: date = NEW_YEAR
) -> DataFrame:
    """Upsert later deliveries into a users table and return one row per user with its merge action."""
    warehouse = Warehouse.temporary(spark)
    early, late = split_into_loads(Dataset(spark, data_dir).events, divide)
    merges.merge_users(warehouse, early)
    return merges.merge_users(warehouse, late).read()


def upsert_songs(
    spark: SparkSession, data_dir: str, divide: date = NEW_YEAR
) -> DataFrame:
    """Upsert additions and corrections into a songs table and return one row per song with its merge action."""
    warehouse = Warehouse.temporary(spark)
    early, late = split_into_loads(Dataset(spark, data_dir).catalog, divide)
    merges.merge_songs(warehouse, early)
    return merges.merge_songs(warehouse, late).read().drop("delivery_date")


def user_level_history(
    spark: SparkSession, data_dir: str, divide: date = NEW_YEAR
) -> DataFrame:
    """Store each user's free and paid periods, then merge later deliveries into them."""
    warehouse = Warehouse.temporary(spark)
    early, late = split_into_loads(Dataset(spark, data_dir).events, divide)
    merges.merge_level_history(warehouse, early)
    return merges.merge_level_history(warehouse, late).read()


def compact_staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered staged events and store the result."""
    table = Warehouse.temporary(spark).table(COMPACT_EVENTS)
    table.replace(log.compact_events(Dataset(spark, data_dir).events))
    return table.read()


def colocated_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events and catalog by artist name, run a colocated join and return totals per artist."""
    data = Dataset(spark, data_dir)
    staging = ColocatedStaging(Warehouse.temporary(spark), shuffle_partitions(spark))
    staging.store(data.events, data.catalog)
    return staging.totals_per_artist()


def run_colocated_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw deliveries into staging bucketed by artist name, build the star schema and return the fact table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    staging = ColocatedStaging(warehouse, shuffle_partitions(spark))
    staging.store(data.events, data.catalog)
    etl.colocated_load(staging, data.feeds)
    return warehouse.table(SONGPLAYS).read()


def reload_feed_folders(
    spark: SparkSession, data_dir: str, divide: date = date(2025, 2, 4)
) -> DataFrame:
    """Load early files, all files, then all valid files, ignoring their dates. Return row and file counts per run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    snapshots = zip(
        _growing_feed(
            data.log_lines, parse_log(data.log_lines, data.log_paths), divide
        ),
        _growing_feed(data.song_files, parse_catalog(data.song_files), divide),
    )
    reports = []
    for run_no, (lines, song_files) in enumerate(snapshots, start=1):
        feeds = Feeds(lines, data.log_paths, song_files).as_delivery_of(
            divide + timedelta(days=run_no)
        )
        files_loaded = {spec.name: 0 for spec in STAGING_TABLES}
        for load in etl.daily_load(warehouse, feeds):
            files_loaded[load.table_name] += load.files * (
                load.state == deliveries.ACCEPTED
            )
        row_counts = inventory.collect_table_metrics(
            warehouse, WAREHOUSE_TABLES, row_count=inventory.rows
        ).collect()
        reports += [
            (run_no, name, row_count, files_loaded.get(name))
            for name, row_count in row_counts
        ]
    return local_dataframe(
        spark,
        reports,
        "run_no int, table_name string, row_count bigint, files_loaded bigint",
    )


def _growing_feed(raw: DataFrame, parsed: DataFrame, divide: date) -> list[DataFrame]:
    """Return three feed snapshots: files delivered before ``divide``, all files, and valid files only."""
    flag_exprs = (F.min("delivery_date") < divide).alias("is_early"), F.bool_or(
        is_bad()
    ).alias("is_bad")
    file_flags = materialize(
        union_all([parsed, raw]).groupBy("file_path").agg(*flag_exprs)
    )
    early_files, valid_files = (
        file_flags.where(condition).select("file_path")
        for condition in ("is_early", "NOT is_bad")
    )
    return [
        skew_join(raw, early_files, ["file_path"], "left_semi"),
        raw,
        skew_join(raw, valid_files, ["file_path"], "left_semi"),
    ]


def retract_deliveries(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 9),
    end_date: date = date(2024, 12, 15),
) -> DataFrame:
    """Retract deliveries in an inclusive date range and return the keys with deleted rows in each star table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    etl.append_load(warehouse, data.events, data.catalog)
    return removals.retract(
        warehouse,
        [
            start_date + timedelta(days)
            for days in range((end_date - start_date).days + 1)
        ],
    )


def erase_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Populate a warehouse, erase users with no events since the cutoff and return affected row counts per user."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    etl.append_load(warehouse, data.events, data.catalog)
    return removals.erase_inactive(warehouse, cutoff)


def evolve_log_schema(
    spark: SparkSession, data_dir: str, divide: date = date(2025, 2, 7)
) -> DataFrame:
    """Add three log fields to a populated staging table, continue loading and return usage grouped by their values."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    staging = warehouse.table(STAGING_EVENTS)
    early = split_into_loads(data.log_lines, divide)[0]
    staging.append(repartition_if_underparallelized(data.events), regroup=False)
    etl.stage_log(warehouse, early, data.log_paths)
    evolution.add_log_fields(warehouse, early, data.log_paths, NEW_LOG_FIELDS)
    etl.stage_log(warehouse, data.log_lines, data.log_paths)
    metrics = {
        "event_rows": F.count("*"),
        "play_rows": F.count_if(log.is_play()),
        "users": F.count_distinct("user_id"),
    }
    events = staging.snapshot(whole=True)
    usage = with_sized_partitions(events, events.count()).groupBy(
        "delivery_date", *NEW_LOG_FIELDS
    )
    return ScratchDirectory(spark).store(
        usage.agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
