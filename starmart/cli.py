"""Command-line interface: ``python -m starmart JOB [--config FILE] [--SETTING VALUE ...]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import ConfigError, JobConfig
from starmart.functions.clock import EPOCH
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
from starmart.quality import constraints
from starmart.quality.audit import diff_tables
from starmart.quality.feeds import validate_deliveries
from starmart.registry import discover_queries
from starmart.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from starmart.scratch import materialize
from starmart.session import build_session
from starmart.sources.dataset import Dataset, split_into_loads
from starmart.sources.feeds import read_log, stream_log
from starmart.sources.path_map import read_path_map
from starmart.sources.records import parse_catalog, parse_log
from starmart.streaming import counts, ingest, songplays, users
from starmart.streaming.batches import StreamJob
from starmart.warehouse import Warehouse, drop_temporary_warehouses, table_exists

logger = logging.getLogger("starmart")

_MAX_DISPLAY_ROWS = 50

_STREAMING_JOBS = {
    "songplays": lambda events, dataset: songplays.songplays_job(
        events, dataset.catalog
    ),
    "both-feeds": lambda events, dataset: songplays.two_feed_job(
        events, dataset.stream(STAGING_SONGS)
    ),
    "user-state": lambda events, _: users.user_state_job(events),
    "visits": lambda events, _: users.visits_job(events),
    "hourly-plays": lambda events, _: counts.hourly_plays_job(events),
    "trending": lambda events, _: counts.trending_job(events),
}
_LIVE_TABLES = (
    users.USER_STATE,
    users.VISITS,
    counts.HOURLY_PLAYS,
    counts.LATE_PLAYS,
    counts.TRENDING_ARTISTS,
)


class JobFailed(Exception):
    """Raised when a job runs to completion with one or more failed steps."""


@dataclass
class Jobs:
    """CLI jobs, one per public method. Each method's one-line docstring is used as its help text."""

    spark: SparkSession
    config: JobConfig
    options: argparse.Namespace

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse.open(
            self.spark, self.config.required("warehouse"), self.config.database
        )

    @cached_property
    def _staged(self) -> Dataset:
        return Dataset(self.spark, self.config.staged_input)

    def reset(self) -> None:
        """Drop and recreate the seven warehouse tables, deleting all of their data."""
        if failed_steps := etl.reset(self._warehouse):
            raise JobFailed(f"could not {', '.join(failed_steps)}")

    def etl(self) -> None:
        """Load both raw feeds into staging and rebuild the star schema."""
        etl.full_load(self._warehouse, self.config.feeds.open(self.spark))
        self._show_sizes(WAREHOUSE_TABLES)

    def daily(self) -> None:
        """Incrementally load new files into the star schema."""
        etl.daily_load(self._warehouse, self.config.feeds.open(self.spark))
        self._show_sizes(WAREHOUSE_TABLES)

    def reload(self) -> None:
        """Like daily, but for undated feeds: treat each feed's new files as one delivery dated today."""
        today = datetime.now(UTC).date()
        feeds = replace(self.config.feeds, undated=today).open(self.spark)
        etl.daily_load(self._warehouse, feeds.as_delivery_of(today))
        self._show_sizes(WAREHOUSE_TABLES)

    def colocated(self) -> None:
        """Like etl, but bucket the staging tables by artist name to join them without a shuffle."""
        staging = ColocatedStaging(self._warehouse, self.options.buckets)
        etl.colocated_load(staging, self.config.feeds.open(self.spark))
        self._show_sizes(STAR_TABLES)

    def retract(self) -> None:
        """Remove mistakenly loaded deliveries from staging and the star schema."""
        _show(removals.retract(self._warehouse, self.options.deliveries))

    def erase(self) -> None:
        """Erase users inactive since a given date, keeping their requests with personal data removed."""
        _show(removals.erase_inactive(self._warehouse, self.options.inactive_since))

    def widen(self) -> None:
        """Add new log fields to staging_events and backfill existing rows from the raw log."""
        lines = read_log(
            self.spark,
            self.config.required("log"),
            self.config.undated_delivery or EPOCH,
        )
        path_map = read_path_map(self.spark, self.config.required("path_map"))
        evolution.add_log_fields(
            self._warehouse, lines, path_map, dict(self.options.field)
        )

    def append(self) -> None:
        """Append typed rows to staging, then append rows built from all staged data to the star tables."""
        dataset = Dataset(self.spark, self.config.required("staging"))
        etl.append_load(self._warehouse, dataset.events, dataset.catalog)
        self._show_sizes(WAREHOUSE_TABLES)

    def refresh(self) -> None:
        """Rebuild and overwrite the five star tables from staging."""
        builds.refresh(self._warehouse, self._staged.events, self._staged.catalog)
        self._show_sizes(STAR_TABLES)

    def resume(self) -> None:
        """Resume an interrupted star schema build, skipping completed tables."""
        builds.resume(self._warehouse, self._staged.events, self._staged.catalog)
        self._show_sizes(STAR_TABLES)

    def merge(self) -> None:
        """Merge staged deliveries into current_users, current_songs, level_history and songplays_by_date."""
        events = self._since(self._staged.events)
        catalog = self._since(self._staged.catalog)
        merges.merge_users(self._warehouse, events)
        merges.merge_songs(self._warehouse, catalog)
        merges.merge_level_history(self._warehouse, events)
        facts.add_by_date(
            self._warehouse.table(facts.SONGPLAYS_BY_DATE), events, self._staged.catalog
        )
        self._show_sizes(
            [
                merges.CURRENT_USERS,
                merges.CURRENT_SONGS,
                merges.LEVEL_HISTORY,
                facts.SONGPLAYS_BY_DATE,
            ]
        )

    def backfill(self) -> None:
        """Backfill the fact table with plays that only match late-arriving catalogue deliveries."""
        early_catalog, late_catalog = split_into_loads(
            self._staged.catalog, self.options.since
        )
        _show(
            facts.backfill(
                self._warehouse.table(SONGPLAYS),
                facts.StagedFeeds(self._staged.events, early_catalog),
                late_catalog,
            )
        )

    def validate(self) -> None:
        """Report which log deliveries a strict load would accept, without loading them."""
        lines = read_log(
            self.spark, self.config.required("log"), self.config.undated_delivery
        )
        path_map = read_path_map(self.spark, self.config.required("path_map"))
        _show(validate_deliveries(lines, path_map).sort("delivery_date"))

    def quarantine(self) -> None:
        """Write both feeds' invalid records and rejection reasons to log_quarantine and catalog_quarantine."""
        feeds = self.config.feeds.open(self.spark, numbered=True)
        records_by_table = {
            deliveries.LOG_QUARANTINE: parse_log(feeds.log_lines, feeds.log_paths),
            deliveries.CATALOG_QUARANTINE: parse_catalog(feeds.song_files),
        }
        for spec, records in records_by_table.items():
            deliveries.quarantine(self._warehouse.table(spec), records)
        self._show_sizes(list(records_by_table))

    def check(self) -> None:
        """Check the stored star tables' not-null, primary key and foreign key constraints."""
        star_tables = self._warehouse.read(STAR_TABLES)
        enforced_rules = self.options.enforce
        _show(constraints.null_counts(star_tables, "required" in enforced_rules))
        _show(constraints.repeated_keys(star_tables, "primary" in enforced_rules))
        _show(
            constraints.find_orphans(
                star_tables, star_tables, "foreign" in enforced_rules
            )
        )

    def audit(self) -> None:
        """Compare the stored star tables with a rebuild from staging, and fail if they differ."""
        rebuilt_tables = builds.star_rows(self._staged.events, self._staged.catalog)
        diff_df = materialize(
            diff_tables(self._warehouse.read(STAR_TABLES), rebuilt_tables)
        )
        _show(diff_df)
        if not diff_df.where("missing_rows + surplus_rows > 0").isEmpty():
            raise JobFailed(
                "the star differs from a rebuild; the job 'refresh' replaces it"
            )

    def ingest(self) -> None:
        """Parse raw log files into staging_events and streamed_quarantine as they arrive."""
        lines = stream_log(
            self.spark, self.config.required("log"), self.config.undated_delivery
        )
        self._follow(
            ingest.ingest_job(
                lines, read_path_map(self.spark, self.config.required("path_map"))
            )
        )

    def stream(self) -> None:
        """Update a live table from staged files as they arrive."""
        self._follow(
            _STREAMING_JOBS[self.options.name](
                self._staged.stream(STAGING_EVENTS), self._staged
            )
        )

    def query(self) -> None:
        """Run a named query and show its first rows or save the full result."""
        self._deliver(
            discover_queries()[self.options.name](self.spark, self.config.staged_input)
        )

    def sql(self) -> None:
        """Run a Spark SQL query against the warehouse and live tables, and show or save the result."""
        for spec, df in self._warehouse.read(WAREHOUSE_TABLES).items():
            df.createOrReplaceTempView(spec.name)
        for live_table in _LIVE_TABLES:
            if table_exists(self.spark, self._warehouse.location, live_table.spec):
                live_table.read(self._warehouse).createOrReplaceTempView(
                    live_table.name
                )
        self._deliver(self.spark.sql(self.options.statement))

    def _deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.parquet(self.options.output)
        else:
            _show(result_df)

    def _since(self, df: DataFrame) -> DataFrame:
        return split_into_loads(df, self.options.since)[-1]

    def _follow(self, job: StreamJob) -> None:
        job.start(self._warehouse, self.options.every).awaitTermination()
        _show(
            job.read(self._warehouse)
            .groupBy(F.lit(job.result.name).alias("table_name"))
            .count()
        )

    def _show_sizes(self, specs: Sequence[TableSpec]) -> None:
        _show(
            inventory.collect_table_metrics(
                self._warehouse, specs, row_count=inventory.rows
            )
        )


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", help="TOML file with any of the following settings"
    )
    for setting in fields(JobConfig):
        config_parser.add_argument(
            f"--{setting.name.replace('_', '-')}", help=setting.metadata["meaning"]
        )

    parser = argparse.ArgumentParser(
        prog="starmart", description="Load and analyse a music service's star schema."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    job_parsers = {
        name: subparsers.add_parser(
            name,
            parents=[config_parser],
            help=method.__doc__,
            description=method.__doc__,
        )
        for name, method in vars(Jobs).items()
        if not name.startswith("_")
    }
    subparsers.add_parser("list", help="List the named queries.")
    for name in ("merge", "backfill"):
        job_parsers[name].add_argument(
            "--since",
            type=date.fromisoformat,
            default=EPOCH,
            help="first delivery date to take",
        )
    for name in ("ingest", "stream"):
        job_parsers[name].add_argument(
            "--every", help="keep running at this interval, such as '10 minutes'"
        )
    job_parsers["stream"].add_argument("name", choices=_STREAMING_JOBS)
    job_parsers["colocated"].add_argument(
        "--buckets", type=int, required=True, help="the same number in every run"
    )
    job_parsers["retract"].add_argument(
        "deliveries", nargs="+", type=date.fromisoformat, metavar="DATE"
    )
    job_parsers["erase"].add_argument(
        "--inactive-since", type=date.fromisoformat, required=True, metavar="DATE"
    )
    job_parsers["widen"].add_argument(
        "--field",
        nargs=2,
        action="append",
        required=True,
        metavar=("COLUMN", "JSON_PATH"),
    )
    rules = ("required", "primary", "foreign")
    job_parsers["check"].add_argument(
        "--enforce",
        nargs="+",
        choices=rules,
        default=(),
        help="fail if these rules are broken",
    )
    job_parsers["query"].add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the job 'list'"
    )
    job_parsers["sql"].add_argument("statement")
    for name in ("query", "sql"):
        job_parsers[name].add_argument(
            "--output", help="new folder to store the result in, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    if options.job == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {query.__doc__}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session()
    try:
        overrides = {
            setting.name: getattr(options, setting.name)
            for setting in fields(JobConfig)
        }
        getattr(
            Jobs(spark, JobConfig.load(options.config, **overrides), options),
            options.job,
        )()
    except (
        ConfigError,
        JobFailed,
        constraints.ConstraintViolation,
        removals.ErasureError,
    ) as error:
        logger.error("%s", error)
        return 1
    finally:
        drop_temporary_warehouses(spark)
    return 0
