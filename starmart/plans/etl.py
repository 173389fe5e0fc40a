"""The warehouse's main ETL jobs, from raw feeds to the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import repartition_if_underparallelized
from starmart.plans import builds
from starmart.plans.colocation import ColocatedStaging
from starmart.plans.deliveries import (
    DELIVERY_JOURNAL,
    Delivery,
    DeliveryJournal,
    loaded_files,
    stage_deliveries,
)
from starmart.plans.facts import PLAYED_TRACKS, StagedFeeds
from starmart.schema import (
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
)
from starmart.session import run_concurrently
from starmart.sources.feeds import Feeds
from starmart.sources.path_map import JsonPath
from starmart.sources.records import parse_catalog, parse_log
from starmart.star.dimensions import build_dimension_rows
from starmart.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


def create_tables(warehouse: Warehouse) -> None:
    """Create the seven warehouse tables if they don't exist."""
    for spec in WAREHOUSE_TABLES:
        warehouse.table(spec)


def reset(warehouse: Warehouse) -> list[str]:
    """Drop the seven warehouse tables, including their data and journals, and recreate them empty.

    A failed step is logged and the remaining steps still run. Returns the failed steps.
    """
    journals = (
        builds.BUILD_JOURNAL,
        DELIVERY_JOURNAL,
        PLAYED_TRACKS,
        *map(loaded_files, STAGING_TABLES),
    )
    drop_steps = [
        ("drop", warehouse.drop, spec) for spec in (*journals, *WAREHOUSE_TABLES)
    ]
    create_steps = [("create", warehouse.table, spec) for spec in WAREHOUSE_TABLES]
    failed_steps = []
    for action, run_step, spec in drop_steps + create_steps:
        try:
            run_step(spec)
        except (PySparkException, Py4JJavaError) as error:
            logger.error("could not %s %s: %s", action, spec.name, error)
            failed_steps.append(f"{action} {spec.name}")
    return failed_steps


def staged_rows(warehouse: Warehouse) -> StagedFeeds:
    return StagedFeeds(*(warehouse.table(spec).snapshot() for spec in STAGING_TABLES))


def stage_log(
    warehouse: Warehouse, lines: DataFrame, paths: Sequence[JsonPath]
) -> list[Delivery]:
    """Load new log files into ``staging_events``."""
    staging = warehouse.table(STAGING_EVENTS)
    return stage_deliveries(
        staging, DeliveryJournal(warehouse), lines, _log_parser(staging, paths)
    )


def stage_catalog(warehouse: Warehouse, song_files: DataFrame) -> list[Delivery]:
    """Load new catalog files into ``staging_songs``."""
    return stage_deliveries(
        warehouse.table(STAGING_SONGS),
        DeliveryJournal(warehouse),
        song_files,
        parse_catalog,
    )


def full_load(warehouse: Warehouse, feeds: Feeds) -> list[Delivery]:
    """Stage both feeds, events first, and rebuild the star schema from all staged rows."""
    journal, deliveries = _stage_feeds(warehouse, feeds)
    builds.refresh(warehouse, *staged_rows(warehouse))
    journal.record_published()
    return deliveries


def colocated_load(staging: ColocatedStaging, feeds: Feeds) -> list[Delivery]:
    """Like ``full_load``, but with staging tables that are bucketed by artist name and joined without a shuffle."""
    _, deliveries = _stage_into(staging.events, staging.catalog, feeds)
    with staging.songplay_rows() as songplays:
        staged = staging.rows()
        star_tables = {SONGPLAYS: songplays, **build_dimension_rows(*staged)}
        builds.store_star(staging.events.warehouse, star_tables, events=staged.events)
    return deliveries


def daily_load(warehouse: Warehouse, feeds: Feeds) -> list[Delivery]:
    """Stage all new files, regardless of their location, and incrementally load them into the star schema.

    Deliveries are marked as published only after the star schema is updated, so an interrupted run is completed
    by the next one.
    """
    journal, deliveries = _stage_feeds(warehouse, feeds)
    new_dates = [list(journal.unpublished(spec)) for spec in STAGING_TABLES]
    if any(new_dates):
        staged = staged_rows(warehouse)
        is_new = [F.col("delivery_date").isin(dates) for dates in new_dates]
        old = StagedFeeds(
            *(rows.where(~condition) for rows, condition in zip(staged, is_new))
        )
        new = StagedFeeds(
            *(rows.where(condition) for rows, condition in zip(staged, is_new))
        )
        builds.extend_star(warehouse, old, new)
        journal.record_published()
    return deliveries


def append_load(warehouse: Warehouse, events: DataFrame, catalog: DataFrame) -> None:
    """Append typed rows to staging, then append the star schema rows built from all staged rows.

    This is meant for an empty warehouse. On a populated one it duplicates the existing star schema rows, with new
    fact keys; use ``daily_load`` to avoid that.
    """
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.table(STAGING_EVENTS).append,
            repartition_if_underparallelized(events),
            regroup=False,
        ),
        partial(
            warehouse.table(STAGING_SONGS).append,
            repartition_if_underparallelized(catalog),
            regroup=False,
        ),
    )
    builds.append_star(warehouse, *staged_rows(warehouse))


def _stage_feeds(
    warehouse: Warehouse, feeds: Feeds
) -> tuple[DeliveryJournal, list[Delivery]]:
    create_tables(warehouse)
    return _stage_into(*map(warehouse.table, STAGING_TABLES), feeds)


def _stage_into(
    events: Table, catalog: Table, feeds: Feeds
) -> tuple[DeliveryJournal, list[Delivery]]:
    journal = DeliveryJournal(events.warehouse)
    parse = _log_parser(events, feeds.log_paths)
    log_deliveries = stage_deliveries(
        events, journal, feeds.log_lines, parse, feeds.log_listing
    )
    catalog_deliveries = stage_deliveries(
        catalog, journal, feeds.song_files, parse_catalog, feeds.catalog_listing
    )
    return journal, log_deliveries + catalog_deliveries


def _log_parser(
    staging: Table, paths: Sequence[JsonPath]
) -> Callable[[DataFrame], DataFrame]:
    return partial(parse_log, paths=paths, further=staging.added_columns)
