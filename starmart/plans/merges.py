"""Incremental upserts into dimensions with unique keys.

Merges are idempotent and order-independent: the stored result depends only on the set of rows merged so far.
Deliveries can therefore arrive late, out of order or more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.arrivals import LoadBounds
from starmart.operators.bloom import filter_by_bloom, split_by_bloom
from starmart.operators.frames import all_not_null, new_rows, union_all
from starmart.schema import (
    BIGINT,
    DELIVERY_DATE,
    INT,
    SONGS,
    STAGING_SONGS,
    STRING,
    USERS,
    Field,
    TableSpec,
)
from starmart.scratch import ScratchDirectory
from starmart.star.dimensions import SONG_RECENCY_COLUMNS, USER_RECENCY_COLUMNS
from starmart.star.history import build_level_periods, level_sightings
from starmart.warehouse import Table, Warehouse, partition_week

# What the latest merge did to a row: 'inserted', 'updated' or 'unchanged'.
_ACTION = Field("action", STRING)
_USER_ID = Field("user_id", BIGINT)
_LEVEL = Field("level", STRING)

CURRENT_USERS = USERS.variant("current_users", Field("last_ts", BIGINT), _ACTION)
CURRENT_SONGS = SONGS.variant("current_songs", DELIVERY_DATE, _ACTION)
SONGS_WITHOUT_IDS = STAGING_SONGS.variant("songs_without_ids")
LEVEL_SIGHTINGS = TableSpec(
    "level_sightings", (_USER_ID, Field("ts", BIGINT), _LEVEL), week_of="ts"
)
# Each user's first level observation per week, including those since superseded by late-arriving events.
FIRST_SIGHTINGS = TableSpec("first_sightings", LEVEL_SIGHTINGS.fields)
LEVEL_HISTORY = TableSpec(
    "level_history",
    (
        _USER_ID,
        Field("version", INT),
        _LEVEL,
        Field("valid_from", BIGINT),
        Field("valid_to", BIGINT),
    ),
)


def merge_users(warehouse: Warehouse, events: DataFrame) -> Table:
    """Upsert events into ``current_users``, ignoring events older than the user's stored record."""
    target = warehouse.table(CURRENT_USERS)
    recency_columns = ["last_ts", *USER_RECENCY_COLUMNS[1:]]
    _upsert_latest(
        target,
        events.where(all_not_null("user_id")).withColumnRenamed("ts", "last_ts"),
        recency_columns,
        recency_columns,
    )
    return target


def merge_songs(warehouse: Warehouse, catalog: DataFrame) -> Table:
    """Upsert catalog rows into ``current_songs``, quarantining those missing a required id in ``songs_without_ids``."""
    has_required_ids = all_not_null(*SONGS.required)
    quarantine_table = warehouse.table(SONGS_WITHOUT_IDS)
    quarantine_table.append(
        new_rows(catalog.where(~has_required_ids), quarantine_table.read())
    )
    target = warehouse.table(CURRENT_SONGS)
    _upsert_latest(
        target, catalog.where(has_required_ids), SONG_RECENCY_COLUMNS, SONGS.columns[1:]
    )
    return target


def _upsert_latest(
    target: Table,
    updates: DataFrame,
    recency_columns: Sequence[str],
    compare_columns: Sequence[str],
) -> None:
    """Keep the latest version per key across stored and incoming rows, using one aggregation instead of a join."""
    key = target.spec.key
    version = F.struct(*recency_columns)
    stored = target.read().select(key, version.alias("new"), version.alias("old"))
    versions = union_all([stored, updates.select(key, version.alias("new"))])
    merged = versions.groupBy(key).agg(
        F.max("new").alias("new"), F.max("old").alias("old")
    )
    new, old = (
        F.struct([f"{side}.{column}" for column in compare_columns])
        for side in ("new", "old")
    )
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(new == old, "unchanged")
        .otherwise("updated")
    )
    target.replace(merged.select(key, "new.*", action.alias("action")))


def merge_level_history(warehouse: Warehouse, events: DataFrame) -> Table:
    """Merge events into the SCD Type 2 table ``level_history``, closing, shifting or splitting validity periods.

    When a late event splits a period, the next level observation is needed to determine when the previous level
    resumed, so deduplicated observations are stored too. That observation is either in the late event's week or the
    first of a later week. A merge therefore reads only the ``level_sightings`` partitions for the incoming weeks,
    and leaves other users' periods unchanged.
    """
    history, observations, first_observations = (
        warehouse.table(spec)
        for spec in (LEVEL_HISTORY, LEVEL_SIGHTINGS, FIRST_SIGHTINGS)
    )
    incoming = level_sightings(events)
    with ScratchDirectory(warehouse.spark) as scratch:
        if observations.is_empty():
            new_observations = week_observations = period_inputs = scratch.store(
                incoming.distinct()
            )
            unaffected = history.read().limit(0)
        else:
            bounds = LoadBounds(incoming)
            new_observations = scratch.store(
                new_rows(
                    incoming, bounds.narrow(observations.read_partitions(bounds.weeks))
                )
            )
            if not (weeks := observations.weeks_of(new_observations)):
                return history
            # Bloom filter false positives are the same users in each call, so their periods are rebuilt unchanged.
            affected, unaffected = split_by_bloom(
                history.read(), new_observations, ["user_id"]
            )
            week_observations = new_observations.union(
                filter_by_bloom(
                    observations.read_partitions(weeks), new_observations, ["user_id"]
                )
            )
            period_starts = affected.select("user_id", "valid_from", "level")
            period_inputs = week_observations.union(period_starts).union(
                _first_of_each_week(
                    filter_by_bloom(
                        first_observations.read(), new_observations, ["user_id"]
                    )
                )
            )
        history.replace(
            unaffected.unionByName(
                build_level_periods(period_inputs, like=week_observations)
            )
        )
        first_observations.append(_first_of_each_week(week_observations))
        # Append last, so that retrying an interrupted merge treats the same observations as new.
        observations.append(new_observations)
    return history


def _first_of_each_week(observations: DataFrame) -> DataFrame:
    """Return each user's first observation per week. On timestamp ties, the greatest level takes precedence."""
    first = F.max(F.struct(F.bitwise_not("ts"), "level", "ts")).alias("first")
    by_user_week = observations.groupBy("user_id", partition_week(LEVEL_SIGHTINGS))
    return by_user_week.agg(first).select("user_id", "first.ts", "first.level")
