"""Deletion jobs that retract deliveries loaded by mistake and erase users past the retention limit.

Both jobs derive the rows to delete from staging, and update the star schema first and staging last, with one commit
per table. Rerunning an interrupted job therefore completes it. Remaining songplays keep their ids, and only the
affected partitions are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.arrivals import LoadBounds
from starmart.operators.bloom import filter_by_bloom, split_by_bloom
from starmart.operators.frames import all_not_null, new_rows, union_all
from starmart.operators.skew import is_broadcastable, skew_join
from starmart.plans.etl import staged_rows
from starmart.plans.facts import StagedFeeds, match_plays_to_listings
from starmart.schema import (
    ARTISTS,
    SONGPLAY_COLUMNS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_TABLES,
    TIME,
    USERS,
    TableSpec,
)
from starmart.scratch import ScratchDirectory, materialize
from starmart.session import run_concurrently
from starmart.star import dimensions, fact
from starmart.warehouse import Table, Warehouse

PERSONAL_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "gender",
    "registration",
    "session_id",
    "location",
    "user_agent",
)


class ErasureError(Exception):
    """Raised when rows of an erased user remain in storage."""


def retract(warehouse: Warehouse, delivery_dates: Collection[date]) -> DataFrame:
    """Delete both feeds' deliveries for the given dates, and the star schema rows derived only from them.

    The files remain marked as loaded, so later loads don't reingest them. Returns (table_name, key_value,
    rows_before, rows_after) for each user, song, artist or epoch second with rows deleted from a star table.
    """
    staged = staged_rows(warehouse)
    is_retracted = F.col("delivery_date").isin(list(delivery_dates))
    retracted, retained = (
        StagedFeeds(*(df.where(condition) for df in staged))
        for condition in (is_retracted, ~is_retracted)
    )
    with ScratchDirectory(warehouse.spark) as scratch:
        rows_to_retract = _find_rows_to_retract(staged, retracted, retained, scratch)
        deletions = {
            warehouse.table(spec): scratch.store(df)
            for spec, df in rows_to_retract.items()
        }
        before = scratch.store(
            union_all(
                _rows_per_subject(*deletion, "rows_before")
                for deletion in deletions.items()
            )
        )
        run_concurrently(
            warehouse.spark,
            *(partial(_delete, *deletion) for deletion in deletions.items()),
        )
        after = union_all(
            _rows_per_subject(*deletion, "rows_after") for deletion in deletions.items()
        )
        report = before.join(after, ["table_name", "key_value"], "left").fillna(
            0, "rows_after"
        )
        report = materialize(report.where(F.col("rows_after") < F.col("rows_before")))
    for staging in map(warehouse.table, STAGING_TABLES):
        staging.replace_partitions(staging.read().limit(0), delivery_dates)
    return report


def erase_inactive(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Erase users with no events on or after the cutoff. Their events are retained with the PII columns set to null.

    Returns (user_id, last_ts, event_rows, songplay_rows, user_rows) for each erased user. Raw files and tables
    derived by merges or streaming jobs are not modified.
    """
    tables = {
        name: warehouse.table(spec)
        for name, spec in (
            ("event_rows", STAGING_EVENTS),
            ("songplay_rows", SONGPLAYS),
            ("user_rows", USERS),
        )
    }
    staging, songplays, users = tables.values()
    user_records = union_all(
        table.read().select(
            "user_id", F.lit(True).alias(name), *["ts"] * (table is staging)
        )
        for name, table in tables.items()
    )
    counts = (F.count(name).alias(name) for name in tables)
    user_activity = (
        user_records.where(all_not_null("user_id"))
        .groupBy("user_id")
        .agg(F.max("ts").alias("last_ts"), *counts)
    )
    report = materialize(
        user_activity.where(
            F.coalesce(F.col("last_ts") < clock.date_to_epoch_ms(cutoff), F.lit(True))
        )
    )
    inactive_ids = report.select("user_id")

    def read_inactive_user_rows(table: Table) -> DataFrame:
        return skew_join(
            filter_by_bloom(table.read(), inactive_ids, ["user_id"]),
            inactive_ids,
            ["user_id"],
            "left_semi",
        )

    _delete(
        songplays, inactive_ids, songplays.weeks_of(read_inactive_user_rows(songplays))
    )
    _delete(users, inactive_ids)
    affected_dates = [
        day
        for (day,) in read_inactive_user_rows(staging)
        .select("delivery_date")
        .distinct()
        .collect()
    ]
    erasure_flags = inactive_ids.withColumn("is_erased", F.lit(True))
    events = _join_preserving_partitions(
        staging, _stored(staging, affected_dates), erasure_flags, "user_id", "left"
    )
    redacted_columns = {
        name: F.when(F.col("is_erased").isNull(), F.col(name))
        for name in PERSONAL_COLUMNS
    }
    staging.replace_partitions(events.withColumns(redacted_columns), regroup=False)

    if not union_all(
        read_inactive_user_rows(table).select("user_id") for table in tables.values()
    ).isEmpty():
        raise ErasureError("rows of erased users are still stored")
    return report


def _find_rows_to_retract(
    staged: StagedFeeds,
    retracted: StagedFeeds,
    retained: StagedFeeds,
    scratch: ScratchDirectory,
) -> dict[TableSpec, DataFrame]:
    """Return star schema rows derived from retracted rows, excluding those also derivable from retained rows.

    Retained rows are filtered to the affected keys before the shuffle.
    """
    removed_tracks = scratch.store(
        fact.find_new_tracks(retained.catalog, retracted.catalog)
    )
    plays = match_plays_to_listings(retained.events, removed_tracks).select(
        SONGPLAY_COLUMNS
    )
    plays = scratch.store(
        plays.union(fact.match_plays_to_catalog(retracted.events, staged.catalog))
    )
    candidate_duplicates = LoadBounds(
        plays.withColumnRenamed("start_time", "ts")
    ).narrow(retained.events)
    rows_to_retract = {
        SONGPLAYS: new_rows(
            plays, fact.match_plays_to_catalog(candidate_duplicates, retained.catalog)
        )
    }

    events = [
        feeds.events.withColumn("second", clock.epoch_second("ts"))
        for feeds in (retracted, retained)
    ]
    catalogs = [retracted.catalog, retained.catalog]
    for spec, build, (retracted_df, retained_df), key in (
        (USERS, dimensions.user_rows, events, "user_id"),
        (SONGS, dimensions.song_rows, catalogs, "song_id"),
        (ARTISTS, dimensions.artist_rows, catalogs, "artist_id"),
        (TIME, dimensions.time_rows, events, "second"),
    ):
        rows_to_retract[spec] = new_rows(
            build(retracted_df),
            build(filter_by_bloom(retained_df, retracted_df, [key])),
        )
    return rows_to_retract


def _delete(
    table: Table, lost: DataFrame, weeks: Collection[date] | None = None
) -> None:
    """Delete rows that match a row of ``lost`` on all of its columns, using null-safe equality."""
    if lost.isEmpty():
        return
    join_key = F.struct(lost.columns).alias("identity")

    def drop_matching_rows(df: DataFrame) -> DataFrame:
        return _join_preserving_partitions(
            table,
            df.select("*", join_key),
            lost.select(join_key),
            "identity",
            "left_anti",
        )

    if table.spec.week_of:
        weeks = table.weeks_of(lost) if weeks is None else weeks
        table.replace_partitions(
            drop_matching_rows(_stored(table, weeks)), weeks, regroup=False
        )
    else:
        table.replace(drop_matching_rows(table.read()))


def _stored(table: Table, partitions: Collection[date]) -> DataFrame:
    return table.snapshot(whole=True).where(
        F.col(table.spec.partition.name).isin(list(partitions))
    )


def _join_preserving_partitions(
    table: Table, df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a left or anti join, keeping rows clustered by table partition. Only potential matches are shuffled."""
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    candidates, unmatched = split_by_bloom(df, lookup, [key])
    joined = skew_join(candidates, lookup, [key], how)
    return union_all(
        [
            unmatched,
            (
                joined.hint("rebalance", table.spec.partition.name)
                if table.spec.partition
                else joined
            ),
        ]
    )


def _rows_per_subject(table: Table, lost: DataFrame, count_alias: str) -> DataFrame:
    """Count the stored rows for each user, song, artist or epoch second referenced in ``lost``."""
    key_column = F.col("user_id" if table.spec == SONGPLAYS else table.spec.key)
    key_value = (
        (
            clock.timestamp_to_epoch_second(key_column)
            if table.spec == TIME
            else key_column
        )
        .cast("string")
        .alias("key_value")
    )
    affected_keys = lost.select(key_value)
    counts = (
        filter_by_bloom(table.read().select(key_value), affected_keys, ["key_value"])
        .groupBy("key_value")
        .count()
    )
    counts = counts.join(affected_keys.distinct(), "key_value")
    return counts.select(
        F.lit(table.spec.name).alias("table_name"),
        "key_value",
        F.col("count").alias(count_alias),
    )
