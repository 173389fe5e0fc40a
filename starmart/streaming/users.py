"""Streaming jobs that maintain each user's current state and visits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null, union_all
from starmart.schema import BIGINT, BOOLEAN, STRING, Field, TableSpec
from starmart.star.log import select_with_request_key, is_play
from starmart.streaming import live
from starmart.streaming.batches import (
    REQUEST_KEY_FIELDS,
    StreamJob,
    make_deduplicating_handler,
)
from starmart.streaming.live import WEEK, LiveTable, Revision
from starmart.warehouse import Warehouse

IDLE_TIMEOUT_MS = 30 * clock.MINUTE_MS


def _bigint_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, BIGINT) for name in names)


USER_STATE = LiveTable(
    "user_state",
    _bigint_fields("user_id"),
    (
        Field("level", STRING),
        *_bigint_fields("first_ts", "last_ts", "rows_seen", "play_rows"),
    ),
    weekly=False,
)
VISIT_LEDGER = TableSpec(
    "visit_ledger", (*REQUEST_KEY_FIELDS, Field("is_play", BOOLEAN)), week_of="ts"
)
VISITS = LiveTable(
    "visits",
    _bigint_fields("user_id", "start_ts"),
    _bigint_fields("end_ts", "requests", "plays"),
)

# Sentinel partition for the few visits that a request from another week could extend.
# The date is not a Monday, so it cannot collide with a real week.
_CROSS_WEEK_PARTITION = clock.EPOCH


def user_state_job(events: DataFrame) -> StreamJob:
    """Build the job that maintains ``user_state``: each user's level, first and last activity, and running counts.

    Spark's state store holds one small row per user and emits the users that a batch changed.
    """
    latest_level = F.max(F.when(all_not_null("level"), F.struct("ts", "level")))[
        "level"
    ]
    states = (
        events.where(all_not_null("user_id", "ts"))
        .groupBy("user_id")
        .agg(
            latest_level.alias("level"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("rows_seen"),
            F.count_if(is_play()).alias("play_rows"),
        )
    )
    return StreamJob(USER_STATE, states, _upsert_states, "update")


def _upsert_states(warehouse: Warehouse, changed: DataFrame, batch_id: int) -> None:
    table = warehouse.table(USER_STATE.spec)
    # rows_seen increases monotonically, so it can serve as the row version.
    table.append(
        changed.withColumns({"version": F.col("rows_seen"), "removed": F.lit(False)})
    )
    if (batch_id + 1) % live.COMPACT_EVERY == 0:
        table.replace(USER_STATE.newest(table.read()))


def visits_job(events: DataFrame) -> StreamJob:
    """Build the job that sessionizes requests into ``visits`` with a 30-minute gap. Late rows extend or merge visits."""
    requests = events.where(all_not_null("user_id", "ts")).withColumn(
        "is_play", is_play()
    )
    return StreamJob(
        VISITS,
        select_with_request_key(requests, "is_play"),
        make_deduplicating_handler(VISIT_LEDGER, _update_visits),
    )


def _update_visits(revision: Revision, requests: DataFrame, weeks: list[date]) -> None:
    """Merge new requests into stored visits, using each visit's time range and totals in place of its old requests.

    Requests in the same 30-minute bucket belong to one visit, so a user's week is pre-aggregated to at most 336 rows.
    """
    partial_visits = requests.groupBy(
        "user_id", clock.floor_div(F.col("ts"), IDLE_TIMEOUT_MS).alias("slot")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("requests"),
        F.count_if("is_play").alias("plays"),
    )
    stored_visits = revision.before(
        VISITS, [*weeks, _CROSS_WEEK_PARTITION], requests.select("user_id")
    )

    user_window = Window.partitionBy("user_id").orderBy("start_ts", "slot")
    previous_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = union_all([partial_visits, stored_visits]).withColumn(
        "paused", F.col("start_ts") - previous_max_end_ts > IDLE_TIMEOUT_MS
    )
    merged_visits = with_gap_flag.withColumn(
        "visit_no", F.count_if("paused").over(user_window)
    ).groupBy("user_id", "visit_no")
    merged_visits = merged_visits.agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        F.sum("requests").alias("requests"),
        F.sum("plays").alias("plays"),
        F.count("slot").alias("new_parts"),
        F.collect_list(F.when(all_not_null(WEEK), F.struct("start_ts", WEEK))).alias(
            "replaced"
        ),
    )

    first_week = clock.week_start(F.col("start_ts") - IDLE_TIMEOUT_MS)
    last_week = clock.week_start(F.col("end_ts") + IDLE_TIMEOUT_MS)
    current_key = F.struct(
        "start_ts",
        F.when(first_week == last_week, first_week)
        .otherwise(F.lit(_CROSS_WEEK_PARTITION))
        .alias(WEEK),
    )
    affected_keys = F.array_union("replaced", F.array(current_key))
    changed = merged_visits.where(F.col("new_parts") > 0).withColumn(
        "place", F.explode(affected_keys)
    )
    updates = changed.select(
        "user_id",
        "place.*",
        "end_ts",
        "requests",
        "plays",
        (F.col("place") != current_key).alias("removed"),
    )
    revision.upsert(VISITS, updates, [*weeks, _CROSS_WEEK_PARTITION])
