"""Shared event log constants and helpers for plays, sessions and request deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from starmart.operators.frames import all_not_null
from starmart.operators.sizing import repartition_by_keys, cluster_within_partitions
from starmart.schema import DOUBLE, LOG_COLUMNS, LOG_FIELDS

PLAY_PAGE = "NextSong"
OFFER_PAGE = "Upgrade"
UPGRADE_PAGE = "Submit Upgrade"
FREE = "free"
PAID = "paid"

# Session ids are not unique across users.
SESSION_KEY = ("user_id", "session_id")
TRACK_KEY = ("artist", "song")
CLIENT_COLUMNS = ("user_agent", "location")
REQUEST_KEY = ("user_id", "ts", *FINGERPRINT_COLUMNS)
# Exclude floating-point columns: Spark normalizes them for grouping, which would cause a second shuffle.
_REPARTITION_COLUMNS = [field.name for field in LOG_FIELDS if field.data_type != DOUBLE]


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def is_paid() -> Column:
    return F.col("level") == PAID


def is_error() -> Column:
    return F.col("status") >= 400


def sum_track_seconds(length: Column) -> Column:
    """Sum track lengths truncated to whole seconds, returning 0 if all are null."""
    return F.coalesce(F.sum(length.cast("bigint")), F.lit(0))


def filter_play_events(events: DataFrame) -> DataFrame:
    """Return play events with a non-null user and timestamp, including duplicates."""
    return events.where(is_play() & all_not_null("ts", "user_id"))


def sort_by_client(events: DataFrame) -> DataFrame:
    """Cluster events within partitions by the wide, repetitive client columns to improve shuffle compression."""
    return cluster_within_partitions(events, *CLIENT_COLUMNS)


def select_with_request_key(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and the request key: user, timestamp and a fingerprint of all log columns.

    Duplicates of a request share the same key, so they can be detected without shuffling all
    eighteen log columns, which are about ten times as wide.
    """
    selected_columns = dict.fromkeys((*REQUEST_KEY, *columns))
    return events.withColumns(fingerprint(LOG_COLUMNS)).select(*selected_columns)


def select_distinct_requests(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate requests and return their ``user_id``, ``ts`` and ``columns``."""
    return (
        select_with_request_key(events, *columns).distinct().drop(*FINGERPRINT_COLUMNS)
    )


def distinct_plays(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate plays and return their ``user_id``, ``ts`` and ``columns``."""
    return select_distinct_requests(filter_play_events(events), *columns)


def compact_events(events: DataFrame) -> DataFrame:
    """Return one row per request with all log columns, its first delivery date and its occurrence count."""
    # Most rows are unique, so map-side aggregation would hold a whole split in memory without shrinking the shuffle.
    requests = repartition_by_keys(
        events, events.count(), *_REPARTITION_COLUMNS
    ).groupBy(*LOG_COLUMNS)
    return requests.agg(
        F.min("delivery_date").alias("first_delivery"), F.count("*").alias("copies")
    )
