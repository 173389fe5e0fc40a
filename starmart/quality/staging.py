"""Data quality checks on staged data: completeness, skew and reconciliation with the fact table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from starmart.functions import clock
from starmart.operators.frames import all_not_null, local_dataframe, union_all
from starmart.operators.groups import Groups, previous
from starmart.operators.skew import skew_join
from starmart.schema import DOUBLE, STRING
from starmart.scratch import materialize
from starmart.star.fact import (
    SONG_ID_COLUMNS,
    select_matchable_tracks,
    select_tracks_with_ids,
)
from starmart.star.log import (
    REQUEST_KEY,
    SESSION_KEY,
    TRACK_KEY,
    select_with_request_key,
    is_play,
    filter_play_events,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's exact null count, distinct count, top value frequency and maximum string size in bytes.

    Each table is scanned once. Values are pre-aggregated before the shuffle, so frequent values add little cost.
    """
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        values = F.posexplode(F.array([_as_text(field) for field in df.schema]))
        unpivoted_dfs.append(
            df.select(values).select(
                (F.col("pos") + len(columns)).alias("column_no"), "col"
            )
        )
        columns += [
            (table_name, field.name, field.dataType == STRING) for field in df.schema
        ]

    value_count = F.col("count")
    is_not_null = F.col("col").isNotNull()
    column_stats = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "col")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(value_count).alias("row_count"),
            F.sum(F.when(~is_not_null, value_count)).alias("null_count"),
            F.count("col").alias("distinct_count"),
            F.max(F.when(is_not_null, value_count)).alias("top_count"),
            F.max(F.octet_length("col")).alias("max_bytes"),
        )
    )
    column_metadata = local_dataframe(
        column_stats.sparkSession,
        [(column_no, *column) for column_no, column in enumerate(columns)],
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    profile = column_metadata.join(column_stats, "column_no", "left")
    profile = profile.fillna(
        0, ["row_count", "null_count", "distinct_count", "top_count"]
    )
    return profile.withColumn(
        "max_bytes", F.when(F.col("is_text"), F.col("max_bytes"))
    ).drop("column_no", "is_text")


def _as_text(field: StructField) -> Column:
    # Adding 0.0 normalizes -0.0 to 0.0, so these equal values cast to the same string.
    value = F.col(field.name)
    return (value + 0.0 if field.dataType == DOUBLE else value).cast("string")


def reconcile_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count each delivery's events by outcome: loaded into the fact table, or the first reason for exclusion.

    Events are pre-aggregated by track, so the join has at most one row per delivery for any track.
    """
    exclusion_reason = (
        F.when(~is_play().eqNullSafe(True), "other_page")
        .when(F.col("ts").isNull(), "no_ts")
        .when(F.col("user_id").isNull(), "no_user")
    )
    event_counts = events.groupBy(
        "delivery_date", exclusion_reason.alias("unusable"), *TRACK_KEY
    ).count()
    catalog_tracks = (
        select_matchable_tracks(catalog, *SONG_ID_COLUMNS)
        .groupBy(*TRACK_KEY)
        .agg(F.bool_or(all_not_null(*SONG_ID_COLUMNS)).alias("has_ids"))
    )
    match_outcome = (
        F.when(F.col("has_ids"), "loaded")
        .when(~F.col("has_ids"), "no_catalog_id")
        .otherwise("no_match")
    )
    outcomes = (
        event_counts.join(catalog_tracks, list(TRACK_KEY), "left")
        .groupBy(
            "delivery_date", F.coalesce("unusable", match_outcome).alias("outcome")
        )
        .agg(F.sum("count").alias("event_rows"))
    )
    delivery_total = F.sum("event_rows").over(Window.partitionBy("delivery_date"))
    return outcomes.withColumn("share", F.col("event_rows") / delivery_total)


def find_item_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of missing ``item_in_session`` values within each session, which indicate lost log rows."""
    items = events.where(all_not_null(*SESSION_KEY, "item_in_session")).select(
        *SESSION_KEY, "item_in_session"
    )
    sessions = Groups.of(items, SESSION_KEY).distinct()
    with_previous = sessions.scan(
        ["item_in_session"], {"before": previous("item_in_session")}
    ).rows()
    low = F.col("before.item_in_session")
    high = F.col("item_in_session")
    gap_size = high.cast("bigint") - low - 1
    return with_previous.where(gap_size > 0).select(
        *SESSION_KEY,
        (low + 1).alias("first_missing"),
        (high - 1).alias("last_missing"),
        gap_size.alias("missing_items"),
    )


def find_ambiguous_tracks(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find (artist name, title) pairs with multiple catalog IDs and count the extra fact rows from join fan-out."""
    candidate_counts = (
        select_tracks_with_ids(catalog)
        .groupBy(*TRACK_KEY)
        .agg(F.count_distinct(*SONG_ID_COLUMNS).alias("candidates"))
    )
    ambiguous_tracks = materialize(candidate_counts.where(F.col("candidates") > 1))
    ambiguous_plays = skew_join(
        select_with_request_key(filter_play_events(events), *TRACK_KEY),
        ambiguous_tracks.select(*TRACK_KEY),
        TRACK_KEY,
    )
    play_counts = (
        ambiguous_plays.distinct().groupBy(*TRACK_KEY).agg(F.count("*").alias("plays"))
    )
    return (
        ambiguous_tracks.join(play_counts, list(TRACK_KEY), "left")
        .fillna(0, "plays")
        .withColumn("extra_rows", F.col("plays") * (F.col("candidates") - 1))
        .withColumnsRenamed({"artist": "artist_name", "song": "title"})
    )


def arrival_delays(events: DataFrame) -> DataFrame:
    """Count requests by days between event date and first delivery, with the cumulative share delivered.

    The cumulative share shows how long late data keeps changing daily metrics, which helps set a lateness threshold.
    """
    by_request = select_with_request_key(
        events.where(all_not_null("ts")), "delivery_date"
    ).groupBy(*REQUEST_KEY)
    requests = by_request.agg(
        F.min("delivery_date").alias("delivered"), F.count("*").alias("copies")
    )
    delays = requests.groupBy(
        F.date_diff("delivered", clock.event_date("ts")).alias("days_late")
    ).agg(F.count("*").alias("requests"), F.sum(F.col("copies") - 1).alias("repeats"))
    # An unpartitioned window is safe here: there is only one row per days_late value.
    delay_window = Window.orderBy("days_late")
    total = F.sum("requests").over(
        delay_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return delays.withColumn(
        "cumulative_share", F.sum("requests").over(delay_window) / total
    )
