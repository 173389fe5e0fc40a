"""Session reports: duration, concurrency, location overlaps and anonymous request attribution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.groups import (
    Groups,
    max_before,
    min_after,
    previous,
    sum_before,
)
from starmart.star.log import (
    SESSION_KEY,
    select_distinct_requests,
    select_with_request_key,
    is_play,
    sum_track_seconds,
)


def _session_bounds() -> list[Column]:
    return [F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")]


def _with_event_date(events: DataFrame, *required_columns: str) -> DataFrame:
    return events.where(all_not_null("ts", *required_columns)).withColumn(
        "event_date", clock.event_date("ts")
    )


def summarize_sessions(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, request and play totals, and entry and exit pages."""
    requests = select_with_request_key(
        events.where(all_not_null(*SESSION_KEY, "ts")),
        "session_id",
        "item_in_session",
        "page",
        "length",
    )
    sort_key = F.struct("ts", "item_in_session", "page")
    agg_exprs = (
        *_session_bounds(),
        F.count("*").alias("requests"),
        F.count_if(is_play()).alias("plays"),
        sum_track_seconds(F.when(is_play(), F.col("length"))).alias("track_seconds"),
        F.min(sort_key)["page"].alias("entry_page"),
        F.max(sort_key)["page"].alias("exit_page"),
    )
    return Groups.of(requests, SESSION_KEY).distinct().aggregate([], *agg_exprs).rows()


def daily_peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each date's peak number of concurrent sessions and the first millisecond it was reached.

    Uses a sweep line: each session emits +1 at its start and -1 just after its end. The running sum of these
    deltas is the number of concurrent sessions.
    """
    intervals = (
        _with_event_date(events, *SESSION_KEY)
        .groupBy(*SESSION_KEY, "event_date")
        .agg(*_session_bounds())
    )
    endpoints = F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")),
        F.struct((F.col("end_ts") + 1).alias("ts"), F.lit(-1).alias("change")),
    )
    deltas = intervals.select("event_date", F.inline(endpoints))
    deltas_by_ts = Groups.of(
        deltas, ["event_date"], like=_with_event_date(events)
    ).aggregate(
        ["ts"],
        F.sum("change").alias("change"),
        F.count_if(F.col("change") > 0).alias("opened"),
    )
    running_totals = deltas_by_ts.scan(
        ["ts"], {"open_before": sum_before(F.col("change"))}
    )
    peak = F.max(
        F.struct(
            (F.col("open_before") + F.col("change")).alias("open"),
            (-F.col("ts")).alias("earliness"),
        )
    )
    agg_exprs = (
        F.sum("opened").alias("sessions"),
        peak["open"].alias("peak_sessions"),
        (-peak["earliness"]).alias("peak_ts"),
    )
    return running_totals.aggregate([], *agg_exprs).rows()


def find_location_overlaps(events: DataFrame) -> DataFrame:
    """Find users and dates with overlapping session intervals in different locations.

    Intervals are scanned in start order to avoid pairwise comparison. An interval overlaps a later one if the
    next location change occurs by its end. It overlaps an earlier one if it starts while two locations are still
    active. That period ends at the running maximum of the overlap end between each interval and its
    latest-ending predecessor, counting only pairs whose locations differ.
    """
    valid_events = _with_event_date(events, *SESSION_KEY, "location")
    intervals = valid_events.groupBy(*SESSION_KEY, "event_date", "location").agg(
        *_session_bounds()
    )

    overlap_end_ts = F.when(
        F.col("furthest.location") != F.col("location"),
        F.least("furthest.end_ts", "end_ts"),
    )
    location_change_ts = F.when(
        F.col("before.location") != F.col("location"), F.col("start_ts")
    )
    scanned = Groups.of(intervals, ["user_id", "event_date"], like=valid_events).scan(
        ["start_ts", "session_id", "location"],
        {
            "furthest": max_before(F.struct("end_ts", "location")),
            "before": previous("location"),
        },
        {
            "contested_until": max_before(overlap_end_ts),
            "next_move": min_after(location_change_ts),
        },
    )
    has_overlap = (
        F.greatest(overlap_end_ts, "contested_until") >= F.col("start_ts")
    ) | (F.col("next_move") <= F.col("end_ts"))
    overlap_counts = scanned.aggregate(
        [],
        F.count("*").alias("spans"),
        F.count_if(has_overlap).alias("clashing_spans"),
        F.count_distinct(F.when(has_overlap, F.col("location"))).alias(
            "clashing_locations"
        ),
    )
    return overlap_counts.rows().where(F.col("clashing_spans") > 0)


def attribute_anonymous_requests(
    events: DataFrame, max_gap_ms: int = 30 * clock.MINUTE_MS
) -> DataFrame:
    """Attribute each anonymous request to the user of its session's nearest signed-in request, adding ``gap_ms``.

    Ties are broken by the later request, then the lowest user ID. Anonymous and signed-in requests are sorted
    together, so each request is compared with just one candidate on either side, even for a hot session ID.
    """
    columns = ["ts", "session_id", "item_in_session", "page"]
    anonymous = select_distinct_requests(
        events.where(~all_not_null("user_id")), *columns
    ).select(columns)
    is_matchable = all_not_null("session_id", "ts")
    signed_in = events.where(is_matchable & all_not_null("user_id")).select(
        "session_id", "ts", "user_id"
    )
    signed_in = filter_by_bloom(
        signed_in, events.where(~all_not_null("user_id")), ["session_id"]
    )

    # Bitwise NOT reverses the user_id order, so the max picks the lowest user_id when timestamps tie.
    prev_signed_in = max_before(
        F.when(
            all_not_null("user_id"),
            F.struct("ts", F.bitwise_not("user_id").alias("tie"), "user_id"),
        )
    )
    next_signed_in = min_after(
        F.when(all_not_null("user_id"), F.struct("ts", "user_id"))
    )
    sessions = Groups.of(
        union_all([anonymous.where(is_matchable), signed_in]),
        ["session_id"],
        like=events.where(is_matchable),
    )
    scanned = sessions.scan(
        ["ts", "user_id", "item_in_session"],
        {"earlier": prev_signed_in, "later": next_signed_in},
    ).rows()

    def build_candidate(side: str) -> Column:
        gap = F.try_subtract(f"{side}.ts", "ts")
        candidate = F.struct(
            F.abs(gap).alias("distance"),
            (-gap).alias("lead"),
            f"{side}.user_id",
            gap.alias("gap_ms"),
        )
        return F.when(gap.between(-max_gap_ms, max_gap_ms), candidate)

    with_nearest = scanned.where(~all_not_null("user_id")).withColumn(
        "nearest", F.least(build_candidate("earlier"), build_candidate("later"))
    )
    return union_all(
        [
            with_nearest.select(*columns, "nearest.user_id", "nearest.gap_ms"),
            anonymous.where(~is_matchable),
        ]
    )
