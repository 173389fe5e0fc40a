"""Streaming play counts: per hour, and per artist in sliding windows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.ranking import top_per_group
from starmart.operators.sizing import repartition_by_keys
from starmart.schema import (
    BIGINT,
    DELIVERY_DATE,
    INT,
    STRING,
    TIMESTAMP,
    WHOLE_DECIMAL,
    Field,
    TableSpec,
)
from starmart.star.log import (
    REQUEST_KEY,
    select_with_request_key,
    filter_play_events,
    sum_track_seconds,
)
from starmart.streaming.batches import (
    REQUEST_KEY_FIELDS,
    StreamJob,
    make_deduplicating_handler,
)
from starmart.streaming.live import WEEK, LiveTable, Revision

LATE_AFTER_DAYS = 2
WINDOW_HOURS = 24
SLIDE_HOURS = 6
CHART_TOP_N = 10

_SLIDES_PER_WINDOW = WINDOW_HOURS // SLIDE_HOURS
# A slide contributes to windows starting up to a day before it, and reduces the gain of those up to a day after it.
_AFFECTED_WINDOW_OFFSETS = range(1 - _SLIDES_PER_WINDOW, _SLIDES_PER_WINDOW + 1)

_LEVEL = Field("level", STRING)
_ARTIST = Field("artist", STRING)
_PLAYS = Field("plays", BIGINT)
_PLAY_FIELDS = (
    *REQUEST_KEY_FIELDS,
    _ARTIST,
    Field("song", STRING),
    _LEVEL,
    Field("length", WHOLE_DECIMAL),
)
_PLAY_COLUMNS = [field.name for field in _PLAY_FIELDS]

# Each play's deltas to the on-time and late counts, with the earliest delivery date known when they were written.
PLAY_LEDGER = TableSpec(
    "play_ledger",
    (*_PLAY_FIELDS, DELIVERY_DATE, Field("timely", INT), Field("late", INT)),
    week_of="ts",
)
LATE_PLAYS = LiveTable("late_plays", _PLAY_FIELDS, (DELIVERY_DATE,))
HOURLY_PLAYS = LiveTable(
    "hourly_plays",
    (Field("hour_start", TIMESTAMP), _LEVEL),
    (_PLAYS, Field("track_seconds", BIGINT), Field("late_plays", BIGINT)),
)
CHART_LEDGER = TableSpec("chart_ledger", (*REQUEST_KEY_FIELDS, _ARTIST), week_of="ts")
SLIDE_PLAYS = LiveTable("slide_plays", (Field("slide", BIGINT), _ARTIST), (_PLAYS,))
TRENDING_ARTISTS = LiveTable(
    "trending_artists",
    (Field("window_start", TIMESTAMP), Field("place", INT)),
    (_ARTIST, _PLAYS, Field("gain", BIGINT)),
)


def hourly_plays_job(events: DataFrame) -> StreamJob:
    """Build the job that maintains ``hourly_plays``, the play counts per hour and level.

    Plays first delivered more than two days late are counted separately and also written to ``late_plays``.
    """
    plays = select_with_request_key(
        filter_play_events(events), *_PLAY_COLUMNS, "delivery_date"
    )
    return StreamJob(
        HOURLY_PLAYS,
        plays,
        make_deduplicating_handler(
            PLAY_LEDGER, _update_hourly_plays, _build_ledger_entries
        ),
    )


def _update_hourly_plays(
    revision: Revision, entries: DataFrame, weeks: list[date]
) -> None:
    revision.upsert(
        LATE_PLAYS,
        entries.where(F.col("late") != 0).withColumn("removed", F.col("late") < 0),
        weeks,
    )
    hourly_deltas = entries.groupBy(
        WEEK,
        clock.epoch_hour_to_timestamp(clock.epoch_hour("ts")).alias("hour_start"),
        "level",
    ).agg(
        F.sum("timely").alias("plays"),
        sum_track_seconds(F.when(F.col("timely") > 0, F.col("length"))).alias(
            "track_seconds"
        ),
        F.sum("late").alias("late_plays"),
    )
    revision.add(HOURLY_PLAYS, hourly_deltas, weeks)


def _build_ledger_entries(plays: DataFrame, booked: DataFrame) -> DataFrame:
    """Return the deltas needed for the ledger to count each play exactly once, as either on time or late.

    Duplicates need no entry. If deliveries arrive out of order, a play counted as late may turn out to have been
    on time; a correcting entry then moves it from the late count to the on-time count.
    """
    by_play = union_all([plays, booked]).groupBy(_PLAY_COLUMNS)
    recorded_counts = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("timely", "late")
    )
    totals = by_play.agg(
        F.min("delivery_date").alias("delivery_date"), *recorded_counts
    )
    is_late = (
        F.date_diff("delivery_date", clock.event_date("ts")) > LATE_AFTER_DAYS
    ).cast("int")
    deltas = totals.withColumns(
        {"timely": 1 - is_late - F.col("timely"), "late": is_late - F.col("late")}
    )
    return deltas.where((F.col("timely") != 0) | (F.col("late") != 0))


def trending_job(events: DataFrame) -> StreamJob:
    """Build the job that maintains ``trending_artists``: the top ten by day-over-day play gain per sliding window."""
    plays = select_with_request_key(
        filter_play_events(events).where(all_not_null("artist")), "artist"
    )
    return StreamJob(
        TRENDING_ARTISTS,
        plays,
        make_deduplicating_handler(CHART_LEDGER, _update_chart, _find_new_plays),
    )


def _find_new_plays(plays: DataFrame, booked: DataFrame) -> DataFrame:
    """Return distinct plays not yet in the ledger. Duplicates are rare, so rows are grouped only after the shuffle."""
    combined = union_all([plays, booked.withColumn("is_booked", F.lit(True))])
    by_play = repartition_by_keys(combined, plays.count(), *REQUEST_KEY).groupBy(
        booked.columns
    )
    return (
        by_play.agg(F.max("is_booked").alias("is_booked"))
        .where(~all_not_null("is_booked"))
        .drop("is_booked")
    )


def _update_chart(revision: Revision, plays: DataFrame, weeks: list[date]) -> None:
    """Add new plays to the counts per artist and slide, then re-rank the affected windows."""
    plays = plays.withColumn(
        "slide", clock.floor_div(clock.epoch_hour("ts"), SLIDE_HOURS)
    )
    revision.add(
        SLIDE_PLAYS,
        plays.groupBy(WEEK, "slide", "artist").agg(F.count("*").alias("plays")),
        weeks,
    )

    # Safe to collect: the number of distinct slides is bounded by the date range.
    affected_windows = {
        slide + offset
        for (slide,) in plays.select("slide").distinct().collect()
        for offset in _AFFECTED_WINDOW_OFFSETS
    }
    required_slides = {
        window - offset
        for window in affected_windows
        for offset in _AFFECTED_WINDOW_OFFSETS
    }
    counts = SLIDE_PLAYS.read(
        revision.warehouse, _weeks_for_slides(required_slides)
    ).where(_is_in("slide", required_slides))
    versions = revision.warehouse.table(SLIDE_PLAYS.spec).read_partitions(
        _weeks_for_slides(required_slides)
    )
    max_input_rows = versions.where(_is_in("slide", required_slides)).count()
    revision.upsert(
        TRENDING_ARTISTS,
        _build_charts(counts, affected_windows, max_input_rows),
        _weeks_for_slides(affected_windows),
    )


def _weeks_for_slides(slides: Collection[int]) -> set[date]:
    days = {clock.EPOCH + timedelta(days=slide * SLIDE_HOURS // 24) for slide in slides}
    return {day - timedelta(days=day.weekday()) for day in days}


def _is_in(column: str, values: Collection[int]) -> Column:
    return F.expr(f"{column} IN ({', '.join(map(str, values))})")


def _build_charts(
    counts: DataFrame, windows: Collection[int], max_input_rows: int
) -> DataFrame:
    """Rank the top artists in ``windows``, where each window is identified by its first slide.

    Each count is exploded to the windows that contain it and, as a baseline, to the windows a day later. An artist has
    one count per slide, so counts can be repartitioned by artist first, sized for ``max_input_rows`` times the fan-out.
    """
    by_artist = repartition_by_keys(
        counts, max_input_rows * len(_AFFECTED_WINDOW_OFFSETS), "artist"
    )
    exploded = by_artist.withColumn(
        "ahead", F.explode(F.lit(list(_AFFECTED_WINDOW_OFFSETS)))
    )
    exploded = exploded.withColumn(
        "first_slide", F.col("slide") + F.col("ahead")
    ).where(_is_in("first_slide", windows))
    is_in_window = F.col("ahead") <= 0
    window_start = clock.epoch_hour_to_timestamp(
        F.col("first_slide") * SLIDE_HOURS
    ).alias("window_start")
    totals = exploded.groupBy(window_start, "artist").agg(
        F.sum(F.when(is_in_window, F.col("plays")).otherwise(-F.col("plays"))).alias(
            "gain"
        ),
        F.sum(F.when(is_in_window, F.col("plays"))).alias("plays"),
    )
    top_artists = top_per_group(
        totals.where(all_not_null("plays")),
        ["window_start"],
        [F.desc("gain"), "artist"],
        CHART_TOP_N,
    )
    return top_artists.withColumn(
        WEEK, clock.monday_of(F.col("window_start").cast("date"))
    )
