"""Event sequence analysis within sessions: skips, track transitions and page transitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.functions.hashing import FINGERPRINT_COLUMNS
from starmart.operators.frames import all_not_null
from starmart.operators.groups import Groups, following, max_before, previous
from starmart.operators.ranking import top_per_group
from starmart.star.log import (
    SESSION_KEY,
    TRACK_KEY,
    select_with_request_key,
    filter_play_events,
)


def with_next_play(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct non-null (session, ts, ``columns``) play rows, with the session's next play in ``next``."""
    required_columns = [*SESSION_KEY, "ts", *columns]
    plays = (
        filter_play_events(events)
        .where(all_not_null(*required_columns))
        .select(required_columns)
    )
    return (
        Groups.of(plays, SESSION_KEY)
        .distinct()
        .scan(["ts", *columns], {"next": following(*columns)})
        .rows()
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each track's skip rate. A play is a skip if the session's next play starts before its halfway point."""
    plays = select_with_request_key(
        filter_play_events(events).where(all_not_null("session_id")),
        "session_id",
        *TRACK_KEY,
        "length",
    )
    sessions = (
        Groups.of(plays, SESSION_KEY)
        .distinct()
        .transform(lambda df: df.withColumn("ago", -F.col("ts")))
    )

    # Scan in descending ts order. When plays tie on ts, only the first has a later ts in its preceding row, so a
    # running max forward-fills the nearest later ts to the rest.
    negated_next_ts = F.when(F.col("before.ago") < F.col("ago"), F.col("before.ago"))
    passes = {"before": previous("ago")}, {"handed_on": max_before(negated_next_ts)}
    scanned = sessions.scan(["ago", *FINGERPRINT_COLUMNS], *passes).rows()
    with_gaps = scanned.withColumn(
        "gap_ms", F.col("ago") - F.greatest(negated_next_ts, "handed_on")
    )
    eligible_plays = with_gaps.where(
        all_not_null("gap_ms", *TRACK_KEY) & (F.col("length") > 0)
    )
    is_skipped = F.col("gap_ms") < F.col("length") * (clock.SECOND_MS // 2)
    counts = eligible_plays.groupBy(*TRACK_KEY).agg(
        F.count("*").alias("judged_plays"),
        F.count_if(is_skipped).alias("skipped_plays"),
    )
    return counts.withColumn(
        "skip_rate", F.col("skipped_plays") / F.col("judged_plays")
    )


def track_successors(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent next tracks for each track, with their transition probabilities."""
    transitions = with_next_play(events, TRACK_KEY).where(all_not_null("next"))
    next_track_key = [f"next_{column}" for column in TRACK_KEY]
    counts = (
        transitions.select(*TRACK_KEY, "next.*")
        .toDF(*TRACK_KEY, *next_track_key)
        .groupBy(*TRACK_KEY, *next_track_key)
    )
    counts = counts.agg(F.count("*").alias("transitions"))
    totals = counts.groupBy(*TRACK_KEY).agg(F.sum("transitions").alias("total"))
    top_transitions = top_per_group(
        counts, TRACK_KEY, [F.desc("transitions"), *next_track_key], top_n
    ).join(totals, list(TRACK_KEY))
    probability = (F.col("transitions") / F.col("total")).alias("probability")
    return top_transitions.select(
        *TRACK_KEY, "place", *next_track_key, "transitions", probability
    )


def page_flow(events: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities. A null page marks the start or end of a session."""
    requests = select_with_request_key(
        events.where(all_not_null(*SESSION_KEY, "ts", "page")),
        "session_id",
        "item_in_session",
        "page",
    )
    order_by = ["ts", "item_in_session", "page", *FINGERPRINT_COLUMNS]
    sessions = Groups.of(requests, SESSION_KEY).distinct()
    with_adjacent_pages = sessions.scan(
        order_by, {"before": previous("page"), "after": following("page")}
    ).rows()
    inbound_transition = F.struct(
        F.col("before.page").alias("from_page"), F.col("page").alias("to_page")
    )
    exit_transition = F.struct(
        F.col("page").alias("from_page"), F.lit(None).cast("string").alias("to_page")
    )
    transitions = F.when(all_not_null("after"), F.array(inbound_transition)).otherwise(
        F.array(inbound_transition, exit_transition)
    )
    counts = (
        with_adjacent_pages.select(F.inline(transitions))
        .groupBy("from_page", "to_page")
        .agg(F.count("*").alias("transitions"))
    )
    totals = counts.groupBy(F.col("from_page").alias("origin")).agg(
        F.sum("transitions").alias("total")
    )
    joined = counts.join(totals, F.col("from_page").eqNullSafe(F.col("origin")))
    return joined.select(
        *counts.columns, (F.col("transitions") / F.col("total")).alias("probability")
    )
