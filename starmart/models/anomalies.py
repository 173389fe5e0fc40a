"""Anomaly scoring to detect accounts with automated or inflated listening.

Scoring is unsupervised because no labels are available. Each account is measured on signals that are low for humans
and high for bots, and each signal is compared with both a plausible human limit and the population distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.functions.hashing import FINGERPRINT_COLUMNS
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.groups import Groups, following, previous
from starmart.operators.skew import skew_join
from starmart.scratch import materialize
from starmart.star.log import (
    REQUEST_KEY,
    TRACK_KEY,
    select_with_request_key,
    filter_play_events,
)

# The highest value of each signal that is plausible for a human, regardless of the population distribution.
PLAUSIBLE_LIMITS = {
    "peak_day_plays": 400,
    "peak_day_hours": 16,
    "peak_day_locations": 5,
    "rapid_share": 0.4,
    "metronome_share": 0.2,
    "top_track_share": 0.4,
    "top_artist_share": 0.7,
    "farm_share": 0.2,
}
FLAG_THRESHOLD = 0.5

# Slightly above the minimum duration that counts as a paid stream on most services.
_RAPID_PLAY_MS = 35 * clock.SECOND_MS
# Pseudocount added to every share's denominator, so that a few plays can't produce a high share.
_BASELINE_PLAYS = 20
# A single signal flags an account at _FLAG_MULTIPLE times its limit. Its odds scale as value ** _STEEPNESS.
_FLAG_MULTIPLE = 1.3
_STEEPNESS = 6
# Minimum share and count of an account's plays for a track to be its dominant track.
_DOMINANT_TRACK_SHARE = 0.8
_DOMINANT_TRACK_PLAYS = 5


def score_accounts(events: DataFrame) -> DataFrame:
    """Return one row per listener with the signals, an anomaly ``score`` from 0 to 1, ``flagged`` and ``reasons``.

    A signal's limit is the greater of its plausible limit and the population's outer Tukey fence (Q3 + 3 * IQR).
    Its contribution grows monotonically with its value, slowly below the limit and quickly above, so scores also
    rank normal accounts. Signals are combined as independent evidence (noisy-OR).
    """
    accounts = compute_account_signals(events)
    signal_quartiles = accounts.agg(
        *(F.percentile_approx(name, [0.25, 0.75], 1000) for name in PLAUSIBLE_LIMITS)
    ).first()
    normal_probability, reasons = F.lit(1.0), []
    for (name, plausible_limit), quartiles in zip(
        PLAUSIBLE_LIMITS.items(), signal_quartiles
    ):
        # A streaming farm can be large enough to skew the quartiles, and must not raise its own limit.
        q1, q3 = quartiles if quartiles and name != "farm_share" else (0, 0)
        limit_ratio = F.col(name) / max(plausible_limit, q3 + 3 * (q3 - q1))
        normal_probability /= 1 + F.pow(limit_ratio / _FLAG_MULTIPLE, _STEEPNESS)
        reasons.append(F.when(limit_ratio > 1, name))
    scored = accounts.withColumn("score", 1 - normal_probability)
    return scored.withColumns(
        {
            "flagged": F.col("score") >= FLAG_THRESHOLD,
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def compute_account_signals(events: DataFrame) -> DataFrame:
    """Compute each listener's play count and anomaly signals:

    - ``peak_day_*``: the daily maximum of plays, active clock hours and distinct locations;
    - ``rapid_share``: the share of plays followed by another within 35 seconds;
    - ``metronome_share``: the share of plays whose gaps to the previous and next play differ by less than a second;
    - ``top_track_share`` and ``top_artist_share``: the shares of their most played track and artist;
    - ``farm_share``: if they have a dominant track, the share of its plays from other accounts where it is dominant.
    """
    # These columns are only compared for equality, so shuffle their hashes instead of the strings.
    hashed_columns = {
        name: F.when(all_not_null(name), F.xxhash64(name))
        for name in (*TRACK_KEY, "location")
    }
    plays_by_user = Groups.of(
        select_with_request_key(
            filter_play_events(events), *hashed_columns
        ).withColumns(hashed_columns),
        ["user_id"],
    ).distinct()
    with_neighbours = plays_by_user.scan(
        ["ts", *FINGERPRINT_COLUMNS],
        {"before": previous("ts"), "after": following("ts")},
    )
    accounts = materialize(with_neighbours.transform(_compute_signals).rows())

    hashed_plays = select_with_request_key(
        filter_play_events(events).where(all_not_null(*TRACK_KEY)), *hashed_columns
    ).withColumns(hashed_columns)
    track_plays = hashed_plays.select(
        *REQUEST_KEY, F.xxhash64(*TRACK_KEY).alias("purpose")
    )
    farm_candidates = accounts.where(all_not_null("purpose"))
    track_totals = (
        filter_by_bloom(track_plays, farm_candidates, ["purpose"])
        .distinct()
        .groupBy("purpose")
        .agg(F.count("*").alias("total"))
    )
    farm_totals = materialize(
        farm_candidates.groupBy("purpose")
        .agg(F.sum("top_track").alias("farmed"))
        .join(track_totals, "purpose")
    )
    farm_share = _share(F.col("farmed") - F.col("top_track"), F.col("total"))
    with_farm_share = skew_join(farm_candidates, farm_totals, ["purpose"]).withColumn(
        "farm_share", farm_share
    )
    all_accounts = union_all(
        [
            with_farm_share,
            accounts.where(~all_not_null("purpose")).withColumn(
                "farm_share", F.lit(0.0)
            ),
        ]
    )
    return all_accounts.select("user_id", "plays", *PLAUSIBLE_LIMITS)


def _compute_signals(plays: DataFrame) -> DataFrame:
    return (
        _compute_daily_peaks(plays)
        .join(_compute_timing_signals(plays), "user_id")
        .join(_compute_repetition_signals(plays), "user_id")
    )


def _share(count: Column, plays: Column) -> Column:
    return count / (plays + _BASELINE_PLAYS)


def _compute_daily_peaks(plays: DataFrame) -> DataFrame:
    active_hours = F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), clock.hour_of_day("ts")))
    )
    daily_stats = plays.groupBy("user_id", clock.epoch_day("ts")).agg(
        F.count("*").alias("plays"),
        active_hours.alias("hours"),
        F.count_distinct("location").alias("locations"),
    )
    peaks = (
        F.max(name).alias(f"peak_day_{name}")
        for name in ("plays", "hours", "locations")
    )
    return daily_stats.groupBy("user_id").agg(F.sum("plays").alias("plays"), *peaks)


def _compute_timing_signals(plays: DataFrame) -> DataFrame:
    previous_gap = F.col("ts") - F.col("before.ts")
    next_gap = F.col("after.ts") - F.col("ts")
    return plays.groupBy("user_id").agg(
        _share(F.count_if(next_gap < _RAPID_PLAY_MS), F.count("*")).alias(
            "rapid_share"
        ),
        _share(
            F.count_if(F.abs(next_gap - previous_gap) < clock.SECOND_MS), F.count("*")
        ).alias("metronome_share"),
    )


def _compute_repetition_signals(plays: DataFrame) -> DataFrame:
    """Compute each account's top track and top artist shares, and its dominant track (``purpose``), if any."""
    track_struct = F.when(
        all_not_null(*TRACK_KEY),
        F.struct("count", F.xxhash64(*TRACK_KEY).alias("track")),
    )
    track_counts = plays.groupBy("user_id", *TRACK_KEY).count()
    artist_counts = track_counts.groupBy("user_id", "artist").agg(
        F.max(track_struct).alias("top"), F.sum("count").alias("count")
    )
    top_track_plays = F.coalesce(F.max("top")["count"], F.lit(0))
    total_plays = F.sum("count")
    has_dominant_track = (top_track_plays >= _DOMINANT_TRACK_PLAYS) & (
        top_track_plays >= _DOMINANT_TRACK_SHARE * total_plays
    )
    return artist_counts.groupBy("user_id").agg(
        top_track_plays.alias("top_track"),
        F.when(has_dominant_track, F.max("top")["track"]).alias("purpose"),
        _share(top_track_plays, total_plays).alias("top_track_share"),
        _share(
            F.max(F.when(all_not_null("artist"), F.col("count")).otherwise(0)),
            total_plays,
        ).alias("top_artist_share"),
    )
