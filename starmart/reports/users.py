"""User reports: activity, retention, subscriptions and listening habits.

All windows run on data pre-aggregated to one row per user and day or week, so window partition size is bounded
by the date range regardless of how many events a user has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null
from starmart.operators.groups import Groups
from starmart.operators.skew import HotKeys
from starmart.star.log import (
    FREE,
    OFFER_PAGE,
    PAID,
    UPGRADE_PAGE,
    select_with_request_key,
    is_paid,
    is_play,
    filter_play_events,
    sum_track_seconds,
)

ACTIVITY_DAYS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 28}
LATEST_SIGN_UP_MS = 4e12


def _filter_valid_user_events(events: DataFrame) -> DataFrame:
    return events.where(all_not_null("user_id", "ts"))


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, rolling 7-day and rolling 28-day active user counts for each date with activity.

    A user is counted once per date via their most recent active day, so each active day covers the dates until
    their next one. Active days are aggregated by coverage length, and only those counts are exploded across dates.
    """
    max_lookback_days = F.lit(max(ACTIVITY_DAYS.values()))
    user_days = (
        _filter_valid_user_events(events)
        .select("user_id", clock.epoch_day("ts").alias("day"))
        .distinct()
    )
    days_until_next = F.lead("day").over(
        Window.partitionBy("user_id").orderBy("day")
    ) - F.col("day")
    coverage_counts = (
        user_days.withColumn("reach", F.least(days_until_next, max_lookback_days))
        .groupBy("day", "reach")
        .count()
    )
    exploded = coverage_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    agg_exprs = (
        F.sum(F.when(F.col("age") < days, F.col("count"))).alias(name)
        for name, days in ACTIVITY_DAYS.items()
    )
    event_date = F.date_from_unix_date(F.col("day") + F.col("age")).alias("event_date")
    return (
        exploded.groupBy(event_date).agg(*agg_exprs).where(all_not_null("daily_users"))
    )


def retention(events: DataFrame) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in each week from sign-up onward."""
    valid_registration = F.when(
        F.col("registration").between(0, LATEST_SIGN_UP_MS), F.col("registration")
    )
    user_weeks = events.where(all_not_null("user_id")).groupBy(
        "user_id", clock.week_start("ts").alias("week")
    )
    user_weeks = user_weeks.agg(F.min(valid_registration).alias("signed_up"))
    user_window = Window.partitionBy("user_id")
    cohorts = user_weeks.select(
        clock.week_start(F.floor(F.min("signed_up").over(user_window))).alias(
            "cohort_week"
        ),
        "week",
        (F.row_number().over(user_window.orderBy("week")) == 1).alias("counts_user"),
    )
    cohort_counts = (
        cohorts.where(all_not_null("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count("*").alias("active_users"), F.count_if("counts_user").alias("users")
        )
        .withColumn(
            "cohort_users", F.sum("users").over(Window.partitionBy("cohort_week"))
        )
    )
    retention_rate = (F.col("active_users") / F.col("cohort_users")).alias("retention")
    return cohort_counts.where(F.col("week_no") >= 0).select(
        "cohort_week", "week_no", "cohort_users", "active_users", retention_rate
    )


def funnel(events: DataFrame) -> DataFrame:
    """Count users at each ordered funnel step (free play, offer view, upgrade, paid play) by week of first free play."""
    valid_events = _filter_valid_user_events(events)
    users = (
        valid_events.where(is_play())
        .groupBy("user_id")
        .agg(
            F.min(_ts_if(F.col("level") == FREE)).alias("listened"),
            F.max(_ts_if(is_paid())).alias("last_paid_play"),
        )
        .where(all_not_null("listened"))
    )
    hot_keys = HotKeys.for_join(
        valid_events.where(F.col("page").isin(OFFER_PAGE, UPGRADE_PAGE)),
        users,
        ["user_id"],
    )
    for page, prev_step, step in (
        (OFFER_PAGE, "listened", "viewed"),
        (UPGRADE_PAGE, "viewed", "upgraded"),
    ):
        visits = hot_keys.join(
            valid_events.where(F.col("page") == page).select("user_id", "ts"), users
        )
        step_candidates = visits.where(F.col("ts") > F.col(prev_step)).unionByName(
            users, allowMissingColumns=True
        )
        users = step_candidates.groupBy(users.columns).agg(F.min("ts").alias(step))
    return users.groupBy(clock.week_start("listened").alias("week_start")).agg(
        F.count("*").alias("free_listeners"),
        F.count("viewed").alias("viewed"),
        F.count("upgraded").alias("upgraded"),
        F.count_if(F.col("last_paid_play") > F.col("upgraded")).alias("paid_listeners"),
        F.avg((F.col("upgraded") - F.col("listened")) / clock.HOUR_MS).alias(
            "mean_hours_to_upgrade"
        ),
    )


def _ts_if(condition: Column) -> Column:
    return F.when(condition, F.col("ts"))


def subscriber_base(events: DataFrame) -> DataFrame:
    """Count paid and free users at the end of each date, with upgrades and downgrades since the previous date."""
    valid_events = _filter_valid_user_events(events).where(
        F.col("level").isin(FREE, PAID)
    )
    is_paid_at_day_end = F.max(_ts_if(is_paid())).eqNullSafe(F.max("ts"))
    states = valid_events.groupBy(
        "user_id", clock.event_date("ts").alias("event_date")
    ).agg(is_paid_at_day_end.alias("paid"))
    states = states.withColumn(
        "was_paid",
        F.lag("paid").over(Window.partitionBy("user_id").orderBy("event_date")),
    )
    paid, was_paid = F.col("paid"), F.col("was_paid")
    daily_deltas = states.groupBy("event_date").agg(
        (F.count_if(paid) - F.count_if(was_paid)).alias("paid_users"),
        (F.count_if(~paid) - F.count_if(~was_paid)).alias("free_users"),
        F.count_if(paid & ~was_paid).alias("upgrades"),
        F.count_if(~paid & was_paid).alias("downgrades"),
    )
    cumulative_window = Window.orderBy("event_date")
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(cumulative_window)
            for name in ("paid_users", "free_users")
        }
    )


def listening_profiles(events: DataFrame) -> DataFrame:
    """Return each listener's play totals, active days, longest streak, artist count, top artist and paid share."""
    plays = select_with_request_key(
        filter_play_events(events), "artist", "length", "level"
    )
    return Groups.of(plays, ["user_id"]).distinct().transform(_build_profiles).rows()


def _build_profiles(plays: DataFrame) -> DataFrame:
    user_days = plays.groupBy("user_id", clock.epoch_day("ts").alias("day")).agg(
        F.count("*").alias("plays"),
        sum_track_seconds(F.col("length")).alias("seconds"),
        F.count_if(is_paid()).alias("paid_plays"),
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    streak_start = F.when(
        ~F.lag("day").over(user_window).eqNullSafe(F.col("day") - 1), F.col("day")
    )
    streak_length = F.col("day") - F.max("resumed").over(user_window) + 1
    streaks = user_days.withColumn("resumed", streak_start).withColumn(
        "streak", streak_length
    )
    activity_stats = streaks.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.sum("seconds").alias("track_seconds"),
        F.count("*").cast("int").alias("active_days"),
        F.max("streak").alias("longest_streak"),
        (F.sum("paid_plays") / F.sum("plays")).alias("paid_share"),
    )
    top_artist = F.min(
        F.when(all_not_null("artist"), F.struct(-F.col("count"), "artist"))
    )["artist"]
    artist_stats = plays.groupBy("user_id", "artist").count().groupBy("user_id")
    artist_stats = artist_stats.agg(
        F.count("artist").alias("artists"), top_artist.alias("top_artist")
    )
    return activity_stats.join(artist_stats, "user_id").select(
        *activity_stats.columns[:-1], "artists", "top_artist", "paid_share"
    )
