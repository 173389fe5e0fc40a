"""Service health reports: usage by client platform and error spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.functions.text import parse_user_agent_client, parse_user_agent_device
from starmart.operators.frames import all_not_null
from starmart.star.log import select_distinct_requests, is_error, is_play


def platform_usage(events: DataFrame) -> DataFrame:
    """Count requests, plays, users and errors by client and device. User agents are parsed per user, not per request."""
    user_counts = (
        select_distinct_requests(events, "user_agent", "page", "status")
        .groupBy("user_agent", "user_id")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_play()).alias("plays"),
            F.count_if(is_error()).alias("errors"),
        )
    )
    user_agent = F.col("user_agent")
    return user_counts.groupBy(
        parse_user_agent_client(user_agent).alias("client"),
        parse_user_agent_device(user_agent).alias("device"),
    ).agg(
        F.sum("requests").alias("requests"),
        F.sum("plays").alias("plays"),
        F.count_distinct("user_id").alias("users"),
        F.sum("errors").alias("errors"),
    )


def error_spikes(events: DataFrame, min_errors: int = 3, factor: int = 3) -> DataFrame:
    """Count hourly requests and errors, flagging error rates above ``factor`` times the trailing 7-day baseline."""
    hourly_counts = (
        select_distinct_requests(events.where(all_not_null("ts", "status")), "status")
        .groupBy(clock.epoch_hour("ts").alias("hour"))
        .agg(F.count("*").alias("requests"), F.count_if(is_error()).alias("errors"))
    )
    # Replicate each hour into the following week as lookback data, so the window can be partitioned by week.
    event_week = clock.floor_div(F.col("hour"), clock.WEEK_HOURS)
    baseline_window = (
        Window.partitionBy("week").orderBy("hour").rangeBetween(-clock.WEEK_HOURS, -1)
    )
    with_baseline = (
        hourly_counts.withColumn("week", F.explode(F.array(event_week, event_week + 1)))
        .withColumns(
            {
                f"past_{name}": F.sum(name).over(baseline_window)
                for name in ("requests", "errors")
            }
        )
        .where(F.col("week") == event_week)
    )
    errors, requests = (
        F.col(name).cast("decimal(18,0)") for name in ("errors", "requests")
    )
    is_spike = (errors >= min_errors) & (
        errors * F.col("past_requests") > requests * (F.col("past_errors") * factor)
    )
    return with_baseline.select(
        clock.epoch_hour_to_timestamp(F.col("hour")).alias("hour_start"),
        "requests",
        "errors",
        (F.col("past_errors") / F.col("past_requests")).alias("baseline_rate"),
        is_spike.eqNullSafe(True).alias("spike"),
    )
