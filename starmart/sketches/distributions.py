"""Approximate session length quantiles and detection of heavy hitters that cause data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null
from starmart.star.log import SESSION_KEY

# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Tracking this many values keeps the count error below 0.1% of the total row count.
_TRACKED_VALUES = 3000
_MERGE_GROUPS = 512


def session_length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the exact session count and approximate duration percentiles, grouped by session end week."""
    sessions = (
        events.where(all_not_null(*SESSION_KEY, "ts"))
        .groupBy(*SESSION_KEY)
        .agg(
            clock.week_start(F.max("ts")).alias("week_start"),
            (F.max("ts") - F.min("ts")).alias("duration"),
        )
    )
    quantiles = F.percentile_approx(
        "duration", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    weekly_df = sessions.groupBy("week_start").agg(
        F.count("*").alias("sessions"), quantiles.alias("duration_ms")
    )
    exploded = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "duration_ms")
    )
    return weekly_df.select("week_start", "sessions", exploded).select(
        "week_start", "pct", "sessions", "duration_ms"
    )


def find_frequent_items(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.0075
) -> DataFrame:
    """Return each column's values (including null) with an estimated relative frequency of at least ``min_support``.

    A single scan builds a frequent-items sketch per column and task. The sketches are merged in two stages so that
    no single task has to merge them all.
    """

    def sketch_aggs(func_name: str, source: DataFrame) -> list[Column]:
        return [
            F.call_function(func_name, source[name], F.lit(_TRACKED_VALUES)).alias(name)
            for name in columns
        ]

    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")
    items = df.select(merge_group, *(F.col(name).cast("string") for name in columns))
    partials = items.groupBy("_group").agg(
        F.count("*").alias("_rows"), *sketch_aggs("approx_top_k_accumulate", items)
    )
    # Group by a constant-valued key instead of aggregating globally: Spark can't combine sketches on empty input.
    single_group = partials.groupBy(F.col("_group") < 0)
    merged_df = single_group.agg(
        F.sum("_rows").alias("_rows"), *sketch_aggs("approx_top_k_combine", partials)
    )
    top_k = F.lit(int(2 / min_support))
    estimates = merged_df.select(
        "_rows",
        *(
            F.call_function("approx_top_k_estimate", F.col(name), top_k).alias(name)
            for name in columns
        ),
    )
    top_items = estimates.unpivot("_rows", list(columns), "column_name", "top")
    top_items = top_items.select(
        "column_name", "_rows", F.inline("top").alias("key_value", "row_estimate")
    )
    return top_items.where(F.col("row_estimate") >= F.col("_rows") * min_support).drop(
        "_rows"
    )
