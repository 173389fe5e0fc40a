"""A seasonal forecast of plays per hour and level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.scratch import materialize
from starmart.star.log import FREE, PAID, distinct_plays

HALF_LIFE_WEEKS = 3


def forecast_hourly(events: DataFrame, origin: date, weeks: int = 2) -> DataFrame:
    """Return forecast and actual plays per level and hour for ``weeks`` weeks starting at ``origin``.

    The hourly forecast is the average weekly play count multiplied by the shares for level, day of week and hour
    of day. All four are exponentially weighted averages over the weeks before the origin. Each share is estimated
    from far more plays than a single historical hour has, and plays from unset clocks get negligible weight.
    """
    origin_hour = clock.date_to_epoch_ms(origin) // clock.HOUR_MS
    hour = F.col("hour")
    seasonal_cols = {
        "day_of_week": F.pmod(clock.floor_div(hour, 24), F.lit(7)),
        "hour_of_day": F.pmod(hour, F.lit(24)),
    }

    plays = distinct_plays(events.where(F.col("level").isin(FREE, PAID)), "level")
    counts = materialize(
        plays.groupBy(
            (clock.epoch_hour("ts") - origin_hour).alias("hour"), "level"
        ).count()
    )
    weight = F.pow(2.0, clock.floor_div(hour, clock.WEEK_HOURS) / HALF_LIFE_WEEKS)
    history = counts.where(hour < 0).withColumns({**seasonal_cols, "weight": weight})
    weighted_plays = F.sum(F.col("weight") * F.col("count"))
    total, weight_sum = history.agg(weighted_plays, F.sum_distinct("weight")).first()

    hours = events.sparkSession.range(weeks * clock.WEEK_HOURS, numPartitions=1).toDF(
        "hour"
    )
    grid = hours.withColumn("level", F.explode(F.lit([FREE, PAID]))).withColumns(
        seasonal_cols
    )
    forecast = F.lit(total / weight_sum if total else 0.0)
    for factor in ("level", *seasonal_cols):
        shares = history.groupBy(factor).agg(
            (weighted_plays / (total or 1.0)).alias(f"{factor}_share")
        )
        grid = grid.join(shares, factor, "left")
        forecast *= F.coalesce(f"{factor}_share", F.lit(0.0))
    return grid.join(counts, ["hour", "level"], "left").select(
        clock.epoch_hour_to_timestamp(hour + origin_hour).alias("hour_start"),
        "level",
        forecast.alias("forecast_plays"),
        F.coalesce("count", F.lit(0)).alias("actual_plays"),
    )
