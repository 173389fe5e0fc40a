"""Play metrics by calendar period, computed from the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.star.log import is_paid

_GRAINS = ("day", "month", "year", "all")


def _period_starts(day: Column) -> list[Column]:
    """Return the start date of the period containing ``day`` at each grain."""
    return [day, F.trunc(day, "month"), F.trunc(day, "year"), F.lit(None).cast("date")]


def _count_changed_grains(day: Column, prev_day: Column) -> Column:
    """Count the grains, finest first, at which the two dates fall in different periods (all if ``prev_day`` is null)."""
    starts = zip(_period_starts(day), _period_starts(prev_day))
    unchanged_grains = (
        F.when(start.eqNullSafe(prev_start), grain_no)
        for grain_no, (start, prev_start) in enumerate(starts)
    )
    return F.when(prev_day.isNull(), len(_GRAINS)).otherwise(
        F.coalesce(*unchanged_grains)
    )


def calendar_rollup(songplays: DataFrame) -> DataFrame:
    """Roll up plays and exact distinct listeners and songs by day, month, year and overall, per level and in total.

    Each listener or song is counted on the first day it appears in a period. This makes the distinct counts
    additive, so only daily totals are rolled up and fact-sized data is never expanded per grouping set.
    """
    entities = F.array(
        F.struct("user_id", F.lit(None).cast("string").alias("song_id")),
        F.struct(F.lit(None).cast("bigint").alias("user_id"), "song_id"),
    )
    day = F.col("day")
    daily_activity = (
        songplays.select(
            clock.event_date("start_time").alias("day"), "level", F.inline(entities)
        )
        .groupBy("day", "level", "user_id", "song_id")
        .agg(F.count("user_id").alias("plays"))
    )
    # Each listener or song has one row per day and level, so window partition size is bounded by the date range.
    entity_window = Window.partitionBy("user_id", "song_id").orderBy("day", "level")
    level_window = Window.partitionBy("user_id", "song_id", "level").orderBy("day")
    daily_totals = (
        daily_activity.withColumns(
            {
                "seen": F.lag(day).over(entity_window),
                "seen_on_level": F.lag(day).over(level_window),
            }
        )
        .groupBy(
            "day",
            "level",
            F.col("user_id").isNotNull().alias("is_listener"),
            _count_changed_grains(day, F.col("seen")).alias("new_overall"),
            _count_changed_grains(day, F.col("seen_on_level")).alias("new_on_level"),
        )
        .agg(F.sum("plays").alias("plays"), F.count("*").alias("subjects"))
    )

    periods = daily_totals.select(
        "*",
        F.posexplode(F.array(_period_starts(day))).alias("grain_no", "period_start"),
    )
    expanded = periods.withColumn("all_levels", F.explode(F.lit([False, True])))
    all_levels = F.col("all_levels")
    is_listener = F.col("is_listener")
    is_first_in_period = F.col("grain_no") < F.when(
        all_levels, F.col("new_overall")
    ).otherwise(F.col("new_on_level"))
    grain = F.lit(list(_GRAINS))[F.col("grain_no")].alias("grain")
    return expanded.groupBy(
        grain,
        "period_start",
        all_levels,
        F.when(~all_levels, F.col("level")).alias("level"),
    ).agg(
        F.sum("plays").alias("plays"),
        F.sum(F.when(is_first_in_period & is_listener, F.col("subjects"))).alias(
            "listeners"
        ),
        F.sum(F.when(is_first_in_period & ~is_listener, F.col("subjects"))).alias(
            "songs"
        ),
    )


def weekday_hour_activity(songplays: DataFrame) -> DataFrame:
    """Count plays, paid plays and listeners for all 168 (weekday, hour) combinations of the time dimension."""

    def extract_weekday_hour(timestamp: Column) -> list[Column]:
        time_columns = clock.time_dimension_columns(timestamp)
        return [time_columns[name].alias(name) for name in ("weekday", "hour")]

    hourly_counts = songplays.groupBy(
        extract_weekday_hour(clock.event_time("start_time"))
    ).agg(
        F.count("*").alias("plays"),
        F.count_if(is_paid()).alias("paid_plays"),
        F.count_distinct("user_id").alias("listeners"),
    )
    week_hours = songplays.sparkSession.range(clock.WEEK_HOURS, numPartitions=1)
    grid = week_hours.select(
        extract_weekday_hour(clock.epoch_hour_to_timestamp(F.col("id")))
    )
    return grid.join(hourly_counts, ["weekday", "hour"], "left").fillna(0)
