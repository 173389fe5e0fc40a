"""User level history as a type 2 slowly changing dimension, and its point-in-time join to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import all_not_null, union_all
from starmart.operators.groups import (
    Groups,
    following,
    max_before,
    previous,
    sum_before,
)

_OBSERVATION_COLUMNS = ("user_id", "ts", "level")


def level_sightings(events: DataFrame) -> DataFrame:
    return events.where(all_not_null(*_OBSERVATION_COLUMNS)).select(
        *_OBSERVATION_COLUMNS
    )


def build_level_periods(
    observations: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Collapse (user_id, ts, level) rows into one validity period per user and consecutive run of a level.

    If several levels share a ts, the maximum is used. ``valid_to`` is exclusive and equals the next ``valid_from``.
    """
    levels = Groups.of(observations, ["user_id"], like).aggregate(
        ["ts"], F.max("level").alias("level")
    )
    changes = levels.scan(["ts"], {"before": previous("level")}).where(
        ~F.equal_null("before.level", "level")
    )
    periods = changes.scan(
        ["ts"], {"earlier": sum_before(F.lit(1)), "next": following("ts")}
    ).rows()
    return periods.select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "level",
        F.col("ts").alias("valid_from"),
        F.col("next.ts").alias("valid_to"),
    )


def with_level_period(
    songplays: DataFrame, periods: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return each songplay once, with the user's level period at its start time, or nulls if none had begun.

    A range join would pair each play with all of its user's periods. Instead, both inputs are unioned and sorted
    by time, with periods ahead of plays on ties, and the latest period is forward-filled onto each play.
    """
    period = F.struct(
        "version", F.col("level").alias("period_level"), "valid_from", "valid_to"
    ).alias("period")
    period_starts = periods.select(
        "user_id", F.col("valid_from").alias("start_time"), period
    )
    timeline = union_all([songplays, period_starts]).withColumn(
        "is_play", F.col("period").isNull()
    )
    latest_period = {"latest": max_before(F.col("period"))}
    filled = (
        Groups.of(timeline, ["user_id"], like)
        .scan(["start_time", "is_play", "song_id"], latest_period)
        .rows()
    )
    return filled.where("is_play").select(*songplays.columns, "latest.*")
