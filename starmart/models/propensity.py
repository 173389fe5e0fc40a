"""Churn and upgrade propensity models for the four weeks after a cutoff date.

Both are logistic regressions on the same user history features. They are trained on earlier snapshots whose
four-week label windows end by the cutoff, so no data from the cutoff onward leaks into a prediction. ``snapshots``
sets the number of weekly training snapshots, which is also the maximum number of labelled rows per user.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null
from starmart.scratch import materialize
from starmart.star.log import FREE, OFFER_PAGE, UPGRADE_PAGE, is_paid

HORIZON_DAYS = 28
TRAINING_SNAPSHOTS = 4

# Features use a user's full history, with each day's weight decaying exponentially with age.
_HALF_LIFE_DAYS = 120
# Earlier timestamps come from unset clocks and don't indicate when the user was active.
_MIN_VALID_TS_MS = 365 * clock.DAY_MS
_REGULARIZATION = 0.005


def churn(
    events: DataFrame, cutoff: date, snapshots: int = TRAINING_SNAPSHOTS
) -> DataFrame:
    """For users active in the four weeks before the cutoff, predict the probability of no activity in the next four.

    ``churned`` is the actual outcome observed in ``events``.
    """
    return _predict(
        events,
        cutoff,
        snapshots,
        F.col("recent_days") > 0,
        F.col("future_days") == 0,
        "churned",
    )


def upgrade(
    events: DataFrame, cutoff: date, snapshots: int = TRAINING_SNAPSHOTS
) -> DataFrame:
    """For users on the free tier at the cutoff, predict the probability of submitting an upgrade within four weeks.

    ``upgraded`` is the actual outcome observed in ``events``.
    """
    return _predict(
        events,
        cutoff,
        snapshots,
        F.col("level") == FREE,
        F.col("future_upgrades") > 0,
        "upgraded",
    )


def _predict(
    events: DataFrame,
    cutoff: date,
    snapshots: int,
    eligible: Column,
    label: Column,
    label_col: str,
) -> DataFrame:
    examples = _build_snapshots(
        events, cutoff, [0, *(HORIZON_DAYS + 7 * week for week in range(snapshots))]
    ).where(eligible)
    examples = materialize(
        examples.select(
            "user_id", "lag", _features().alias("features"), label.alias(label_col)
        )
    )
    examples = examples.withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col(label_col).cast("double"),
        }
    )
    train_df = examples.where(F.col("lag") > 0)
    scoring_df = examples.where(F.col("lag") == 0)

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    if num_positives in (0, num_examples):
        # The training set is empty or has a single class, so fall back to the Laplace-smoothed base rate.
        return scoring_df.select(
            "user_id",
            F.lit((num_positives + 1) / (num_examples + 2)).alias("probability"),
            label_col,
        )
    predictions = (
        LogisticRegression(regParam=_REGULARIZATION, tol=1e-4)
        .fit(train_df)
        .transform(scoring_df)
    )
    return predictions.select(
        "user_id",
        vector_to_array(F.col("probability"))[1].alias("probability"),
        label_col,
    )


def _build_snapshots(events: DataFrame, cutoff: date, lags: list[int]) -> DataFrame:
    """Aggregate each user's history and following four weeks as of ``lag`` days before the cutoff, for each lag."""
    day = clock.floor_div(F.col("ts"), clock.DAY_MS) - (cutoff - clock.EPOCH).days
    daily_activity = (
        events.where(all_not_null("user_id", "ts"))
        .groupBy("user_id", day.alias("day"), "level")
        .agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("requests"),
            F.count_if(F.col("page") == OFFER_PAGE).alias("offers"),
            F.count_if(F.col("page") == UPGRADE_PAGE).alias("upgrades"),
        )
        .groupBy("user_id", "day")
        .agg(
            F.max(F.when(all_not_null("level"), F.struct("last_ts", "level"))).alias(
                "closing"
            ),
            (F.max("last_ts") >= _MIN_VALID_TS_MS).alias("is_real"),
            F.sum(F.when(F.col("level") == FREE, F.col("requests")).otherwise(0)).alias(
                "free_requests"
            ),
            *(F.sum(name).alias(name) for name in ("requests", "offers", "upgrades")),
        )
        .withColumn("lag", F.explode(F.lit(lags)))
    )
    days_ago = -F.col("lag") - F.col("day")
    activity_age = F.when((days_ago > 0) & F.col("is_real"), days_ago)
    in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    weight = F.coalesce(_decay_weight(activity_age), F.lit(0.0))
    # Treat users with no valid timestamp in their history as long inactive.
    default_age = F.lit(2 * _HALF_LIFE_DAYS)
    return daily_activity.groupBy("user_id", "lag").agg(
        F.max(F.when(days_ago > 0, F.col("closing")))["level"].alias("level"),
        F.coalesce(F.min(activity_age), default_age).alias("idle_days"),
        F.coalesce(F.max(activity_age), default_age).alias("known_days"),
        F.sum(weight).alias("active_days"),
        F.count_if(activity_age <= HORIZON_DAYS).alias("recent_days"),
        *(
            F.sum(weight * F.col(name)).alias(name)
            for name in ("requests", "free_requests", "offers")
        ),
        F.count_if(in_horizon).alias("future_days"),
        F.sum(F.when(in_horizon, F.col("upgrades")).otherwise(0)).alias(
            "future_upgrades"
        ),
    )


def _decay_weight(days_ago: Column) -> Column:
    return F.pow(0.5, days_ago / _HALF_LIFE_DAYS)


def _features() -> Column:
    """Build the feature array. Rates are smoothed with pseudocounts to avoid extreme values for short histories."""
    exposure = (1 - _decay_weight(F.col("known_days"))) * _HALF_LIFE_DAYS / math.log(
        2
    ) + 3
    visit_rate = (F.col("active_days") + 0.5) / exposure
    return F.array(
        F.log("idle_days"),
        F.log1p("recent_days"),
        F.log(visit_rate),
        F.log1p(visit_rate * (F.col("idle_days") - 1)),
        F.log((F.col("requests") + 5) / exposure),
        F.log((F.col("offers") + 0.5) / (F.col("free_requests") + 40)),
        is_paid().eqNullSafe(True).cast("double"),
    )
