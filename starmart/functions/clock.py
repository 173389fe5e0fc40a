"""Date and time arithmetic on epoch milliseconds.

Event time is ``ts`` truncated toward zero to whole seconds, in UTC. All calculations use integers or timezone-naive
values, so results do not depend on the session or system time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_HOURS = 7 * 24
EPOCH = date(1970, 1, 1)

_EPOCH_TIMESTAMP = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_to_epoch_ms(day: date) -> int:
    """Return midnight UTC on the given date as epoch milliseconds."""
    return (day - EPOCH).days * DAY_MS


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def epoch_second(ts: Column | str) -> Column:
    return F.call_function("div", ts, F.lit(SECOND_MS))


def epoch_hour(ts: Column | str) -> Column:
    return floor_div(epoch_second(ts), HOUR_MS // SECOND_MS)


def epoch_day(ts: Column | str) -> Column:
    return floor_div(epoch_second(ts), DAY_MS // SECOND_MS).cast("int")


def hour_of_day(ts: Column | str) -> Column:
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def event_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(ts))


def monday_of(day: Column) -> Column:
    return F.trunc(day, "week")


def week_start(ts: Column | str) -> Column:
    return monday_of(event_date(ts))


def month_start(ts: Column | str) -> Column:
    return F.trunc(event_date(ts), "month")


def epoch_second_to_timestamp(seconds: Column) -> Column:
    return F.expr(_EPOCH_TIMESTAMP) + F.expr("INTERVAL '1' SECOND") * seconds


def timestamp_to_epoch_second(timestamp: Column) -> Column:
    return (timestamp - F.expr(_EPOCH_TIMESTAMP)).cast("bigint")


def epoch_hour_to_timestamp(hours: Column) -> Column:
    return epoch_second_to_timestamp(hours * (HOUR_MS // SECOND_MS))


def event_time(ts: Column | str) -> Column:
    """Return the time dimension key for an event's ``ts`` or a songplay's ``start_time``."""
    return epoch_second_to_timestamp(epoch_second(ts))


def time_dimension_columns(timestamp: Column) -> dict[str, Column]:
    """Derive the time dimension columns from a timestamp.

    ``week`` is the ISO week, but ``year`` is the calendar year. ``month`` and ``weekday`` are strings; Sunday is '0'.
    """
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp).cast("string"),
        "year": F.year(timestamp),
        "weekday": (F.dayofweek(timestamp) - 1).cast("string"),
    }
