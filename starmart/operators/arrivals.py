"""Prune a large existing table to the rows that an incremental load could duplicate."""

from __future__ import annotations

import heapq
import operator
from datetime import date, timedelta
from functools import cached_property, reduce
from itertools import accumulate, chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock

MAX_LISTED_ROWS = 2_000_000

_MAX_SPANS = 4


class LoadBounds:
    """The ``user_id`` and timestamp values covered by a load. Both must be non-null.

    Most of a load falls on one or two dates, but a few late-arriving rows can be weeks old. Comparing it with all
    existing data for those weeks would shuffle many times the load's size. Instead, the dates with the fewest
    incoming rows are matched by row key, up to ``max_listed_rows`` in total, and only the rest are compared in full.
    """

    def __init__(
        self, rows: DataFrame, ts: str = "ts", max_listed_rows: int = MAX_LISTED_ROWS
    ):
        self._rows = rows
        self._ts = ts
        self._max_listed_rows = max_listed_rows

    @cached_property
    def _rows_by_date(self) -> dict[date, int]:
        """Row count per date. Safe to collect, since its size depends on the number of dates rather than rows."""
        return dict(self._rows.groupBy(clock.event_date(self._ts)).count().collect())

    @property
    def dates(self) -> list[date]:
        return sorted(self._rows_by_date)

    @property
    def weeks(self) -> list[date]:
        """The start date (Monday) of each week in the load."""
        return sorted({day - timedelta(days=day.weekday()) for day in self.dates})

    def narrow(self, existing_df: DataFrame) -> DataFrame:
        """Filter ``existing_df``, without shuffling it, to a superset of the rows matching on user and timestamp."""
        if not self.dates:
            return existing_df.limit(0)
        # Safe to broadcast: at most ``max_listed_rows`` keys, plus one per date.
        keys = self._rows.select(self._mark().alias("_mark")).distinct()
        return existing_df.where(self._in_spans()).join(
            F.broadcast(keys), self._mark() == F.col("_mark"), "left_semi"
        )

    def _in_spans(self) -> Column:
        """Build a filter of a few time ranges covering the load, for Parquet data skipping on time-sorted tables.

        A single range would skip nothing if one timestamp from an unset clock extended it back to 1970.
        """
        widest_gaps = heapq.nlargest(
            _MAX_SPANS - 1, pairwise(self.dates), key=lambda gap: gap[1] - gap[0]
        )
        bounds = [
            clock.date_to_epoch_ms(day)
            for day in (self.dates[0], *chain(*sorted(widest_gaps)), self.dates[-1])
        ]
        # Pre-1970 timestamps are truncated toward zero, so one just before midnight maps to the next date.
        ranges = (
            (start - clock.SECOND_MS, end + clock.DAY_MS)
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        return reduce(
            operator.or_,
            (F.col(self._ts).between(*time_range) for time_range in ranges),
        )

    def _mark(self) -> Column:
        """Build a join key shared by duplicates: the epoch day for high-volume dates, else a hash of user and time."""
        dates_by_count = sorted(self.dates, key=self._rows_by_date.get)
        running_totals = accumulate(self._rows_by_date[day] for day in dates_by_count)
        dense_days = [
            (day - clock.EPOCH).days
            for day, total in zip(dates_by_count, running_totals)
            if total > self._max_listed_rows
        ]
        day = clock.epoch_day(self._ts)
        return F.when(day.isin(dense_days), day).otherwise(
            F.xxhash64("user_id", self._ts)
        )
