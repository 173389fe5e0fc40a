"""Skew-tolerant grouped operations: aggregation, lag/lead and running totals.

Partitioning by user or session lets all downstream steps reuse one shuffle. That is the fastest plan for ordinary
groups, but it fails for an account that holds a third of the log. ``Groups`` therefore handles hot groups
separately and never shuffles one into a single partition. For ordered scans, they are range-partitioned into
consecutive blocks; each block is scanned independently, and a one-row summary per block carries state across
block boundaries. Both paths produce the same rows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.sizing import repartition_by_keys, task_count
from starmart.operators.skew import HotKeys
from starmart.scratch import materialize
from starmart.session import shuffle_partitions

_BLOCK = "_block"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows preceding or following each row.

    ``over`` computes it over a window, ``summary`` reduces a block to the partial aggregate that other blocks need,
    and ``merge`` combines the value computed within a block with the one carried over from other blocks.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False

    def windowed(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        direction = F.desc if self.backward else F.asc
        return self.over(
            value, Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        )


ScanPass = Mapping[str, RunningAggregate]


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def previous(*columns: str) -> RunningAggregate:
    """Return a struct of these columns from the previous row, or null for the first row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def following(*columns: str) -> RunningAggregate:
    """Return a struct of these columns from the next row, or null for the last row."""
    return RunningAggregate(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def sum_before(column: Column) -> RunningAggregate:
    """Return the sum over all preceding rows, or 0 for the first row."""
    return RunningAggregate(
        column,
        lambda value, window: F.coalesce(
            F.sum(value).over(_preceding_rows(window)), F.lit(0)
        ),
        lambda value, _: F.sum(value),
        operator.add,
    )


def max_before(column: Column) -> RunningAggregate:
    """Return the maximum non-null value over all preceding rows."""
    return RunningAggregate(
        column,
        lambda value, window: F.max(value).over(_preceding_rows(window)),
        lambda value, _: F.max(value),
        F.greatest,
    )


def min_after(column: Column) -> RunningAggregate:
    """Return the minimum non-null value over all following rows."""
    return RunningAggregate(
        column,
        lambda value, window: F.min(value).over(_preceding_rows(window)),
        lambda value, _: F.min(value),
        F.least,
        backward=True,
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by non-null ``keys``. Ordinary groups are partitioned by key; any hot groups stay distributed."""

    keys: list[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_blocks: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
    ) -> Groups:
        """Group by ``keys``. If ``df`` is expensive to compute, pass a cheaper table with the same hot keys as ``like``."""
        return cls.around(df, HotKeys.of(df if like is None else like, keys))

    @classmethod
    def around(cls, df: DataFrame, hot_keys: HotKeys, fans_out: bool = False) -> Groups:
        """Group using known hot keys. Set ``fans_out`` to use full parallelism when rows will be multiplied downstream."""
        keys = list(hot_keys.keys)
        ordinary, hot = hot_keys.split(df) if hot_keys else (df, None)
        if fans_out:
            num_partitions = max(
                shuffle_partitions(df.sparkSession),
                task_count(df.sparkSession, hot_keys.table_rows),
            )
            ordinary = ordinary.repartition(num_partitions, *keys)
        else:
            ordinary = repartition_by_keys(ordinary, hot_keys.table_rows, *keys)
        return cls(keys, ordinary, hot, sum(hot_keys.pieces.values()))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply ``func``, which must preserve the keys and never combine rows from different groups."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def distinct(self) -> Groups:
        return self.transform(lambda df: df.distinct())

    def where(self, condition: Column) -> Groups:
        return self.transform(lambda df: df.where(condition))

    def aggregate(
        self, extra_keys: Sequence[Column | str], *aggregates: Column
    ) -> Groups:
        """Aggregate to one row per combination of the group keys and ``extra_keys``."""
        return self.transform(
            lambda df: df.groupBy(*self.keys, *extra_keys).agg(*aggregates)
        )

    def scan(self, order_by: Sequence[str], *passes: ScanPass) -> Groups:
        """Add running aggregates ordered by ``order_by`` ascending, nulls first. A pass may use earlier passes' columns.

        Rows of a group that tie on ``order_by`` are processed in nondeterministic order.
        """
        hot = (
            None
            if self.hot is None
            else _scan_in_blocks(self.hot, self.keys, order_by, passes, self.hot_blocks)
        )
        return replace(
            self,
            ordinary=_scan_whole(self.ordinary, self.keys, order_by, passes),
            hot=hot,
        )

    def rows(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def scan_table(df: DataFrame, order_by: Sequence[str], *passes: ScanPass) -> DataFrame:
    """Like ``Groups.scan`` with the whole table as one group, for ranks and cumulative sums."""
    return _scan_in_blocks(df, [], order_by, passes, None)


def _scan_whole(
    df: DataFrame, keys: list[str], order_by: Sequence[str], passes: Sequence[ScanPass]
) -> DataFrame:
    for scan_pass in passes:
        df = df.withColumns(
            {
                name: agg.windowed(agg.value, keys, order_by)
                for name, agg in scan_pass.items()
            }
        )
    return df


def _scan_in_blocks(
    df: DataFrame,
    keys: list[str],
    order_by: Sequence[str],
    passes: Sequence[ScanPass],
    num_blocks: int | None,
) -> DataFrame:
    partitioned = (
        df.repartitionByRange(num_blocks, *keys, *order_by)
        if num_blocks
        else df.repartitionByRange(*keys, *order_by)
    )
    # Range bounds are sampled, so materialize the block IDs to give every reader the same boundaries.
    df = materialize(partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    block_keys = [*keys, _BLOCK]
    for scan_pass in passes:
        summaries = df.groupBy(*block_keys).agg(
            *(
                agg.summary(agg.value, F.struct(*order_by)).alias(name)
                for name, agg in scan_pass.items()
            )
        )
        carried_state = summaries.select(
            *block_keys,
            *(
                agg.windowed(F.col(name), keys, [_BLOCK]).alias(f"_carried_{name}")
                for name, agg in scan_pass.items()
            ),
        )
        df = (
            _scan_whole(df, block_keys, order_by, [scan_pass])
            .join(carried_state, block_keys)
            .withColumns(
                {
                    name: agg.merge(F.col(name), F.col(f"_carried_{name}"))
                    for name, agg in scan_pass.items()
                }
            )
            .drop(*(f"_carried_{name}" for name in scan_pass))
        )
    return df.drop(_BLOCK)
