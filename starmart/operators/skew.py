"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which is
not the case for a side that was just aggregated by the join key. This module salts such joins instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import estimated_bytes, all_not_null, measured_bytes
from starmart.session import max_group_rows, shuffle_partitions

_SAMPLED_ROWS_AT_LIMIT = 100
_PIECES_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's hot keys, and the number of salt buckets (``pieces``) for each.

    A key is hot if its row count exceeds both ``spark.starmart.maxGroupRows`` and that of an average shuffle
    partition, so there are fewer hot keys than partitions. The choice of hot keys affects only how work is
    distributed, never the result, so a sample is enough to detect them. ``strategy`` is a join hint for the right
    side, and ``table_rows`` is the table's row count as estimated from the sample.
    """

    keys: tuple[str, ...]
    pieces: dict[int, int]
    strategy: str | None = None
    table_rows: int = field(default=0, compare=False)

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect the hot keys in one pass over the key columns."""
        num_partitions = shuffle_partitions(rows.sparkSession)
        group_row_limit = max_group_rows(rows.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / group_row_limit)
        sample = (
            rows.select(*keys)
            .sample(fraction, seed=0)
            .select(F.xxhash64(*keys).alias("key"))
        )
        counts = dict(
            sample.rollup("key")
            .count()
            .orderBy(F.desc("count"), "key")
            .take(num_partitions + 1)
        )
        sample_size = counts.pop(None, 0)
        threshold = max(group_row_limit * fraction, sample_size / num_partitions)
        salt_counts = {
            key_hash: math.ceil(
                _PIECES_PER_PARTITION * num_partitions * count / sample_size
            )
            for key_hash, count in counts.items()
            if count > threshold
        }
        return cls(tuple(keys), salt_counts, table_rows=round(sample_size / fraction))

    @classmethod
    def for_join(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> HotKeys:
        """Return the hot keys of ``left``. Detection is skipped if ``right`` is small enough to broadcast."""
        if is_broadcastable(right):
            # Without the hint, AQE may switch to a shuffle join, which would be unsalted.
            return cls(tuple(keys), {}, "broadcast")
        hot_keys = cls.of(left, keys)
        # Without a hint, the planner would broadcast a side that looks small only because its files are compressed.
        return (
            replace(hot_keys, strategy="merge")
            if _is_estimated_broadcastable(right)
            else hot_keys
        )

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def is_hot(self) -> Column:
        return F.xxhash64(*self.keys).isin(list(self.pieces))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those with non-hot keys and those with hot keys."""
        return rows.where(~self.is_hot()), rows.where(self.is_hot())

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join on the keys.

        A hot key's left rows are distributed across its salt buckets and its right rows are replicated to each one.
        """
        if not self:
            return left.join(self._hinted(right), list(self.keys), how)
        if how in ("inner", "left_semi"):
            left = left.where(all_not_null(*self.keys))
        num_salts = F.coalesce("_pieces", F.lit(1))
        salted = self._salted(left, piece_of(left, num_salts))
        replicated = self._salted(
            right.where(all_not_null(*self.keys)),
            F.explode(F.sequence(F.lit(0), num_salts - 1)),
        )
        return salted.join(self._hinted(replicated), [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def with_pieces(self, rows: DataFrame, column_name: str) -> DataFrame:
        """Add a column with the number of salt buckets for each row's key, or null if the key isn't hot."""
        if not self:
            return rows.withColumn(column_name, F.lit(None).cast("int"))
        values = ", ".join(
            f"({key_hash}L, {num_salts})" for key_hash, num_salts in self.pieces.items()
        )
        lookup = rows.sparkSession.sql(
            f"VALUES {values} AS hot_keys(_key_hash, {column_name})"
        )
        return rows.join(
            F.broadcast(lookup), F.xxhash64(*self.keys) == F.col("_key_hash"), "left"
        ).drop("_key_hash")

    def _hinted(self, right: DataFrame) -> DataFrame:
        return right.hint(self.strategy) if self.strategy else right

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return self.with_pieces(rows, "_pieces").select(
            *rows.columns, salt.alias("_salt")
        )


def piece_of(rows: DataFrame, pieces: Column) -> Column:
    """Return a salt in ``[0, pieces)`` for each row. Unlike a random salt, it is stable across task retries.

    Timestamps and ids spread the rows within an input partition, and the partition id spreads even exact duplicates.
    """
    bigint_columns = (name for name, data_type in rows.dtypes if data_type == "bigint")
    return F.pmod(F.hash(F.spark_partition_id(), *bigint_columns), pieces)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed ``left`` to ``right``, broadcasting ``right`` if small and salting otherwise.

    If ``left`` is expensive to compute, pass a cheaper DataFrame with the same hot keys as ``like``.
    """
    return HotKeys.for_join(left if like is None else like, right, keys).join(
        left, right, how
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Whether the rows take no more memory than ``spark.sql.autoBroadcastJoinThreshold``.

    The planner's estimate rules out large tables for free. What it takes to be small is read and measured.
    """
    return _is_estimated_broadcastable(rows) and measured_bytes(
        rows
    ) <= _broadcast_limit(rows)


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= _broadcast_limit(rows)


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
