"""Select the top rows per group without shuffling a whole group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns per key. Nulls sort lowest; strings sort by code point."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_best"))
        .select(*keys, "_best.*")
    )


def least_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the minimum tuple of ``order_by`` columns per key. Nulls sort lowest; strings sort by code point."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("_best"))
        .select(*keys, "_best.*")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_k: int
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, with their 1-based rank in ``place``.

    Spark optimizes this pattern into a window group limit before the shuffle, so each map task emits at most
    ``top_k`` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= top_k)
