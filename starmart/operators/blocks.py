"""Sparse matrix blocks, each serialized to one binary value to avoid per-row shuffle overhead."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.shipping import ship_library

_MIN_BLOCK_ROWS = 20_000


def block_count(spark: SparkSession, num_rows: int, block_rows: int) -> int:
    """Return a block count that caps blocks at about ``block_rows`` rows and uses all cores given enough data."""
    return max(
        1,
        math.ceil(num_rows / block_rows),
        min(spark.sparkContext.defaultParallelism, num_rows // _MIN_BLOCK_ROWS),
    )


def pack_blocks(
    df: DataFrame, num_blocks: int, to_arrays: Callable[..., Sequence[np.ndarray]]
) -> DataFrame:
    """Serialize each zero-based ``block`` to a (block, packed) row. ``to_arrays`` gets the other columns in order."""

    def pack(table: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(
            buffer,
            *to_arrays(
                *(column.to_numpy() for column in table.drop_columns("block").columns)
            ),
        )
        return pa.table({"block": table["block"][:1], "packed": [buffer.getvalue()]})

    ship_library(df.sparkSession)
    return (
        df.repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack, "block int, packed binary")
    )


def unpack_block(packed: pa.BinaryScalar) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(packed.as_buffer())).values())


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with the given lengths (an exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths
