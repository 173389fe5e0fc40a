"""Helpers for running vectorised Python steps on the executors, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.operators.frames import estimated_bytes
from starmart.shipping import ship_library

# A step takes one Arrow array per input column and returns its output columns by name.
Step = Callable[..., Mapping[str, object]]

# Intermediate arrays are tens of times larger than a slice, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256
# A task holds several off-heap copies of a batch. Spark's default of 64 MB suits narrow rows, not documents.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
# Parquet is read one row group at a time, and this is the typical row group size.
_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 256 << 10


def repartition_for_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition file-backed documents by id if their file layout would leave most cores idle.

    This shuffles at most half a row group per core. A corpus with more files or bytes is returned unchanged.
    """
    size_bytes = estimated_bytes(documents)
    num_partitions = min(
        documents.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_TASK_BYTES,
    )
    if (
        num_partitions <= 2 * size_bytes / _ROW_GROUP_BYTES
        or num_partitions <= 2 * len(documents.inputFiles())
    ):
        return documents
    return documents.repartition(num_partitions, "doc_id").sortWithinPartitions(
        "doc_id"
    )


def compute_columns(
    spark: SparkSession,
    step: Step,
    schema: str,
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> dict[str, Column]:
    """Compute the columns of ``schema`` with an Arrow UDF. ``step`` must return one output row per input row."""
    _prepare_workers(spark)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        batches = (
            pa.record_batch(dict(step(*chunk)), arrow_schema)
            for chunk in iter_slices(columns, slice_bytes)
        )
        return pa.concat_arrays([chunk.to_struct_array() for chunk in batches])

    result = F.arrow_udf(apply, spark_schema)(*inputs)
    return {name: result[name] for name in spark_schema.names}


def flat_map_slices(
    df: DataFrame, step: Step, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Apply ``step`` to each slice of the columns of ``df``. Each slice may produce any number of rows."""
    return map_partition_slices(df, partial(starmap, step), schema, slice_bytes)


def map_partition_slices(
    df: DataFrame, partition_func: Callable, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Like ``flat_map_slices``, but with a generator that iterates over a partition's slices and may keep state."""
    _prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in partition_func(
            chunk
            for batch in batches
            for chunk in iter_slices(batch.columns, slice_bytes)
        ):
            yield pa.record_batch(dict(columns), arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def iter_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield slices of about ``slice_bytes`` in the first column. An oversized text starts a slice and isn't split."""
    first_column = columns[0]
    if pa.types.is_string(first_column.type) or pa.types.is_large_string(
        first_column.type
    ):
        row_sizes = pc.binary_length(first_column).fill_null(0).to_numpy()
    else:
        row_sizes = np.full(
            len(first_column), first_column.nbytes // max(len(first_column), 1)
        )
    end_offsets = np.cumsum(row_sizes + _ROW_BYTES, dtype=np.int64)
    total_bytes = end_offsets.max(initial=1)
    slice_ids = (
        (end_offsets - 1) * max(1, round(total_bytes / slice_bytes)) // total_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(first_column)]
    for start, stop in pairwise(boundaries):
        yield [column[start:stop] for column in columns]
    if len(boundaries) > 2:
        # An idle worker would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def _prepare_workers(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    ship_library(spark)
