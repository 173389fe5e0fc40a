"""Helpers for combining and comparing DataFrames."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_MIN_TASK_BYTES = 64 << 10
_SLOT_BYTES = 8


def all_not_null(*columns: str) -> Column:
    """Return a predicate that none of the columns is null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def new_rows(rows: DataFrame, stored: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the distinct rows not in ``stored``, using null-safe equality on its columns.

    A single aggregation deduplicates and removes existing rows, which takes one shuffle where a distinct and an
    anti join take three. ``aggregates`` reduce any additional columns across a row's duplicates.
    """
    combined = union_all([rows, stored.withColumn("_stored", F.lit(True))])
    grouped = combined.groupBy(stored.columns).agg(
        F.max("_stored").alias("_stored"), *aggregates
    )
    return grouped.where(F.col("_stored").isNull()).drop("_stored")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a file scan, this is the selected columns' share of the file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def measured_bytes(rows: DataFrame) -> int:
    """Scan the rows to measure their in-memory size, which can be a thousand times the compressed file size."""
    return rows.agg(F.sum(_value_bytes(F.struct("*"), rows.schema))).first()[0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, StructType):
        return reduce(
            operator.add,
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_bytes(F.map_entries(value), ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        array_bytes = F.aggregate(
            value,
            slot_bytes,
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
        return F.coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
    return slot_bytes


def repartition_if_underparallelized(rows: DataFrame) -> DataFrame:
    """Repartition delivered rows if their scan would leave most cores idle, as with a few compressed files.

    Range partitioning keeps consecutive deliveries together, so a write partitioned by delivery produces few files.
    """
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(rows) // _MIN_TASK_BYTES,
    )
    if (
        num_partitions <= 2 * max(1, len(rows._jdf.inputFiles()))
        or num_partitions <= 2 * rows.rdd.getNumPartitions()
    ):
        return rows
    return rows.repartitionByRange(
        num_partitions, "delivery_date", F.hash(*rows.columns)
    )


def arrow_table(rows: Iterable[Sequence[object]], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, as a local relation that needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(arrow_table(rows, schema), schema)
