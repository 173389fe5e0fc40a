"""Partition sizing that keeps task size bounded regardless of table size.

Spark sizes tasks by compressed bytes. Log rows are about twenty times larger in memory than on disk, so a
default-sized task cannot sort or group them without spilling.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.frames import estimated_bytes, local_dataframe
from starmart.session import shuffle_partitions

TASK_ROWS_SETTING = "spark.starmart.taskRows"
SPLIT_BYTES_SETTING = "spark.starmart.splitBytes"
DEFAULT_TASK_ROWS = 400_000
DEFAULT_SPLIT_BYTES = 16 << 20

_OPEN_FILES = 100
# Approximate size of a row with a few numeric columns in a shuffle or a file.
_NARROW_ROW_BYTES = 8


def task_count(spark: SparkSession, row_count: int) -> int:
    """The number of tasks that leaves each with at most ``spark.starmart.taskRows`` of that many rows."""
    return math.ceil(row_count / _task_rows(spark))


def repartition_by_keys(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions for ``row_count`` rows. Adaptive execution sizes small inputs."""
    spark = df.sparkSession
    num_partitions = task_count(spark, row_count)
    if num_partitions <= min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def with_sized_partitions(df: DataFrame, row_count: int) -> DataFrame:
    """Rebind ``df`` to a cloned session that sizes all downstream partitions for ``row_count`` rows.

    Intended for narrow rows, millions of which Spark would coalesce into one partition. Materialize the result to
    read it back in the caller's session, whose configuration is unchanged.
    """
    spark = df.sparkSession
    if (num_partitions := task_count(spark, row_count)) <= 1:
        return df
    num_partitions = max(num_partitions, shuffle_partitions(spark))
    partition_bytes = _task_rows(spark) * _NARROW_ROW_BYTES
    overrides = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": partition_bytes // 4,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.files.maxPartitionBytes": partition_bytes,
    }
    return _rebind_to_session(_clone_session(spark, overrides), df)


def cluster_within_partitions(
    df: DataFrame, first_col: str, second_col: str
) -> DataFrame:
    """Cluster rows by two columns within each partition to improve shuffle compression."""
    sort_key = F.shiftleft(F.hash(first_col).cast("bigint"), 32).bitwiseOR(
        F.pmod(F.hash(second_col), F.lit(1 << 32))
    )
    # Spark eliminates a sort directly before a shuffle. The single-element explode acts as an optimizer barrier.
    return (
        df.sortWithinPartitions(sort_key)
        .withColumn("_once", F.explode(F.array(F.lit(0))))
        .drop("_once")
    )


def read_in_splits(
    spark: SparkSession, schema: StructType, path: str, *metadata_cols: str
) -> DataFrame:
    """Parquet files in splits of at most ``spark.starmart.splitBytes``, with these ``hidden`` metadata columns."""
    df = spark.read.schema(schema).parquet(path).select("*", *metadata_cols)
    split_bytes = int(spark.conf.get(SPLIT_BYTES_SETTING, str(DEFAULT_SPLIT_BYTES)))
    if (
        min(
            estimated_bytes(df),
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        <= split_bytes
    ):
        return df
    # A scan takes its split size from the session that created it.
    read_session = _clone_session(
        spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
    )
    return _rebind_to_session(
        spark,
        read_session.read.schema(schema).parquet(path).select("*", *metadata_cols),
    )


def for_unsorted_write(df: DataFrame) -> DataFrame:
    """Enable concurrent output writers for ``df``, so a partitioned write keeps one file open per output partition.

    Otherwise each task first sorts its rows by output partition, and a split is never smaller than an input row
    group, however large that is. A task that writes to more than a hundred partitions still sorts its remaining rows.
    """
    write_session = _clone_session(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES}
    )
    return _rebind_to_session(write_session, df)


def _task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A streaming micro-batch session also differs in launch-time configs, which cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in overrides.items():
        session.conf.set(name, str(value))
    return session


def _rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    # A union uses the session of its left operand.
    return local_dataframe(session, [], df.schema).union(df)
