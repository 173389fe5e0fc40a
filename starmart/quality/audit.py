"""Reconciliation of the stored star schema against a rebuild from its staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.codes import DictionaryEncoder
from starmart.operators.frames import local_dataframe, union_all
from starmart.operators.groups import Groups
from starmart.operators.skew import HotKeys
from starmart.quality.constraints import Tables
from starmart.schema import SONGPLAYS, TableSpec
from starmart.scratch import ScratchDirectory
from starmart.star.log import CLIENT_COLUMNS


def diff_tables(stored: Tables, rebuilt: Tables) -> DataFrame:
    """Return each table's stored row count, and its missing and surplus row counts relative to a rebuild.

    Missing rows indicate a load that never reached the star schema; surplus rows indicate a load that ran twice.
    The comparison is null-safe and uses only the rebuilt columns, which excludes surrogate keys.
    """
    return union_all(
        _diff_table(spec, stored[spec].select(df.columns), df)
        for spec, df in rebuilt.items()
    )


def _diff_table(spec: TableSpec, stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    if spec != SONGPLAYS:
        return _summarize_diff(
            spec.name, _count_copies(_union_with_source_flag(stored, rebuilt))
        )
    spark = rebuilt.sparkSession
    with ScratchDirectory(spark) as scratch:
        # Materialize the rebuilt fact table so that sampling it for task sizing doesn't recompute it.
        combined = _union_with_source_flag(stored, scratch.store_bulk(rebuilt))
        hot_keys = HotKeys.of(combined, ["song_id"])
        # Partition by song so ids compress in the shuffle. Partial aggregation would buffer whole splits for no gain.
        song_groups = Groups.around(
            DictionaryEncoder.of(combined, CLIENT_COLUMNS, hot_keys.table_rows).encode(
                combined
            ),
            hot_keys,
        )
        totals = _summarize_diff(spec.name, song_groups.transform(_count_copies).rows())
        return local_dataframe(spark, totals.collect(), totals.schema)


def _union_with_source_flag(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    return union_all(
        [
            stored.withColumn("_stored", F.lit(True)),
            rebuilt.withColumn("_stored", F.lit(False)),
        ]
    )


def _count_copies(both: DataFrame) -> DataFrame:
    grouped = both.groupBy(both.drop("_stored").columns)
    is_stored = F.col("_stored")
    return grouped.agg(
        F.count_if(is_stored).alias("held"), F.count_if(~is_stored).alias("due")
    )


def _summarize_diff(table_name: str, row_counts: DataFrame) -> DataFrame:
    actual, expected = F.col("held"), F.col("due")
    metrics = {
        "stored_rows": actual,
        "missing_rows": expected - actual,
        "surplus_rows": actual - expected,
    }
    totals = (
        F.sum(F.when(metric > 0, metric)).alias(name)
        for name, metric in metrics.items()
    )
    return row_counts.agg(F.lit(table_name).alias("table_name"), *totals).fillna(0)
