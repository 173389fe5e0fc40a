"""NOT NULL, primary key and foreign key constraint checks.

Each check returns a report. With ``enforce=True``, it raises ``ConstraintViolation`` if it finds any violations.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import clock
from starmart.operators.frames import all_not_null, union_all
from starmart.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, TableSpec

Tables = Mapping[TableSpec, DataFrame]

# Maps each child table's foreign key columns to the dimensions they reference.
FOREIGN_KEYS = {
    SONGPLAYS: {
        "user_id": USERS,
        "song_id": SONGS,
        "artist_id": ARTISTS,
        "start_time": TIME,
    },
    SONGS: {"artist_id": ARTISTS},
}

_EXAMPLES = 5


class ConstraintViolation(Exception):
    """Raised when data violates a declared constraint."""


def null_counts(tables: Tables, enforce: bool = False) -> DataFrame:
    """Return the row count and null count for each required column, scanning each table once."""

    def count_nulls(spec: TableSpec, df: DataFrame) -> DataFrame:
        null_count_exprs = (
            F.count_if(F.col(column).isNull()).alias(column) for column in spec.required
        )
        totals = df.agg(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *null_count_exprs,
        )
        return totals.unpivot(
            ["table_name", "row_count"], spec.required, "column_name", "null_count"
        )

    report = union_all(
        count_nulls(spec, df) for spec, df in tables.items() if spec.required
    )
    report = report.select("table_name", "column_name", "row_count", "null_count")
    if enforce:
        _raise_on_violations(
            report.where(F.col("null_count") > 0), "required columns hold nulls"
        )
    return report


def repeated_keys(tables: Tables, enforce: bool = False) -> DataFrame:
    """Return duplicate primary key values with their row counts."""
    report = union_all(
        df.groupBy(spec.key)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).cast("string").alias("key_value"),
            "row_count",
        )
        for spec, df in tables.items()
    )
    if enforce:
        _raise_on_violations(report, "primary keys repeat")
    return report


def find_orphans(children: Tables, parents: Tables, enforce: bool = False) -> DataFrame:
    """Return foreign key values missing from their dimension, with the number of child rows referencing each.

    Foreign and parent keys are unioned and aggregated instead of joined, so hot keys are partially aggregated
    before the shuffle. Timestamps are compared and reported as epoch seconds.
    """
    tagged_dfs = []
    for child, df in children.items():
        foreign_keys = {}
        for column, parent in FOREIGN_KEYS.get(child, {}).items():
            label = f"{child.name}.{column}"
            foreign_keys[label] = (
                clock.epoch_second(column) if parent == TIME else F.col(column)
            )
            parent_key = (
                clock.timestamp_to_epoch_second(F.col(parent.key))
                if parent == TIME
                else F.col(parent.key)
            )
            tagged_dfs.append(
                _tag_key_values(
                    parents[parent].select(parent.key).distinct(),
                    {label: parent_key},
                    is_parent=True,
                )
            )
        if foreign_keys:
            tagged_dfs.append(_tag_key_values(df, foreign_keys, is_parent=False))
    grouped = (
        union_all(tagged_dfs)
        .where(all_not_null("key_value"))
        .groupBy("child_column", "key_value")
    )
    key_counts = grouped.agg(
        F.count("*").alias("child_rows"), F.max("is_parent").alias("has_parent")
    )
    report = key_counts.where(~F.col("has_parent")).drop("has_parent")
    if enforce:
        _raise_on_violations(report, "references have no dimension row")
    return report


def _tag_key_values(
    df: DataFrame, key_exprs: Mapping[str, Column], is_parent: bool
) -> DataFrame:
    entries = [
        F.struct(
            F.lit(label).alias("child_column"),
            key_expr.cast("string").alias("key_value"),
        )
        for label, key_expr in key_exprs.items()
    ]
    return df.select(F.inline(F.array(entries)), F.lit(is_parent).alias("is_parent"))


def _raise_on_violations(violations: DataFrame, message: str) -> None:
    if examples := violations.take(_EXAMPLES):
        raise ConstraintViolation(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
