"""Table metrics and schema descriptions computed from stored warehouse data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import local_dataframe, union_all
from starmart.operators.sizing import repartition_by_keys
from starmart.schema import SONGPLAYS, TableSpec
from starmart.warehouse import Table, Warehouse


def rows(_: TableSpec) -> Column:
    return F.count("*")


def distinct_keys(spec: TableSpec) -> Column:
    return F.count_distinct(spec.key)


def greatest_songplay_id(spec: TableSpec) -> Column:
    return (
        F.max(SONGPLAYS.key)
        if spec.key == SONGPLAYS.key
        else F.lit(None).cast("bigint")
    )


def collect_table_metrics(
    warehouse: Warehouse,
    specs: Sequence[TableSpec],
    **metrics: Callable[[TableSpec], Column],
) -> DataFrame:
    """Return one row of named metrics per table, collected eagerly so that later writes don't change them."""
    metrics_df = union_all(
        _compute_metrics(warehouse.table(spec), metrics) for spec in specs
    )
    return local_dataframe(warehouse.spark, metrics_df.collect(), metrics_df.schema)


def _compute_metrics(
    table: Table, metrics: Mapping[str, Callable[[TableSpec], Column]]
) -> DataFrame:
    spec, df = table.spec, table.read()
    if spec.is_generated and distinct_keys in metrics.values():
        # Surrogate keys rarely repeat, so partial aggregation would buffer a whole split without reducing the shuffle.
        df = repartition_by_keys(df, df.count(), spec.key)
    agg_exprs = (metric(spec).alias(name) for name, metric in metrics.items())
    return df.agg(F.lit(spec.name).alias("table_name"), *agg_exprs)


def describe_tables(warehouse: Warehouse, specs: Sequence[TableSpec]) -> DataFrame:
    """Return one row per stored column of each table, with its position, its type and the table's row count."""
    columns = [
        (spec.name, column_no, field.name, field.dataType.simpleString())
        for spec in specs
        for column_no, field in enumerate(warehouse.table(spec).read().schema, start=1)
    ]
    schema = "table_name string, column_no int, column_name string, column_type string"
    return local_dataframe(warehouse.spark, columns, schema).join(
        collect_table_metrics(warehouse, specs, row_count=rows), "table_name"
    )
