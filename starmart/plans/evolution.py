"""Schema evolution: adding new log fields to a populated ``staging_events`` table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from starmart.operators.frames import all_not_null, union_all
from starmart.operators.sizing import repartition_by_keys
from starmart.plans.deliveries import loaded_files
from starmart.schema import LOG_COLUMNS, STAGING_EVENTS
from starmart.sources.path_map import JsonPath
from starmart.sources.records import is_valid, parse_log
from starmart.warehouse import Warehouse

_LINE_MATCH_KEYS = ["file_path", *FINGERPRINT_COLUMNS]


def add_log_fields(
    warehouse: Warehouse,
    lines: DataFrame,
    paths: Sequence[JsonPath],
    fields: Mapping[str, str],
) -> None:
    """Add string columns, given as a mapping of names to JSON paths, and backfill them from the raw ``lines``.

    The paths are stored with the table, so later loads populate the columns too. Rows whose raw line isn't in ``lines``
    get nulls. The backfilled partitions are replaced in one commit, and the operation is idempotent.
    """
    staging = warehouse.table(STAGING_EVENTS)
    for path in fields.values():
        JsonPath.of(path)
    staging.add_columns(dict(fields))
    filled_columns = staging.notes.get("filled_columns", [])
    pending_columns = {
        name: path
        for name, path in staging.added_columns.items()
        if name not in filled_columns
    }
    if not pending_columns:
        return

    loaded = warehouse.table(loaded_files(STAGING_EVENTS)).read()
    dates = [day for (day,) in loaded.select("delivery_date").distinct().collect()]
    existing = staging.read_partitions(dates, whole=True).drop(*pending_columns)
    rows_with_path = existing.where(all_not_null("file_path"))
    parsed = parse_log(lines, paths, pending_columns).where(is_valid())
    backfilled = _backfill_columns(
        rows_with_path,
        parsed,
        list(pending_columns),
        rows_with_path.count() + lines.count(),
    )
    rows = union_all([backfilled, existing.where(~all_not_null("file_path"))])
    staging.replace_partitions(rows, filled_columns=[*filled_columns, *pending_columns])


def _backfill_columns(
    existing: DataFrame, parsed: DataFrame, columns: Sequence[str], total_rows: int
) -> DataFrame:
    """Add ``columns`` to existing rows from their parsed lines. Both inputs, ``total_rows`` in all, are shuffled once.

    Rows of a file that are duplicates on all original columns are numbered, so that both sides match one to one.
    Line numbers can't be used for this, because loads from directories skip the shuffle that computes them.
    """
    existing, parsed = (
        rows.withColumns(fingerprint(LOG_COLUMNS)) for rows in (existing, parsed)
    )
    new_values = parsed.select(
        *_LINE_MATCH_KEYS, "delivery_date", F.struct(*columns).alias("_values")
    )
    combined = repartition_by_keys(
        union_all([existing.withColumn("_stored", F.lit(True)), new_values]),
        total_rows,
        *_LINE_MATCH_KEYS,
    )
    occurrence_no = F.row_number().over(
        Window.partitionBy(*_LINE_MATCH_KEYS, "_stored").orderBy("delivery_date")
    )
    matched_values = F.first("_values", ignorenulls=True).over(
        Window.partitionBy(*_LINE_MATCH_KEYS, "_turn")
    )
    matched = combined.withColumn("_turn", occurrence_no).withColumn(
        "_values", matched_values
    )
    return matched.where("_stored").select(*existing.columns, "_values.*")
