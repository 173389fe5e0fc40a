"""Gap-free surrogate key generation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import local_dataframe
from starmart.scratch import ScratchDirectory


class KeyAssignment(NamedTuple):
    rows: DataFrame
    next_number: int


@contextmanager
def numbered(rows: DataFrame, name: str, start: int = 0) -> Iterator[KeyAssignment]:
    """Yield the rows with sequential IDs from ``start`` in a new first column, valid only inside the ``with`` block.

    The rows are written to files, and each ID is the row's index in its file, offset by the row count of earlier
    files. This needs no sort or shuffle, and since the files determine the IDs, a retried task assigns the same ones.
    """
    with ScratchDirectory(rows.sparkSession) as scratch:
        staged = scratch.store_bulk(rows, "_metadata.file_name", "_metadata.row_index")
        # One row per file, so the collect and broadcast are no larger than the file listing Spark uses for planning.
        row_counts = dict(sorted(staged.groupBy("file_name").count().collect()))
        first_ids = zip(row_counts, accumulate(row_counts.values(), initial=start))
        offsets = local_dataframe(
            rows.sparkSession, first_ids, "file_name string, first_id bigint"
        )
        id_col = (F.col("first_id") + F.col("row_index")).alias(name)
        with_ids = staged.join(F.broadcast(offsets), "file_name", "left").select(
            id_col, *rows.columns
        )
        yield KeyAssignment(with_ids, start + sum(row_counts.values()))
