"""Dictionary encoding of frequent values in long string columns to reduce shuffle size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import local_dataframe
from starmart.operators.sizing import task_count

# Together, these two limits cap how much data is collected and broadcast.
MAX_CODES = 30_000
_MAX_TEXT_BYTES = 256
_SAMPLED_ROWS = 500_000


@dataclass(frozen=True)
class DictionaryEncoder:
    """Encodes the most frequent values of each column using a (text, code) lookup table.

    Other values are left as strings, so encoded rows are equal if and only if the original rows were equal.
    The choice of encoded values never affects results, so a sample is enough to build the dictionaries.
    """

    books: dict[str, DataFrame]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_rows: int,
        max_codes: int = MAX_CODES,
    ) -> DictionaryEncoder:
        """Build an encoder for a table of about ``num_rows`` rows. It is a no-op if the table fits in one task."""
        spark = df.sparkSession
        if task_count(spark, num_rows) <= 1:
            return cls({})
        sample = df.select(*columns).sample(min(1.0, _SAMPLED_ROWS / num_rows), seed=0)
        values = sample.unpivot([], list(columns), "name", "text").where(
            F.octet_length("text") <= _MAX_TEXT_BYTES
        )
        top_values = (
            values.groupBy("name", "text")
            .count()
            .orderBy(F.desc("count"), "name", "text")
            .take(max_codes)
        )
        entries = {column: [] for column in columns}
        for column, text, _ in top_values:
            entries[column].append((text, len(entries[column])))
        return cls(
            {
                column: local_dataframe(spark, entries[column], "text string, code int")
                for column in columns
            }
        )

    @property
    def columns(self) -> list[str]:
        """The columns that ``encode`` adds."""
        return [f"_{column}_code" for column in self.books]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the code columns and set each original value to null if it has a code."""
        for (column, dictionary), code_col in zip(self.books.items(), self.columns):
            joined = df.join(
                F.broadcast(dictionary.toDF(column, code_col)), column, "left"
            ).select(code_col, *df.columns)
            df = joined.withColumn(
                column, F.when(F.col(code_col).isNull(), F.col(column))
            )
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        for (column, dictionary), code_col in zip(self.books.items(), self.columns):
            joined = df.join(
                F.broadcast(dictionary.toDF("_text", code_col)), code_col, "left"
            )
            df = joined.withColumn(column, F.coalesce("_text", column)).drop(
                "_text", code_col
            )
        return df
