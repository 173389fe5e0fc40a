"""Line-level deduplication: boilerplate lines shared by many documents are retained in only one.

Line hashes are stored in leveled sorted runs. Each batch finds its new lines with a sort-merge anti join against the
existing runs, assigns each an owner document, and appends its own run. Only built-in Spark functions are used, and
document text is never carried through these joins.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.sorted_runs import SortedRuns
from starmart.llm.texts import (
    WHITESPACE,
    ascii_lower,
    wrap_rows,
    content_key,
    valid_text_or_empty,
    unwrap_rows,
    join_sparse_results,
)
from starmart.operators.skew import skew_join
from starmart.scratch import ScratchDirectory, cached, materialize

MIN_LENGTH = 20
MIN_DOCUMENTS = 3

_LINE_HASH_COLUMNS = ["high", "low"]


class LineIndex(SortedRuns):
    """Incremental index of each line's document frequency (``holders``) and owner document (``keeper``).

    The owner is the highest ``doc_id`` containing the line in the first batch where it appears, so later batches never
    change ownership. Each document must appear in only one batch. After a restart, use ``batches`` to determine where
    to resume.
    """

    def __init__(self, spark: SparkSession, path: str, fanout: int = 3):
        aggregations = [
            F.sum("holders").alias("holders"),
            F.max("keeper").alias("keeper"),
        ]
        super().__init__(spark, path, _LINE_HASH_COLUMNS, aggregations, fanout)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``hash_lines`` output to the index."""
        grouped = (
            lines.select(*_LINE_HASH_COLUMNS, "doc_id")
            .distinct()
            .groupBy(_LINE_HASH_COLUMNS)
        )
        line_stats = grouped.agg(
            F.count("*").alias("holders"), F.max("doc_id").alias("keeper")
        )
        # Caching also prevents the optimizer from joining before frequent lines are aggregated to one row each.
        with cached(self.bucketed(line_stats)) as cached_stats:
            new_lines = self.unseen(cached_stats).drop("holders")
            self.append(
                cached_stats.drop("keeper").join(
                    new_lines.hint("merge"), _LINE_HASH_COLUMNS, "left"
                )
            )

    def surplus(
        self, lines: DataFrame, min_documents: int, scratch: ScratchDirectory
    ) -> DataFrame:
        """Filter ``hash_lines`` output to lines found in at least ``min_documents`` documents and owned by another."""
        frequent_lines = scratch.store(
            self.merged().where(F.col("holders") >= min_documents).drop("holders")
        )
        return (
            skew_join(lines, frequent_lines, _LINE_HASH_COLUMNS)
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .drop("keeper")
        )


def dedup_lines(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    index: LineIndex | None = None,
) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A line of at least ``min_length`` code
    points that appears in at least ``min_documents`` documents is dropped from all but the highest ``doc_id``, which
    retains every occurrence. To ensure this, documents are indexed in descending ID order; the number of ``batches``
    does not affect the result. If an existing ``index`` is supplied, the documents are added to it, and previously
    indexed lines keep their owners.

    Null or empty text counts as one empty line. Rows with the same ID count as one document, but all are returned.
    Null IDs sort lowest.
    """
    spark = documents.sparkSession
    with ScratchDirectory(spark) as scratch, LineIndex(
        spark, f"{scratch.folder}/index"
    ) as temp_index:
        index = index or temp_index
        lines = scratch.store(hash_lines(documents, min_length))
        for batch_filter in _descending_id_range_filters(lines, batches):
            index.add(lines.where(batch_filter))
        duplicates = index.surplus(lines, min_documents, scratch)
        lines_to_drop = materialize(
            duplicates.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
        )
        rows = join_sparse_results(
            wrap_rows(documents, key=_row_key()), lines_to_drop, like=lines
        )

    rows = rows.withColumn("lines", F.split(valid_text_or_empty("row.text"), "\n"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    output_cols = {
        "text": F.coalesce(deduped_text, valid_text_or_empty("row.text")),
        "n_lines": F.size("lines").cast("bigint"),
        "n_dropped": F.coalesce(F.array_size("dropped"), F.lit(0)).cast("bigint"),
    }
    return unwrap_rows(rows, output_cols)


def hash_lines(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return (doc_id, key, line_no, high, low): the row key and 128-bit hash of each line that meets ``min_length``."""
    keyed = documents.select(
        "doc_id", _row_key().alias("key"), valid_text_or_empty().alias("text")
    )
    lines = keyed.select(
        "doc_id", "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).where(
        F.length("line") >= min_length
    )
    lines = lines.withColumn("line", ascii_lower(F.col("line"))).withColumn(
        "line", content_key("line")
    )
    return lines.select("doc_id", "key", "line_no", "line.*")


def _row_key() -> Column:
    return content_key("doc_id", valid_text_or_empty())


def _descending_id_range_filters(lines: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split the lines into at most ``batches`` descending ID ranges of roughly equal size."""
    doc_id = F.col("doc_id")
    quantiles = [batch / batches for batch in range(1, batches)]
    boundaries = (
        lines.agg(F.percentile_approx(doc_id, quantiles, 10 * batches)).first()[0]
        if quantiles
        else None
    )
    if not boundaries:
        return [F.lit(True)]
    boundaries = sorted(set(boundaries), reverse=True)
    inner_ranges = (
        (doc_id < upper) & (doc_id >= lower) for upper, lower in pairwise(boundaries)
    )
    return [
        doc_id >= boundaries[0],
        *inner_ranges,
        (doc_id < boundaries[-1]) | doc_id.isNull(),
    ]
