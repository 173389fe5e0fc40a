"""Read raw feeds recursively from a directory of text files.

A file's delivery date is the last date in its path, formatted as ``2025/02/01``, ``year=2025/month=02/day=01`` or
``2025-02-01``. Each record also has ``modified``, the file's modification time in epoch microseconds. Filtering on
either column prunes files without opening them. As usual in Spark, files and directories whose names start with
``_`` or ``.`` are skipped; a warning is logged if they contain data.
"""

from __future__ import annotations

import logging
import posixpath
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starmart import files
from starmart.operators.frames import estimated_bytes, local_dataframe
from starmart.schema import TableSpec

logger = logging.getLogger(__name__)

MAX_BATCH_BYTES = 256 << 30
# Sentinel modification time for empty files. It never appears in a file listing and is never accepted by a load.
UNLIMITED_FILE_AGE = 1 << 62

_LAST_DATE_PATTERN = (
    r".*(?<!\d)(\d{4})[/-](?:month=)?(\d\d?)[/-](?:day=)?(\d\d?)(?!\d).*$"
)


def list_files(
    spark: SparkSession, root: str, undated: date | None = None
) -> DataFrame:
    """Return (file_path, delivery_date, modified) for each non-empty file under ``root``, without opening it."""
    return _read_file_metadata(spark, root).select(_file_columns(spark, root, undated))


def read_lines(
    spark: SparkSession, root: str, undated: date | None = None, numbered: bool = False
) -> DataFrame:
    """Return one row (file_path, delivery_date, modified, body) per line of every file under ``root``.

    ``undated`` is the default delivery date for files with no date in their path; without it, they fail the job.
    ``numbered`` adds ``line_no``, which requires a shuffle.
    """
    lines = _with_file_metadata(_read_text_files(spark, root)).select(
        *_file_columns(spark, root, undated), "body", "split_start"
    )
    return with_line_numbers(lines) if numbered else lines.drop("split_start")


def read_whole_files(
    spark: SparkSession, root: str, undated: date | None = None
) -> DataFrame:
    """Return one row (file_path, delivery_date, modified, body) per file under ``root``; see ``read_lines``."""
    text_df = _read_text_files(spark, root, wholetext=True)
    records = _with_file_metadata(text_df).select("file_path", "modified", "body")
    # Spark lists zero-byte files but returns no rows for them. Add them back, since they make a delivery invalid.
    if empty_files := _find_empty_files(spark, root):
        records = records.union(
            local_dataframe(
                spark,
                ((path, UNLIMITED_FILE_AGE, "") for path in empty_files),
                records.schema,
            )
        )
    return records.select(*_file_columns(spark, root, undated), "body")


def _read_text_files(
    spark: SparkSession, root: str, wholetext: bool = False
) -> DataFrame:
    text_df = spark.read.text(root, wholetext=wholetext, recursiveFileLookup=True)
    if (
        files.exists(spark, root)
        and (
            skipped_bytes := files.get_total_bytes(spark, root)
            - estimated_bytes(text_df)
        )
        > 0
    ):
        logger.warning(
            "%s: %d bytes are not read, as their files or folders are named _* or .*",
            root,
            skipped_bytes,
        )
    return text_df


def _read_file_metadata(spark: SparkSession, root: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    return files_df.select(
        "_metadata.file_path",
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
    )


def _find_empty_files(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of zero-byte files, which Spark lists but returns no rows for.

    The full file list stays in the JVM, and the anti-join runs only if the file and row counts differ.
    """
    metadata_df = _read_file_metadata(spark, root)
    input_files = metadata_df._jdf.inputFiles()
    if len(input_files) == metadata_df.count():
        return []
    paths_df = spark.range(1).select(
        F.explode(Column(spark._jvm.functions.lit(input_files))).alias("value")
    )
    paths_df = paths_df.select(
        F.regexp_replace("value", "^([^/]*):///", "$1:/").alias("file_path")
    )
    return [
        path
        for (path,) in paths_df.join(
            metadata_df.hint("merge"), "file_path", "left_anti"
        ).collect()
    ]


def _file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a reader that processes files oldest first in size-limited micro-batches and never skips old files."""
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes).option(
        "maxFileAge", "36500d"
    )


def stream_table(
    spark: SparkSession,
    location: str,
    spec: TableSpec,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet directory or a single Parquet file using the schema in ``spec``."""
    if files.is_file(spark, location):
        # The streaming file source requires a directory or glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(location)
        location = posixpath.join(parent_dir, f"{{{file_name}}}")
    return (
        _file_stream_reader(spark, max_batch_bytes)
        .schema(spec.schema)
        .parquet(location)
    )


def stream_lines(
    spark: SparkSession, root: str, undated: date | None = None
) -> DataFrame:
    """Stream lines from files as they land under ``root``. ``with_line_numbers`` can be applied per micro-batch."""
    lines = _with_file_metadata(
        _file_stream_reader(spark).text(root, recursiveFileLookup=True)
    )
    return lines.select(*_file_columns(spark, root, undated), "body", "split_start")


def write_lines(lines: DataFrame, root: str) -> None:
    """Write log lines unchanged as text files, partitioned by delivery year, month and day."""
    formats = {"year": "yyyy", "month": "MM", "day": "dd"}
    output_df = lines.select(
        "body",
        *(
            F.date_format("delivery_date", fmt).alias(name)
            for name, fmt in formats.items()
        ),
    )
    output_df.write.partitionBy(*formats).text(root)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path",
        F.unix_micros("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("body"),
    )


def _file_columns(spark: SparkSession, root: str, undated: date | None) -> list[Column]:
    file_path = F.col("file_path")
    # Search only the path relative to the root, so a date in the root directory's own path is ignored.
    root_depth = len(
        [part for part in files.qualify_path(spark, root).split("/") if part]
    )
    prefix_depth = root_depth - 1 if files.is_file(spark, root) else root_depth
    date_str = F.regexp_replace(
        file_path, rf"^(?:[^/]++/++){{{prefix_depth}}}{_LAST_DATE_PATTERN}", "$1-$2-$3"
    )
    fallback = (
        F.lit(undated)
        if undated
        else F.raise_error(F.concat(F.lit("no delivery date in "), file_path))
    )
    delivery_date = F.coalesce(date_str.try_cast("date"), fallback)
    return [file_path, delivery_date.alias("delivery_date"), F.col("modified")]


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, each line's position in its file.

    To scale to very large files, lines are numbered per input split and offset by the line count of earlier splits.
    """
    split_key = ["file_path", "split_start"]
    lines_before = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("count")
    offsets = (
        lines.groupBy(*split_key)
        .count()
        .select(*split_key, lines_before.alias("lines_before"))
    )
    split_line_no = F.row_number().over(
        Window.partitionBy(*split_key).orderBy("position")
    )
    numbered = lines.withColumn("position", F.monotonically_increasing_id()).withColumn(
        "in_split", split_line_no
    )
    line_no = (F.col("lines_before") + F.col("in_split")).alias("line_no")
    return numbered.join(offsets, split_key).select(
        "file_path", line_no, "delivery_date", "modified", "body"
    )
