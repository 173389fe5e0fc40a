"""Five-stage pipeline that turns raw documents into a mixed corpus packed into training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. Its result is written to Parquet
and read back, so losing an executor only requires recomputing part of one stage. All stages except the last preserve
their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import mixing, queries
from starmart.llm.line_dedup import dedup_lines
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.texts import wrap_rows, unwrap_rows
from starmart.scratch import ScratchDirectory, new_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters (including null or empty text) or whose language is ambiguous."""
    return unwrap_rows(
        queries.with_languages(
            _select_with_row_struct(docs, "doc_id", "text", "lang")
        ).where(~F.col("rejected"))
    )


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Rows are kept even if their text becomes empty."""
    # Clear the text in the row struct to avoid shuffling a redundant copy.
    wrapped_df = _select_with_row_struct(docs, "doc_id", "text").withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    cleaned_df = dedup_lines(wrapped_df, min_length=20, min_documents=3)
    row_struct = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row_struct = row_struct.withField("n_chars", F.length("text").cast("bigint"))
    return unwrap_rows(cleaned_df.withColumn("row", row_struct))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group, choosing the smallest ID. Blank texts form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights. Each document appears zero, one or two times."""
    sized_df = mixing.with_sizes(
        _select_with_row_struct(docs, "doc_id", "text", "source")
    )
    return unwrap_rows(mixing.replicate_rows(queries.apply_source_mix(sized_df)))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the sequence placement of every document chunk. Upsampled documents are placed once per copy."""
    return queries.placements(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]
_OUTPUTS = {
    "source_mixing": "documents.parquet",
    "best_fit_packing": "placements.parquet",
}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each document's token placements.

    The mixed documents and their placements are saved to the new directory ``output_dir``, which by default is created
    under the cluster's checkpoint directory. Intermediate results are deleted at the end.
    """
    docs = queries.read_documents(spark, sf_dir)
    output_dir = output_dir or new_folder(spark)
    with ScratchDirectory(spark) as scratch:
        for name, stage in STAGES:
            stage_path = (
                f"{output_dir}/{_OUTPUTS[name]}"
                if name in _OUTPUTS
                else f"{scratch.folder}/{name}"
            )
            stage(spark, docs, sf_dir).write.parquet(stage_path)
            docs = spark.read.parquet(stage_path)
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a struct of the full row, so operator outputs can't overwrite the original columns."""
    return wrap_rows(docs, **{name: F.col(name) for name in columns})
