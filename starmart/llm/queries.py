"""Entry points that run each corpus operator with production parameters, given a SparkSession and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) for a subset of
them, and ``embeddings`` (vec_id, embedding), each as NAME.parquet. Results replace texts and token ids with hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import language_id, mixing, packing, toxicity
from starmart.llm.embedding_dedup import find_embedding_duplicates
from starmart.llm.identifiers import KINDS
from starmart.llm.licenses import scan_licenses
from starmart.llm.line_dedup import dedup_lines
from starmart.llm.pii import sanitize
from starmart.llm.quality import fit_bands, evaluate_quality
from starmart.llm.simhash import assign_simhash_groups
from starmart.llm.tokens import tokenize_documents
from starmart.llm.training import assign_fold
from starmart.llm.workers import repartition_for_parallelism
from starmart.scratch import materialize

SOURCE_WEIGHTS = mixing.repeating_weights(3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.95 and keep the first of each connected component."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping each only in the last document that has it."""
    deduped_df = dedup_lines(
        read_documents(spark, data_dir), min_length=20, min_documents=3
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon trained with one of five label folds held out."""
    documents = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    scored_df = toxicity.score_toxicity(
        documents, toxicity.learn_lexicon(documents, labels.where(assign_fold(5) != 0))
    )
    prediction = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", assign_fold(5).eqNullSafe(0).alias("held_out"), "score", prediction
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 3."""
    groups_df = assign_simhash_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using a model trained with one of three folds held out."""
    predictions_df = with_languages(read_documents(spark, data_dir))
    return predictions_df.select(
        "doc_id",
        assign_fold(3).eqNullSafe(1).alias("held_out"),
        "lang_pred",
        "score",
        "ambiguous",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short or whose compression ratio is an outlier among those of similar length."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(documents, fit_bands(documents)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 4,096-token sequences as possible."""
    return placements(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a mix 1.5 times the size of the corpus."""
    sizes_df = mixing.with_sizes(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size", "draw"
    )
    return apply_source_mix(materialize(sizes_df)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans: direct identifiers and the terms that could reveal them."""
    pii_df = sanitize(read_documents(spark, data_dir))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KINDS
        ),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes."""
    scanned_df = scan_licenses(read_documents(spark, data_dir))
    scanned_df = scanned_df.withColumn(
        "base", F.filter("matches", lambda match: match.base)
    )

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def with_languages(documents: DataFrame) -> DataFrame:
    """Identify languages with a model trained on two of the documents' three folds."""
    return language_id.identify_languages(
        documents,
        language_id.train_language_model(documents.where(assign_fold(3) != 1)),
    )


def apply_source_mix(sizes_df: DataFrame) -> DataFrame:
    """Mix sources using the production weights and budget."""
    return mixing.mix_sources(sizes_df, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_EPOCHS)


def placements(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, with a checksum of each piece's ids. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"
    pieces_df = tokenize_documents(
        documents, tokenizer_file, END_OF_DOCUMENT, packing.CAPACITY
    )
    return packing.pack(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), packing.CAPACITY
    )
