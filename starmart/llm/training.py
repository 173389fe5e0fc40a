"""Training data sampling and fold assignment for classifiers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.texts import valid_text_or_empty
from starmart.operators.frames import all_not_null
from starmart.operators.ranking import top_per_group

MAX_CLASSES = 1000

# Spark applies a per-group limit before the shuffle only if the limit is small, so sample each class in many strata.
_IDS_PER_STRATUM = 100


def assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``, consistently across runs and engines. A null id gets a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Hash-sample up to ``max_per_class`` ids per label in ``labels`` (doc_id, label); return distinct (text, label).

    The ids (at most ``max_per_class`` * ``MAX_CLASSES``) are sampled first and broadcast, so only their texts are
    shuffled. Null ids and labels are ignored. An id with several texts contributes only one.
    """
    labels = labels.select("doc_id", "label").where(all_not_null("doc_id", "label"))
    if labels.select("label").distinct().count() > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} different labels")
    num_strata = math.ceil(max_per_class / _IDS_PER_STRATUM)
    labels = labels.withColumn("draw", F.xxhash64("doc_id")).withColumn(
        "stratum", F.pmod("draw", F.lit(num_strata))
    )
    sampled_ids = top_per_group(
        labels, ["label", "stratum"], ["draw", "doc_id"], max_per_class // num_strata
    )
    sampled_ids = sampled_ids.select("doc_id", "label").distinct()
    texts = documents.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(
        F.max(valid_text_or_empty()).alias("text")
    )
    return texts.select("text", "label").distinct()
