"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits, and each bit has a binary logistic classifier over hashed character n-grams
(Dietterich and Bakiri, 1995). A text is assigned the language whose codeword has the lowest loss, with each bit's loss
weighted by that classifier's accuracy on the language (Escalera, Pujol and Radeva, "Loss-weighted decoding for
error-correcting output coding", 2008). Prediction is a single pass over the full texts without a shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import SPACE, CharacterMap, CodePointBatch, find_run_starts
from starmart.llm.texts import valid_text_or_empty
from starmart.llm.training import sample_labelled_texts
from starmart.llm.workers import compute_columns, flat_map_slices, map_partition_slices
from starmart.scratch import ScratchDirectory
from starmart.session import shuffle_partitions

UNDETERMINED = "und"
MIN_MARGIN = 0.05

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)
_TEXTS_PER_PART = 1000
_MAX_PARTS = 16
_LEARNING_RATE = 0.5
# Each training text is augmented with excerpts of these word counts, so that the model also handles short texts.
_EXCERPT_WORDS = (2, 4, 8, 16)


def _letter_or_space(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


_LETTERS_AND_MARKS = CharacterMap(_letter_or_space)


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC classifier. ``codewords`` and ``trust`` have shape (languages, bits); ``weights`` has a row per bit."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and bit, the log odds that the bit is positive."""
        margins = np.zeros((len(texts), len(self.weights)))
        for row, (buckets, values) in enumerate(compute_ngram_vectors(texts)):
            margins[row] = self.weights.take(buckets, axis=1) @ values
        return margins

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities. A lower weighted loss gives a higher probability."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        # Two codewords differ in about half their bits, so twice the gap between mean losses is their log odds.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def train_language_model(
    documents: DataFrame, max_per_language: int = 1000
) -> LanguageModel:
    """Train a model to predict ``lang`` from the full ``text`` of at most ``max_per_language`` documents per language.

    All classifiers are fitted on each shard of that sample, and the shards' weights are averaged. Rows with a null
    language or id are skipped, and texts are deduplicated.
    """
    spark = documents.sparkSession
    labels = documents.select("doc_id", F.col("lang").cast("string").alias("label"))
    with ScratchDirectory(spark) as scratch:
        sample = scratch.store(
            sample_labelled_texts(documents, labels, max_per_language)
        )
        label_counts = dict(sample.groupBy("label").count().collect())
        code = codewords(len(label_counts))
        weights = np.zeros((code.shape[1], 1 << _BUCKET_BITS), np.float32)
        model = LanguageModel(
            tuple(sorted(label_counts)), code, weights, np.ones(code.shape)
        )
        if len(label_counts) < 2:
            return model

        num_shards = min(
            math.ceil(sum(label_counts.values()) / _TEXTS_PER_PART), _MAX_PARTS
        )
        training_data = sample.withColumn(
            "part", F.pmod(F.xxhash64("text"), F.lit(num_shards))
        )
        training_data = training_data.repartition(shuffle_partitions(spark), "part")
        training_data = training_data.sortWithinPartitions(
            "part", F.xxhash64("text", "label")
        )
        shard_weights = map_partition_slices(
            training_data,
            partial(_fit_classifiers, model.languages, code),
            "bit int, weights binary",
        )
        for bit, total in _sum_weights_by_bit(shard_weights):
            weights[bit] = np.frombuffer(total, np.float32) / num_shards

        broadcast_model = spark.sparkContext.broadcast(model)
        evaluations = flat_map_slices(
            sample,
            partial(_evaluate_bits, broadcast_model),
            "language int, bit int, right double",
        )
        decoding_weights = np.zeros(code.shape)
        for language, bit, accuracy in (
            evaluations.groupBy("language", "bit").avg("right").collect()
        ):
            decoding_weights[language, bit] = accuracy + 1e-3
        broadcast_model.destroy()
    return replace(
        model, trust=decoding_weights / decoding_weights.sum(axis=1, keepdims=True)
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, ``ambiguous`` and ``rejected`` to the documents.

    A text is ``ambiguous`` if the runner-up's score is within ``min_margin``; ties go to the first language by name.
    A text that is null or has no letters is labelled 'und' with score 0. Both cases are ``rejected``. A model with no
    languages labels every text 'und' and rejects only those without letters. Rows are scored independently.
    """
    spark = documents.sparkSession
    predict_fn = partial(
        _predict_languages, spark.sparkContext.broadcast(model), min_margin
    )
    schema = "lang_pred string, score double, ambiguous boolean, rejected boolean"
    return documents.withColumns(
        compute_columns(spark, predict_fn, schema, valid_text_or_empty())
    )


def codewords(languages: int) -> np.ndarray:
    """Build the +1/-1 code matrix of shape (languages, bits): exhaustive for up to six languages, random for more."""
    if languages <= 6:
        splits = [
            (1, *signs)
            for signs in product((1, -1), repeat=max(languages - 1, 0))
            if -1 in signs
        ]
        return np.array(splits, np.int8).reshape(len(splits), languages).T
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], languages), (math.ceil(10 * math.log2(languages)), 1)
    ).T
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates, key=lambda code: np.triu(code @ code.T + code.shape[1], 1).max()
    ).astype(np.int8)


def compute_ngram_vectors(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a sparse unit vector per text: character n-gram buckets and square roots of their relative frequencies."""
    batch = CodePointBatch.of(texts, _LETTERS_AND_MARKS)
    batch = batch.at(batch.single_spaced())
    key_type = np.uint32 if len(texts) < 1 << (32 - _BUCKET_BITS) else np.uint64
    base_keys = np.arange(len(texts) + 1, dtype=key_type) << _BUCKET_BITS
    points = batch.points
    text_keys = np.repeat(base_keys[:-1], np.diff(batch.bounds))

    keys = []
    hashes = np.zeros(len(points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ (hashes >> 15))[:-1] + points[offset:]) * _HASH_FACTOR
        is_valid = (
            text_keys[: len(hashes)] == text_keys[offset:]
            if offset
            else points != SPACE
        )
        keys.append((text_keys[offset:] | (hashes >> (32 - _BUCKET_BITS)))[is_valid])
    keys = np.concatenate(keys)
    keys.sort()

    run_starts = find_run_starts(keys)
    totals = np.diff(np.searchsorted(keys, base_keys))
    bounds = np.searchsorted(keys[run_starts], base_keys)
    values = np.sqrt(
        np.diff(run_starts, append=len(keys)) / np.repeat(totals, np.diff(bounds))
    ).astype(np.float32)
    buckets = (keys[run_starts] & ((1 << _BUCKET_BITS) - 1)).astype(np.intp)
    return [
        (buckets[start:stop], values[start:stop])
        for start, stop in pairwise(bounds.tolist())
    ]


def _fit_classifiers(
    languages: tuple[str, ...], code: np.ndarray, lessons: Iterator[list[pa.Array]]
) -> Iterator[dict]:
    """Yield, for each shard of the sample, the weights of every bit's classifier after one epoch of AdaGrad."""
    codeword_by_language = dict(zip(languages, code.astype(np.float32)))
    rows = (
        row
        for columns in lessons
        for row in zip(*(column.to_pylist() for column in columns))
    )
    for _, shard in groupby(rows, key=itemgetter(2)):
        rng = np.random.default_rng(0)
        weights = np.zeros((1 << _BUCKET_BITS, code.shape[1]), np.float32)
        squared_grad_sums = np.full_like(weights, 1e-3)
        for text, label, _ in shard:
            signs = codeword_by_language[label]
            for buckets, values in compute_ngram_vectors(
                pa.array([text, *_sample_excerpts(text, rng)])
            ):
                gradients = np.outer(
                    values,
                    signs * (1 - np.tanh(signs * (values @ weights[buckets]) / 2)) / 2,
                )
                squared_grad_sums[buckets] = updated_sums = squared_grad_sums[
                    buckets
                ] + np.square(gradients)
                weights[buckets] += _LEARNING_RATE * gradients / np.sqrt(updated_sums)
        yield {
            "bit": np.arange(code.shape[1]),
            "weights": [column.tobytes() for column in weights.T],
        }


def _sample_excerpts(text: str, rng: np.random.Generator) -> list[str]:
    words = text.split()
    starts = rng.integers(
        0, np.maximum(len(words) - np.array(_EXCERPT_WORDS), 0), endpoint=True
    )
    return [
        " ".join(words[start : start + length])
        for start, length in zip(starts, _EXCERPT_WORDS)
    ]


def _sum_weights_by_bit(shard_weights: DataFrame) -> list:
    """Collect one row of summed weights per bit. Sorting first makes the sum independent of task completion order."""
    grouped = shard_weights.groupBy("bit").agg(
        F.sort_array(F.collect_list("weights")).alias("all")
    )
    return grouped.select(
        "bit",
        compute_columns(
            shard_weights.sparkSession, _sum_weight_vectors, "total binary", "all"
        )["total"],
    ).collect()


def _sum_weight_vectors(lists: pa.ListArray) -> dict:
    return {
        "total": [
            sum(np.frombuffer(blob.as_py(), np.float32) for blob in blobs).tobytes()
            for blobs in lists
        ]
    }


def _evaluate_bits(shared: Broadcast, texts: pa.Array, labels: pa.Array) -> dict:
    model = shared.value
    language_indices = np.array(
        [model.languages.index(label) for label in labels.to_pylist()], np.int32
    )
    is_correct = model.margins(texts) * model.codewords[language_indices] > 0
    rows, bits = np.indices(is_correct.shape).reshape(2, -1)
    return {
        "language": language_indices[rows],
        "bit": bits,
        "right": is_correct.ravel().astype(np.float64),
    }


def _predict_languages(shared: Broadcast, min_margin: float, texts: pa.Array) -> dict:
    model = shared.value
    has_letter = np.array(
        [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
    )
    # Pad with two zero columns for 'und'. They rank first or second only when no language with a positive probability
    # is left to fill that rank.
    probabilities = np.zeros((len(texts), 2 + len(model.languages)))
    if model.languages:
        probabilities[:, 2:] = model.chances(model.margins(texts)) * has_letter[:, None]
    second_best, best = np.sort(probabilities)[:, -2:].T
    ambiguous = (best > 0) & (best - second_best < min_margin)
    predictions = pa.array([UNDETERMINED, UNDETERMINED, *model.languages]).take(
        probabilities.argmax(axis=1)
    )
    return {
        "lang_pred": predictions,
        "score": best,
        "ambiguous": ambiguous,
        "rejected": ambiguous | ~has_letter,
    }
