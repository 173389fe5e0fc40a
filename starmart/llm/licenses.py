"""License detection using n-gram matching and diagonal voting.

Each word n-gram is hashed and joined to its offsets in the templates. Each hit votes for a *diagonal*: its document
position minus its template offset. An exact copy puts all its votes on one diagonal, while each inserted or deleted
word shifts later votes to an adjacent one, so nearby diagonals are merged (as in Lipman and Pearson, "Rapid and
sensitive protein similarity searches", 1985). Candidate spans with enough votes are verified by word-level alignment.

The templates are broadcast to avoid shuffling n-grams. Only the votes are shuffled, after map-side aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starmart.llm.arrays import SPACE
from starmart.llm.license_templates import TEMPLATES, Template
from starmart.llm.texts import (
    CONTENT_KEY_TYPE,
    wrap_rows,
    content_key,
    valid_text_or_empty,
    unwrap_rows,
    join_sparse_results,
)
from starmart.llm.workers import compute_columns, flat_map_slices
from starmart.operators.frames import local_dataframe
from starmart.scratch import materialize

NGRAM_WORDS = 3
MIN_SIMILARITY = 0.8

# Templates shorter than this require an exact match.
_MIN_FUZZY_WORDS = 10
# Minimum votes for a candidate span, as a fraction of the template's n-gram count.
_MIN_VOTE_RATIO = 0.3
_EPSILON = 1e-9

# Translation table for UTF-8 bytes: lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()
_ROLLING_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_TEMPLATE_NGRAMS_SCHEMA = (
    "gram bigint, template int, offset int, reach bigint, votes_needed int"
)
_MATCHES_SCHEMA = "matches array<struct<first_word: long, last_word: long, label: string, base: boolean, similarity: double>>"


class _TokenizedTemplate(NamedTuple):
    label: str
    words: list[bytes]
    base: bool
    loose: bool


class _Match(NamedTuple):
    first_word: int
    last_word: int
    label: str
    base: bool
    similarity: float


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add ``n_words`` and sorted license ``matches`` (first_word, last_word, label, base, similarity) to each document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
    Similarity is the fraction of words in the span and the template that align. When spans mostly overlap, as with
    related licenses, only the best match is reported, with ties broken by label order. Base phrases are always reported.

    Null or empty text has no words. Results depend only on the text, so null IDs and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    tokenized_templates = _tokenize_templates(templates)
    sizes = sorted(
        {min(NGRAM_WORDS, len(template.words)) for template in tokenized_templates}
    )
    texts = documents.select(
        valid_text_or_empty().alias("text"),
        content_key(valid_text_or_empty()).alias("key"),
    )
    ngrams = flat_map_slices(
        texts,
        partial(_extract_document_ngrams, sizes),
        f"key {CONTENT_KEY_TYPE}, k int, grams array<bigint>",
    )
    ngrams = ngrams.select("key", "k", F.posexplode("grams").alias("place", "gram"))
    template_ngrams = local_dataframe(
        spark,
        _extract_template_ngrams(tokenized_templates, min_similarity),
        _TEMPLATE_NGRAMS_SCHEMA,
    )
    spans = materialize(
        _find_candidate_spans(ngrams.join(F.broadcast(template_ngrams), "gram"))
    )

    rows = join_sparse_results(
        wrap_rows(documents, key=content_key(valid_text_or_empty())), spans
    )
    verify = partial(
        _verify_candidates,
        spark.sparkContext.broadcast(tokenized_templates),
        min_similarity,
    )
    return unwrap_rows(
        rows,
        compute_columns(
            spark,
            verify,
            f"n_words bigint, {_MATCHES_SCHEMA}",
            valid_text_or_empty("row.text"),
            "spans",
        ),
    )


def _words(content: bytes) -> list[bytes]:
    return content.translate(_WORD_BYTES).split()


def _tokenize_templates(templates: Sequence[Template]) -> list[_TokenizedTemplate]:
    """Tokenize templates using the same rules as documents."""
    rows = [(label, _words(text.encode()), base) for label, text, base in templates]
    if not rows or not all(words for _, words, _ in rows):
        raise ValueError("there must be templates, and each must have a word")
    return [
        _TokenizedTemplate(
            label, words, base, not base and len(words) >= _MIN_FUZZY_WORDS
        )
        for label, words, base in rows
    ]


def _compute_rolling_hashes(
    words: Sequence[bytes], sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return the rolling hashes for each n-gram size in ``sizes``, hashing each word only once."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes_by_size = [word_hashes]
    for offset in range(1, max(sizes)):
        hashes_by_size.append(
            hashes_by_size[-1][:-1] * _ROLLING_FACTOR + word_hashes[offset:]
        )
    return [hashes_by_size[k - 1].view(np.int64) for k in sizes]


def _extract_document_ngrams(
    sizes: Sequence[int], texts: pa.Array, keys: pa.Array
) -> dict:
    """Return one row per text and n-gram size, containing the n-gram hashes in document order."""
    contents = texts.cast(pa.binary()).to_pylist()
    return {
        "key": keys.take(np.repeat(np.arange(len(texts)), len(sizes))),
        "k": np.tile(sizes, len(texts)),
        "grams": [
            ngrams
            for content in contents
            for ngrams in _compute_rolling_hashes(_words(content), sizes)
        ],
    }


def _max_insertions(template: _TokenizedTemplate, min_similarity: float) -> int:
    """Return the maximum number of inserted words allowed by ``min_similarity``. This also bounds deletions."""
    insertions = (
        2 * len(template.words) * (1 - min_similarity) / max(min_similarity, _EPSILON)
    )
    return int(insertions + _EPSILON) if template.loose else 0


def _extract_template_ngrams(
    templates: Sequence[_TokenizedTemplate], min_similarity: float
) -> Iterator[tuple[int, ...]]:
    """Yield (gram, template, offset, reach, votes_needed) rows. ``reach`` is the maximum gap between merged diagonals."""
    for template_id, template in enumerate(templates):
        (ngrams,) = _compute_rolling_hashes(
            template.words, [min(NGRAM_WORDS, len(template.words))]
        )
        max_gap = _max_insertions(template, min_similarity)
        min_votes = (
            math.ceil(len(ngrams) * _MIN_VOTE_RATIO) if template.loose else len(ngrams)
        )
        for offset, ngram in enumerate(ngrams.tolist()):
            yield ngram, template_id, offset, max_gap, min_votes


def _find_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return (key, spans), with a (template, start, length) span for each band of merged diagonals with enough votes."""
    group_cols = ["key", "template", "reach", "votes_needed"]
    diagonals = hits.groupBy(
        *group_cols, (F.col("place") - F.col("offset")).alias("diagonal")
    ).agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.min("place").alias("start"),
        F.max(F.col("place") + F.col("k")).alias("stop"),
    )
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_new_band = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("reach")
    bands = diagonals.withColumn("is_apart", is_new_band).withColumn(
        "band", F.count_if("is_apart").over(window)
    )
    bands = bands.groupBy(*group_cols, "band").agg(
        F.sum("votes").alias("votes"),
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
    )
    start = F.col("start").cast("int")
    stop = F.col("stop").cast("int")
    span = F.struct("template", start.alias("start"), (stop - start).alias("length"))
    return (
        bands.where(F.col("votes") >= F.col("votes_needed"))
        .groupBy("key")
        .agg(F.collect_list(span).alias("spans"))
    )


def lcs_length(left: Sequence[bytes], right: Sequence[bytes]) -> int:
    """Return the longest common subsequence (LCS) length, using the bit-parallel algorithm of Hyyrö (2004)."""
    return max(_iter_lcs_lengths(left, right), default=0)


def _iter_lcs_lengths(left: Sequence[bytes], right: Sequence[bytes]) -> Iterator[int]:
    """Yield the LCS length between ``left`` and each non-empty prefix of ``right``."""
    position_masks: dict[bytes, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in right:
        matched = unmatched & position_masks.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
        yield len(left) - unmatched.bit_count()


def _verify_candidates(
    shared: Broadcast, min_similarity: float, texts: pa.Array, spans: pa.ListArray
) -> dict:
    word_counts, matches = [], []
    for content, candidates in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist()
    ):
        words = _words(content)
        word_counts.append(len(words))
        matches.append(
            _select_best_matches(shared.value, min_similarity, words, candidates or [])
        )
    return {"n_words": word_counts, "matches": matches}


def _iter_scored_spans(
    template: _TokenizedTemplate, min_similarity: float, words: list[bytes]
) -> Iterator[tuple[float, int, int, float]]:
    """Yield (score, start, length, similarity) for the best qualifying span starting at each run of matching n-grams.

    Merged diagonals may include spurious hits or a second copy of the template, so subspans are scored too.
    """
    template_length = len(template.words)
    threshold = min_similarity if template.loose else 1
    max_aligned = lcs_length(template.words, words)
    if 2 * max_aligned / (template_length + max_aligned) < threshold:
        return
    k = min(NGRAM_WORDS, template_length)
    max_length = template_length + _max_insertions(template, min_similarity)
    predecessors: dict[tuple[bytes, ...], set[bytes | None]] = {}
    for offset, prev_word in enumerate([None, *template.words[:-k]]):
        predecessors.setdefault(tuple(template.words[offset : offset + k]), set()).add(
            prev_word
        )
    for start, prev_word in enumerate([b"", *words[:-k]]):
        if predecessors.get(tuple(words[start : start + k]), set()) - {prev_word}:
            scored_spans = [
                (aligned * similarity, start, length, similarity)
                for length, aligned in enumerate(
                    _iter_lcs_lengths(
                        template.words, words[start : start + max_length]
                    ),
                    1,
                )
                if (similarity := 2 * aligned / (template_length + length)) >= threshold
            ]
            if scored_spans:
                yield max(scored_spans)


def _select_best_matches(
    templates: Sequence[_TokenizedTemplate],
    min_similarity: float,
    text_words: list[bytes],
    spans: list[dict],
) -> list[_Match]:
    candidates = []
    for span in spans:
        template = templates[span["template"]]
        words = text_words[span["start"] : span["start"] + span["length"]]
        for score, start, length, similarity in _iter_scored_spans(
            template, min_similarity, words
        ):
            first_word = span["start"] + start
            match = _Match(
                first_word,
                first_word + length - 1,
                template.label,
                template.base,
                similarity,
            )
            candidates.append((-score, template.label, match))

    matches, covered = [], set()
    for _, _, match in sorted(candidates):
        positions = (
            set() if match.base else set(range(match.first_word, match.last_word + 1))
        )
        if 2 * len(positions & covered) <= len(positions):
            matches.append(match)
            covered |= positions
    return sorted(matches)
