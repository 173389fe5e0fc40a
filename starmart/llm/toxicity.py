"""Toxicity scoring with a weighted lexicon, using Aho-Corasick matching on normalized text.

Each term adds weight * sqrt(frequency per 100 words) to the log odds, so a single insult flags a short comment but
not a long article. Matches inside an exception phrase are ignored. Scoring takes one pass and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import (
    SPACE,
    flatten_lists,
    group_into_lists,
    holders,
    split_words,
)
from starmart.llm.folding import fold_texts, strip_accents
from starmart.llm.texts import valid_text_or_empty
from starmart.llm.training import sample_labelled_texts
from starmart.llm.workers import compute_columns, flat_map_slices
from starmart.scratch import ScratchDirectory

# English insults and threats with their weights, from mild to severe.
SEED_TERMS = {
    **dict.fromkeys(
        ["clown", "creep", "freak", "garbage", "jerk", "trash", "ugly", "useless"], 2.0
    ),
    **dict.fromkeys(
        ["disgusting", "dumb", "loser*", "pathetic", "shut up", "stupid", "worthless"],
        3.0,
    ),
    **dict.fromkeys(
        [
            "bastard*",
            "cretin*",
            "dumbass*",
            "i hate you",
            "idiot*",
            "imbecile*",
            "moron*",
            "scum",
        ],
        4.0,
    ),
    **dict.fromkeys(["asshole*", "bitch*", "fuck*", "piece of shit", "scumbag*"], 5.0),
    **dict.fromkeys(
        ["go die", "hope you die", "i will kill you", "kill yourself"], 8.0
    ),
}
# Benign phrases that contain a seed term.
SEED_EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "dumb terminal*",
    "feature creep",
    "freak accident*",
    "garbage collect*",
    "garbage truck*",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "scope creep",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can*",
    "ugly duckling*",
)

# Smoothing added to each text's word count to stabilize term frequencies in very short texts.
_ADDED_WORDS = 50
_STEM_LENGTHS = range(3, 9)
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 8
_L1_PENALTY = 2.0
_L2_PENALTY = 0.02
_FIT_STEPS = 400


@dataclass(frozen=True)
class TermMatches:
    """Row index, term index and span of each match outside exception phrases. ``words`` is the word count per text."""

    rows: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def evidence(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term index and sqrt of the smoothed frequency for each distinct (text, term) pair."""
        (row_indices, term_indices), counts = np.unique(
            np.stack([self.rows, self.terms]), axis=1, return_counts=True
        )
        return (
            row_indices,
            term_indices,
            np.sqrt(100 * counts / (self.words[row_indices] + _ADDED_WORDS)),
        )


@dataclass(frozen=True)
class Lexicon:
    """Weighted whole words and phrases, exception phrases, and a bias (the log odds of a text with no matches).

    A trailing ``*`` matches any suffix. Unaccented entries are accent-insensitive; accented ones are accent-sensitive.
    """

    terms: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def hits(self, texts: pa.Array) -> TermMatches:
        characters, source_offsets = fold_texts(texts)
        variants = (
            {characters.joined(), strip_accents(characters).joined()}
            if len(self._automaton)
            else ()
        )
        matches = sorted(
            {match for variant in variants for match in self._automaton.iter(variant)}
        )
        spans = np.array(
            [(end + 1 - length, end + 1, entry) for end, (length, entry) in matches],
            np.int64,
        )
        starts, stops, entries = spans.reshape(-1, 3).T
        # Matches start at a space. Extend them to end at one too, since a stem may match only part of the last word.
        spaces = np.flatnonzero(characters.points == SPACE)
        stops = spaces[np.searchsorted(spaces, stops - 1)]

        order = np.lexsort((entries < len(self.terms), starts))
        starts = starts[order]
        stops = stops[order]
        entries = entries[order]
        keep_mask = (
            np.maximum.accumulate(np.where(entries < len(self.terms), 0, stops)) < stops
        )
        starts = starts[keep_mask]
        stops = stops[keep_mask]
        row_indices = np.searchsorted(characters.bounds, starts, side="right") - 1
        word_counts = np.diff(np.searchsorted(spaces, characters.bounds)) - 1
        return TermMatches(
            row_indices,
            entries[keep_mask],
            source_offsets[starts + 1],
            source_offsets[stops],
            word_counts,
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [*self.terms, *self.exceptions]
        for index, (entry, normalized) in enumerate(
            zip(entries, fold_texts(pa.array(entries, pa.string()))[0].texts())
        ):
            pattern = f" {normalized}" if entry.endswith("*") else f" {normalized} "
            if normalized:
                automaton.add_word(pattern, (len(pattern), index))
        automaton.make_automaton()
        return automaton


SEED_LEXICON = Lexicon(SEED_TERMS, SEED_EXCEPTIONS)


def score_toxicity(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 (0.5 or more is toxic) and the ``matches`` that contributed to it.

    Each match holds its term and its span in code points of the original text. Null and empty texts score the same as
    any text with no matches. Each row is scored independently, using only its full text.
    """
    spark = documents.sparkSession
    schema = (
        "score double, matches array<struct<term: string, start: bigint, end: bigint>>"
    )
    return documents.withColumns(
        compute_columns(
            spark,
            partial(_score_texts, _broadcast_lexicon(documents, lexicon)),
            schema,
            valid_text_or_empty(),
        )
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    seed: Lexicon = SEED_LEXICON,
    max_per_class: int = 10_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Extend and reweight ``seed`` from ``labels`` (doc_id, toxic), using up to ``max_per_class`` documents per label.

    Up to ``max_terms`` words and stems with high lift in toxic texts become candidates. Sparse logistic regression then
    keeps the predictive terms and drops those that merely co-occur with them. Null labels are ignored, an id with both
    labels counts as toxic, and texts are deduplicated. Returns ``seed`` if the sample lacks either class.
    """
    labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    with ScratchDirectory(documents.sparkSession) as scratch:
        sample = scratch.store(sample_labelled_texts(documents, labels, max_per_class))
        if sample.select("label").distinct().count() < 2:
            return seed
        extended = replace(
            seed,
            terms={
                **seed.terms,
                **dict.fromkeys(
                    _find_candidate_terms(sample, seed, max_terms, scratch), 0.0
                ),
            },
        )
        step = partial(_extract_features, _broadcast_lexicon(documents, extended))
        schema = "terms array<int>, values array<double>"
        features = sample.withColumns(
            compute_columns(documents.sparkSession, step, schema, "text")
        )
        features = features.select(
            F.xxhash64("text", "label").alias("order"), "label", "terms", "values"
        ).toArrow()

    weights, bias = _fit_logistic_regression(
        features.sort_by("order"), np.array(list(extended.terms.values())), seed.bias
    )
    terms = {
        term: round(weight, 3)
        for term, weight in zip(extended.terms, weights.tolist())
        if weight >= 0.05
    }
    return replace(seed, terms=terms, bias=round(bias, 3))


def _broadcast_lexicon(df: DataFrame, lexicon: Lexicon) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(replace(lexicon))


def _find_candidate_terms(
    sample: DataFrame, seed: Lexicon, max_terms: int, scratch: ScratchDirectory
) -> list[str]:
    """Return new words and stems whose relative frequency is much higher in toxic texts than in clean ones."""
    step = partial(_count_words_by_label, _broadcast_lexicon(sample, seed))
    partial_counts = flat_map_slices(
        sample, step, "word string, toxic bigint, clean bigint"
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = scratch.store(partial_counts.groupBy("word").agg(*sums))
    toxic_total, clean_total = (total or 1 for total in word_counts.agg(*sums).first())
    stems = (
        F.when(F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*")))
        for n in _STEM_LENGTHS
    )
    terms = word_counts.withColumn("term", F.explode(F.array("word", *stems))).where(
        F.col("term").isNotNull()
    )
    lift = F.col("toxic") / toxic_total * clean_total / (F.col("clean") + 0.1)
    terms = terms.groupBy("term").agg(
        *sums, F.min("word").alias("first"), F.max("word").alias("last")
    )
    candidates = terms.where((F.col("toxic") >= _MIN_TOXIC_TEXTS) & (lift >= _MIN_LIFT))
    # Among terms that match exactly the same words, keep only the most specific.
    most_specific = F.max_by(
        "term", F.struct(~F.col("term").endswith("*"), F.length("term"))
    ).alias("term")
    candidates = candidates.groupBy("first", "last", "toxic", "clean").agg(
        most_specific
    )
    return [
        row.term
        for row in candidates.orderBy(
            F.desc(F.col("toxic") * F.log(lift)), "term"
        ).take(max_terms)
    ]


def _count_words_by_label(seed: Broadcast, texts: pa.Array, labels: pa.Array) -> dict:
    """Compute per-label document frequencies of words the seed doesn't match, both with and without accents."""
    characters, _ = fold_texts(texts)
    words, row_indices = split_words(
        pa.array(characters.texts() + strip_accents(characters).texts(), pa.string())
    )
    words, row_indices = words.dictionary_encode(), row_indices % len(texts)
    word_ids = words.indices.to_numpy()
    is_toxic = labels.to_numpy(zero_copy_only=False)[row_indices]
    new_ids = np.delete(
        np.arange(len(words.dictionary)), seed.value.hits(words.dictionary).rows
    )
    counts = (
        holders(word_ids[mask], row_indices[mask], len(words.dictionary))[new_ids]
        for mask in (is_toxic, ~is_toxic)
    )
    return dict(
        zip(("word", "toxic", "clean"), (words.dictionary.take(new_ids), *counts))
    )


def _extract_features(shared: Broadcast, texts: pa.Array) -> dict:
    row_indices, *columns = shared.value.hits(texts).evidence()
    return dict(
        zip(
            ("terms", "values"),
            (
                group_into_lists(pa.array(column), row_indices, len(texts))
                for column in columns
            ),
        )
    )


def _fit_logistic_regression(
    features: pa.Table, prior_weights: np.ndarray, prior_bias: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression by projected gradient descent, with non-negative weights regularized toward the priors.

    New terms also get an L1 penalty that is inversely proportional to their document frequency.
    """
    terms, row_indices = flatten_lists(features["terms"].combine_chunks())
    terms = terms.to_numpy()
    values = features["values"].combine_chunks().flatten().to_numpy()
    labels = features["label"].to_numpy()
    priors = np.append(prior_weights, prior_bias)
    l1_penalties = np.append(
        _L1_PENALTY
        * (prior_weights == 0)
        / np.bincount(terms, minlength=len(prior_weights)).clip(1),
        0,
    )
    lower_bounds = np.append(np.zeros(len(prior_weights)), -np.inf)
    params = priors.copy()
    mean_sq_gradients = np.zeros(len(priors))
    for learning_rate in np.linspace(0.25, 0, _FIT_STEPS):
        errors = (
            _sigmoid(
                params[-1]
                + np.bincount(row_indices, params[terms] * values, len(labels))
            )
            - labels
        )
        gradients = np.append(
            np.bincount(terms, errors[row_indices] * values, len(prior_weights)),
            errors.sum(),
        )
        gradients += _L2_PENALTY * (params - priors) + l1_penalties
        mean_sq_gradients = 0.9 * mean_sq_gradients + 0.1 * np.square(gradients)
        params = np.maximum(
            params - learning_rate * gradients / np.sqrt(mean_sq_gradients + 1e-4),
            lower_bounds,
        )
    return params[:-1], float(params[-1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_texts(shared: Broadcast, texts: pa.Array) -> dict:
    lexicon = shared.value
    hits = lexicon.hits(texts)
    weights = np.array(list(lexicon.terms.values()), np.float64)
    row_indices, term_indices, values = hits.evidence()
    matched_terms = pa.array(list(lexicon.terms), pa.string()).take(hits.terms)
    matches = pa.StructArray.from_arrays(
        [matched_terms, hits.starts, hits.ends], ["term", "start", "end"]
    )
    return {
        "score": _sigmoid(
            lexicon.bias
            + np.bincount(row_indices, weights[term_indices] * values, len(texts))
        ),
        "matches": group_into_lists(matches, hits.rows, len(texts)),
    }
