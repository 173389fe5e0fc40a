"""Tiled matrix multiplication of user preferences and artist affinities, reduced to the top k per user.

A tile pairs a block of users with a block of candidate artists. Its scores are aggregated and pruned within a task,
so the partial products, thousands per user, are never shuffled or stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.blocks import (
    block_count,
    pack_blocks,
    spans,
    start_offsets,
    unpack_block,
)
from starmart.scratch import ScratchDirectory

BLOCK_ROWS = 2_000_000

# Maximum number of tasks that score one user block against the artist blocks. Each yields one top-k list per user.
_STRIPES = 4
# Maximum number of user blocks in a task's group. The model is replicated once per group.
_BLOCKS_PER_GROUP = 16
_TERMS_PER_BATCH = 1 << 18
# Scale lower bounds down by enough to absorb floating-point rounding error.
_MARGIN = 1 - 1e-6


def score_candidates(
    preferences: DataFrame,
    affinities: DataFrame,
    places: int,
    thresholds: Sequence[float],
    block_rows: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Return exact (user_id, artist_id, score) rows for a superset of each user's top ``places`` unplayed artists.

    ``preferences`` holds (user_id, artist_id, liking) and ``affinities`` holds the model. Both must be
    materialized and use integer artist IDs.
    """

    def store_blocks(df: DataFrame, key: str, num_blocks: int, to_arrays) -> DataFrame:
        with_block = df.withColumn("block", F.pmod(F.hash(key), F.lit(num_blocks)))
        return scratch.store(pack_blocks(with_block, num_blocks, to_arrays))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, blocks in groupby(rows, key=lambda row: row[0].as_py()):
            user_blocks = []
            for _, is_model, packed in blocks:
                arrays = unpack_block(packed)
                if is_model.as_py():
                    for user_block in user_blocks:
                        user_block.consider(*arrays, thresholds)
                else:
                    user_blocks.append(_UserBlock(places, *arrays))
            for user_block in user_blocks:
                user, artist, score = user_block.best
                columns = {
                    "user_id": user_block.ids[user],
                    "artist_id": artist.astype(np.int32),
                    "score": score,
                }
                yield pa.record_batch(columns)

    spark = preferences.sparkSession
    num_user_blocks = block_count(spark, preferences.count(), block_rows)
    num_model_blocks = max(1, math.ceil(affinities.count() / block_rows))
    num_stripes = min(num_model_blocks, _STRIPES)
    min_groups = min(
        num_user_blocks, spark.sparkContext.defaultParallelism / num_stripes
    )
    num_groups = math.ceil(max(min_groups, num_user_blocks / _BLOCKS_PER_GROUP))
    users = store_blocks(
        preferences, "user_id", num_user_blocks, _preference_arrays
    ).withColumn("team", F.col("block") % num_groups)
    model = store_blocks(
        affinities, "other", num_model_blocks, _affinity_arrays
    ).withColumn("stripe", F.col("block") % num_stripes)
    users = users.withColumns(
        {"stripe": F.explode(F.lit(list(range(num_stripes)))), "is_model": F.lit(False)}
    )
    model = model.withColumns(
        {"team": F.explode(F.lit(list(range(num_groups)))), "is_model": F.lit(True)}
    )
    tiles = users.unionByName(model).withColumn(
        "task", F.col("team") * num_stripes + F.col("stripe")
    )
    tiles = tiles.repartitionById(
        num_groups * num_stripes, "task"
    ).sortWithinPartitions("task", "is_model", "block")
    return tiles.select("task", "is_model", "packed").mapInArrow(
        score_partition, "user_id bigint, artist_id int, score double"
    )


def _preference_arrays(
    user: np.ndarray, artist: np.ndarray, liking: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((artist, user))
    ids_and_counts = np.unique(user.astype(np.int64), return_counts=True)
    artists, artist_idx = np.unique(artist[order], return_inverse=True)
    return *ids_and_counts, artists, artist_idx.astype(np.int32), liking[order]


def _affinity_arrays(
    artist: np.ndarray, other: np.ndarray, affinity: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort affinities by artist pair. Self-pairs become negative infinity to exclude already played artists."""
    order = np.lexsort((other, artist))
    return (
        artist[order],
        other[order],
        np.where(np.isnan(affinity), -np.inf, affinity)[order],
    )


class _UserBlock:
    """Running top-k state for a block of users.

    ``best`` holds the top (user, artist, score) entries so far. ``bar`` is a lower bound on each user's k-th score.
    """

    def __init__(self, places: int, *preferences: np.ndarray):
        self.places = places
        self.ids, self.breadth, self.artists, self.heard, self.liking = preferences
        self.firsts = start_offsets(self.breadth)
        self.bar = np.zeros(len(self.ids))
        self.best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def consider(
        self,
        source: np.ndarray,
        other: np.ndarray,
        affinity: np.ndarray,
        thresholds: Sequence[float],
    ) -> None:
        """Score the candidate artists in an affinity block and merge them into each user's top k."""
        starts = np.searchsorted(source, self.artists)
        lengths = np.searchsorted(source, self.artists, "right") - starts
        pair_idx = spans(starts, lengths)
        pairs = (
            np.repeat(np.arange(len(lengths)), lengths),
            other[pair_idx],
            affinity[pair_idx],
        )
        results, pending = [self.best], np.arange(len(self.ids))
        for threshold, next_threshold in zip(
            (*thresholds, 0.0), (*thresholds[1:], 0.0, 0.0)
        ):
            split = _AffinitySplit(*pairs, len(lengths), threshold, next_threshold)
            term_counts = np.add.reduceat(split.lengths[self.heard] + 1, self.firsts)[
                pending
            ]
            batch_starts = (
                np.flatnonzero(np.diff(start_offsets(term_counts) // _TERMS_PER_BATCH))
                + 1
            )
            scored, unresolved = zip(
                *(
                    self._settle(users, split)
                    for users in np.split(pending, batch_starts)
                )
            )
            results += scored
            if not len(pending := np.concatenate(unresolved)):
                break
        user, artist, score = map(np.concatenate, zip(*results))
        order = np.lexsort((artist, -score, user))
        rank = (
            np.arange(1, len(order) + 1) - start_offsets(np.bincount(user))[user[order]]
        )
        top_idx = order[rank <= self.places]
        kth_idx = order[rank == self.places]
        self.best = user[top_idx], artist[top_idx], score[top_idx]
        np.maximum.at(self.bar, user[kth_idx], score[kth_idx] * _MARGIN)

    def _settle(
        self, users: np.ndarray, split: _AffinitySplit
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return exact candidate scores for the users resolved at this threshold, and the unresolved users."""
        entries = spans(self.firsts[users], self.breadth[users])
        entry_user = np.repeat(np.arange(len(users)), self.breadth[users])
        played = self.heard[entries]
        weights = self.liking[entries]
        user, artist, score = split.strong_sums(entry_user, played, weights)
        # Upper bound on what weak affinities can add to a score, using the largest one for each played artist.
        weak_bound = np.bincount(entry_user, weights * split.strongest_weak[played])
        candidates = np.flatnonzero(score >= (self.bar[users] - weak_bound)[user])
        min_score = self.bar[users] = np.maximum(
            self.bar[users],
            _nth_score_lower_bound(
                user[candidates], score[candidates], len(users), self.places
            ),
        )
        candidates = candidates[
            score[candidates] >= (min_score - weak_bound)[user[candidates]]
        ]

        weak_entries = np.flatnonzero(split.strongest_weak[played])
        weak_counts = np.bincount(entry_user[weak_entries], minlength=len(users))
        lookup_counts = weak_counts * np.bincount(
            user[candidates], minlength=len(users)
        )
        is_resolved = (weak_bound == 0) | (
            (weak_bound < min_score)
            & (lookup_counts <= np.bincount(entry_user, split.next_lengths[played]))
        )
        candidates = candidates[is_resolved[user[candidates]]]
        user = user[candidates]
        artist = artist[candidates]
        score = score[candidates]
        candidate_idx = np.repeat(np.arange(len(user)), weak_counts[user])
        entry_idx = weak_entries[
            spans(start_offsets(weak_counts)[user], weak_counts[user])
        ]
        weak_score = np.bincount(
            candidate_idx,
            weights[entry_idx]
            * split.weak_affinity(played[entry_idx], artist[candidate_idx]),
            len(user),
        )
        return (users[user], artist, score + weak_score), users[~is_resolved]


class _AffinitySplit:
    """Affinities sorted by artist pair and split at a threshold into strong and weak sets."""

    def __init__(
        self,
        source: np.ndarray,
        other: np.ndarray,
        affinity: np.ndarray,
        num_sources: int,
        threshold: float,
        next_threshold: float,
    ):
        magnitude = np.abs(affinity)
        is_strong = magnitude >= threshold
        is_weak = magnitude < threshold
        self.lengths = np.bincount(source[is_strong], minlength=num_sources)
        self.next_lengths = np.bincount(
            source[magnitude >= next_threshold], minlength=num_sources
        )
        self._firsts = start_offsets(self.lengths)
        self._other = other[is_strong]
        self._strong = affinity[is_strong]
        self._weak_pairs = source[is_weak] << 32 | other[is_weak]
        self._weak = affinity[is_weak]
        self.strongest_weak = np.zeros(num_sources)
        np.maximum.at(self.strongest_weak, source[is_weak], self._weak)

    def strong_sums(
        self, user: np.ndarray, played: np.ndarray, liking: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (user, artist, score) using only strong affinities, sorted by user."""
        lengths = self.lengths[played]
        term_idx = spans(self._firsts[played], lengths)
        pair_keys = np.repeat(user << 32, lengths) | self._other[term_idx]
        order = np.argsort(pair_keys, kind="stable")
        pair_keys = pair_keys[order]
        products = (np.repeat(liking, lengths) * self._strong[term_idx])[order]
        starts = np.flatnonzero(np.diff(pair_keys, prepend=-1) != 0)
        pair_keys = pair_keys[starts]
        return (
            pair_keys >> 32,
            pair_keys & 0xFFFFFFFF,
            np.add.reduceat(products, starts),
        )

    def weak_affinity(self, source: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Look up each pair's affinity, returning 0 for pairs outside the weak set."""
        pair_keys = source.astype(np.int64) << 32 | other
        idx = np.searchsorted(self._weak_pairs, pair_keys, "right") - 1
        return np.where(self._weak_pairs[idx] == pair_keys, self._weak[idx], 0.0)


def _nth_score_lower_bound(
    user: np.ndarray, score: np.ndarray, num_users: int, n: int
) -> np.ndarray:
    """Return a bound just below each user's n-th highest score, or 0 for users with fewer than ``n`` scores.

    Positive floats sort in the same order as their bit patterns, so one sort on a packed key is enough.
    """
    keys = np.sort(user << 32 | score.astype(np.float32).view(np.int32))
    counts = np.bincount(user, minlength=num_users)
    bounds = np.zeros(num_users)
    bounds[counts >= n] = (
        keys[np.cumsum(counts)[counts >= n] - n].astype(np.int32).view(np.float32)
    )
    return bounds * _MARGIN
