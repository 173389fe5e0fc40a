"""Tests for E8 lattice decoding, its LSH tables, and embedding deduplication against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pytest

from starmart.llm.e8 import ROOTS, LatticeTables, nearest_lattice_points
from starmart.llm.embedding_dedup import find_embedding_duplicates
from starmart.operators.frames import local_dataframe
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def random_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, generate a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_vectors(
        noise - (noise * vectors).sum(-1, keepdims=True) * vectors
    )


def test_decodes_to_nearest_lattice_point():
    samples = np.random.default_rng(0).normal(0, 3, (2000, 8))
    points = nearest_lattice_points(samples)
    assert (
        len(ROOTS) == 240
        and (points.sum(axis=1) % 2 == 0).all()
        and (np.ptp(points % 1, axis=1) == 0).all()
    )
    min_neighbour_distances = np.linalg.norm(
        samples[:, None] - points[:, None] - ROOTS, axis=2
    ).min(axis=1)
    assert (np.linalg.norm(samples - points, axis=1) <= min_neighbour_distances).all()


def test_multi_probe_increases_collision_probability_for_similar_pairs():
    single_probe, multi_probe = (
        LatticeTables(1, 2, 0.5, probes).meeting_chance(0.95) for probes in (0, 3)
    )
    assert multi_probe > 2 * single_probe


@pytest.mark.parametrize("vectors", [10**3, 10**9])
def test_lsh_tables_have_high_recall_and_few_false_positives_at_any_scale(vectors):
    rng = np.random.default_rng(1)
    lattice = LatticeTables.sized_for(vectors, 0.95, 0.99)
    bases = normalize_vectors(rng.normal(size=(1000, 64)))
    base_cells = lattice.cells(bases)
    similar_cells = lattice.cells(random_vectors_at_cosine(rng, bases, 0.95))
    assert (
        np.mean([not set(a).isdisjoint(b) for a, b in zip(base_cells, similar_cells)])
        >= 0.975
    )
    assert (
        np.mean(
            [not set(a).isdisjoint(b) for a, b in zip(base_cells, similar_cells[::-1])]
        )
        <= 0.005
    )


def test_matches_pairs_just_above_cosine_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    bases = normalize_vectors(rng.normal(size=(800, 32)))
    vectors = np.vstack(
        [
            bases,
            random_vectors_at_cosine(rng, bases[:400], 0.95 + 1e-9),
            random_vectors_at_cosine(rng, bases[400:], 0.95 - 1e-9),
        ]
    )
    rows = find_embedding_duplicates(
        local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    ).collect()
    matched_ids = {row.vec_id % 800 for row in rows if row.n_links}
    assert matched_ids <= set(range(400)) and len(matched_ids) >= 396


def test_matches_brute_force_on_dense_clusters_sparse_clusters_and_chains(spark):
    rng = np.random.default_rng(3)
    centres = normalize_vectors(rng.normal(size=(4, 16)))
    chain = [centres[3]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(rng, chain[-1], 0.96))
    clusters = [
        random_vectors_at_cosine(rng, np.tile(centre, (150, 1)), cosine)
        for centre, cosine in zip(centres, (1, 0.999, 0.974))
    ]
    vectors = np.vstack([*clusters, chain, rng.normal(size=(100, 16))])
    rows = list(
        enumerate(
            (
                rng.permutation(vectors) * rng.uniform(0.1, 10, (len(vectors), 1))
            ).tolist()
        )
    )
    embeddings_df = with_clashing_columns(
        local_dataframe(spark, rows, SCHEMA), "n_links", "kept"
    )
    result_df = find_embedding_duplicates(
        embeddings_df, recall=1 - 1e-9, tile_vectors=8
    )
    assert_same_rows(result_df, brute_force.embedding_duplicates(rows))
