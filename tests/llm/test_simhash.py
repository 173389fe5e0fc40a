"""Tests for SimHash fingerprints, BK-trees and sharding against a brute-force all-pairs reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.bk_tree import BKTree, hamming_distances
from starmart.llm.simhash import (
    drop_near_duplicates,
    fingerprints,
    build_shard_masks,
    assign_simhash_groups,
)
from starmart.operators.frames import local_dataframe
from tests.helpers import assert_same_rows, large_scale_session
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents,
    apply_random_edits,
    random_text,
    with_clashing_columns,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abAÉé \t\n\x0b\xa0\x1c", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_fingerprints_match_reference_simhash(texts, shingle_words):
    actual = fingerprints(shingle_words, pa.array(["skipped", *texts])[1:])[
        "fingerprint"
    ].view(np.uint64)
    assert actual.tolist() == [
        brute_force.simhash(text, shingle_words) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 3, 20, 64])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    rng = np.random.default_rng(radius)
    base_hashes = rng.integers(-(2**63), 2**63, 200)
    hashes = rng.permutation(
        np.unique(
            [
                *base_hashes,
                *~base_hashes[:5],
                *(base_hashes[0] ^ rng.integers(0, 1 << 10, 200)),
            ]
        )
    )
    tree = BKTree.of(hashes)
    assert sorted(tree.nodes) == sorted(hashes)
    assert (
        hamming_distances(tree.nodes[1:], tree.nodes[tree.edges // 65])
        == tree.edges % 65
    ).all()
    expected = np.nonzero(hamming_distances(hashes[:, None], tree.nodes) <= radius)
    assert sorted(zip(*tree.search(hashes, radius))) == sorted(zip(*expected))


@pytest.mark.parametrize(("prints", "tables"), [(10**6, 4), (10**9, 10), (10**11, 20)])
def test_near_duplicate_fingerprints_share_a_shard_at_any_scale(prints, tables):
    masks = build_shard_masks(prints, 3, 256)
    rng = Random(0)
    assert len(masks) == tables
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    "broadcast", [True, False], ids=["broadcast_trees", "shuffled_trees"]
)
def test_groups_match_brute_force_with_skewed_shards(spark, broadcast):
    rng = Random(1)
    originals = [random_text(rng, 300) for _ in range(20)]
    texts = [
        apply_random_edits(
            rng, rng.choice(originals[:1] * 20 + originals), rng.randint(0, 6)
        )
        for _ in range(500)
    ]
    documents = make_documents(
        spark if broadcast else large_scale_session(spark), texts
    )
    groups = assign_simhash_groups(documents, tree_nodes=16).collect()
    actual = [
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in groups
    ]
    assert_same_rows(actual, brute_force.simhash_groups(list(enumerate(texts))))


def test_drop_near_duplicates_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        random_text(Random(seed), 100) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, text_a.upper().replace("Ø", "ø")),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
    ]
    rows += [(None, text_d), (None, text_d), (9, None), (8, " ")]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(
            local_dataframe(spark, rows, "doc_id bigint, text string")
        )
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [rows[1], (7, text_b), (7, text_c), (None, text_d), (8, " ")],
    )
    assert_columns_passed_through(deduplicated)
