"""Check the generic operators against Python reference implementations, covering hot keys and large-table paths."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.operators import graph
from starmart.operators.bloom import filter_by_bloom
from starmart.operators.cooccurrence import jaccard_neighbours
from starmart.operators.edit_distance import edit_distance_join
from starmart.operators.frames import new_rows, local_dataframe
from starmart.operators.groups import (
    Groups,
    following,
    max_before,
    min_after,
    previous,
    sum_before,
)
from starmart.operators.keys import numbered
from starmart.operators.skew import HotKeys, skew_join
from starmart.session import overridden
from tests.helpers import assert_same_rows, large_scale_session, collect_sorted_rows


def max_partition_rows(df) -> int:
    return max(Counter(df.select(F.spark_partition_id()).collect()).values())


def test_assigned_ids_are_contiguous_and_stable(spark):
    sparse_df = spark.range(1000, numPartitions=7).where("id not between 200 and 599")
    with numbered(sparse_df, "key", start=5) as (df, next_id):
        assigned = dict(df.collect())
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            assert dict(df.select("*").collect()) == assigned
    assert sorted(assigned) == list(range(5, 605)) and next_id == 605
    assert len(set(assigned.values())) == 600


def test_new_rows_uses_null_safe_equality(spark):
    df = local_dataframe(
        spark, [(1, None), (1, None), (None, None), (2, "")], "n int, s string"
    )
    assert collect_sorted_rows(
        new_rows(df, local_dataframe(spark, [(None, None), (2, None)], df.schema))
    ) == [(1, None), (2, "")]


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 20_000), (256, 1500)], ids=["overfull", "roomy"]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, words, most_kept
):
    passed_ids = [
        row.id
        for row in filter_by_bloom(
            spark.range(20_000), spark.range(1000), ["id"], words
        ).collect()
    ]
    assert (
        set(range(1000)) <= set(passed_ids)
        and len(set(passed_ids)) == len(passed_ids) <= most_kept
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_huge, how):
    left = spark.range(900, numPartitions=8).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id end as key"
    )
    right = local_dataframe(
        spark,
        [(7, "a"), (7, "b"), (10, "c"), (None, "d"), (-1, "e")],
        "key bigint, value string",
    )
    assert len(HotKeys.of(left, ["key"]).pieces) == 2
    assert_same_rows(skew_join(left, right, ["key"], how), left.join(right, "key", how))


def test_join_and_scan_split_hot_key_across_partitions(spark, as_if_huge):
    df = spark.range(2000, numPartitions=1).selectExpr("id div 2000 as key", "id")
    assert (
        max_partition_rows(skew_join(df, spark.range(3).toDF("key"), ["key"])) <= 1000
    )
    assert (
        max_partition_rows(
            Groups.of(df, ["key"]).scan(["id"], {"before": previous("id")}).rows()
        )
        <= 1000
    )


def test_scan_propagates_state_across_hot_group_blocks(spark, as_if_huge):
    rng = Random(0)
    groups = {
        key: [rng.choice([None] * 9 + [rng.randint(-9, 9)]) for _ in range(5)]
        for key in range(20)
    }
    groups[0] = [rng.choice([None] * 9 + [rng.randint(-99, 99)]) for _ in range(300)]
    rows = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    grouped = Groups.of(
        local_dataframe(
            spark, rng.sample(rows, len(rows)), "key int, at int, value int"
        ),
        ["key"],
    )
    assert grouped.hot.count() == 300

    value = F.col("value")
    running_aggs = {
        "sum": sum_before(value),
        "max": max_before(value),
        "min": min_after(value),
    }
    scanned = grouped.scan(
        ["at"], {"before": previous("value"), "after": following("value")}, running_aggs
    )

    def build_expected_row(key: int, index: int, value: int | None) -> tuple:
        earlier = groups[key][:index]
        later = groups[key][index + 1 :]
        prefix, suffix = (
            [x for x in side if x is not None] for side in (earlier, later)
        )
        neighbours = tuple(earlier[-1:]) or None, tuple(later[:1]) or None
        return (
            key,
            index,
            value,
            *neighbours,
            sum(prefix),
            max(prefix, default=None),
            min(suffix, default=None),
        )

    assert sorted(scanned.rows().collect()) == [
        build_expected_row(*row) for row in rows
    ]


def levenshtein(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        costs = (
            min(prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            for j, char_b in enumerate(b)
        )
        prev_row = list(
            accumulate(costs, lambda left, cost: min(left + 1, cost), initial=i)
        )
    return prev_row[-1]


@pytest.mark.parametrize(
    "max_segment_texts", [0, 5, 1000], ids=["by_deletions", "mixed", "by_segments"]
)
def test_edit_distance_join_matches_brute_force(spark, max_segment_texts):
    rng = Random(1)
    probes, texts = (
        sorted(
            {
                (rng.randrange(2), "".join(rng.choices("aé\U0001f3b5", k=size % 10)))
                for size in range(150)
            }
        )
        for _ in range(2)
    )
    dfs = local_dataframe(spark, probes, "block int, probe string"), local_dataframe(
        spark, texts, "block int, text string"
    )
    pairs = [
        (block, a, b, levenshtein(a, b))
        for block, a in probes
        for text_block, b in texts
        if block == text_block
    ]
    assert_same_rows(
        edit_distance_join(*dfs, max_segment_texts),
        [pair for pair in pairs if pair[-1] <= 2],
    )


@pytest.mark.parametrize(
    ("max_paired_group", "mask_bits", "huge"),
    [(1, 63, False), (8, 63, False), (3, 2, True), (1000, 63, False)],
    ids=["all_large", "mixed", "beyond_the_mask_and_tiled", "all_small"],
)
def test_jaccard_neighbours_match_brute_force(spark, max_paired_group, mask_bits, huge):
    spark = large_scale_session(spark) if huge else spark
    rng, item_groups = Random(2), defaultdict(set)
    for group, size in enumerate(
        [40, 30, 30, 12, *(rng.randint(1, 6) for _ in range(50))]
    ):
        for item in rng.sample(range(40), size):
            item_groups[item].add(group)
    expected = []
    for item, a in item_groups.items():
        candidates = [
            (-len(a & b) / len(a | b), other, len(a & b))
            for other, b in item_groups.items()
        ]
        nearest = sorted(
            candidate
            for candidate in candidates
            if candidate[1] != item and candidate[2] >= 2
        )[:3]
        expected += [
            (item, rank, other, shared, -neg_sim)
            for rank, (neg_sim, other, shared) in enumerate(nearest, 1)
        ]

    members = local_dataframe(
        spark,
        [(group, item) for item in item_groups for group in item_groups[item]],
        "g int, item int",
    )
    actual = jaccard_neighbours(
        members, ["g"], 3, max_paired_group=max_paired_group, mask_bits=mask_bits
    )
    assert_same_rows(actual, expected)


def test_connected_components_handle_long_chains_and_large_hubs(spark, as_if_huge):
    chain = Random(3).sample(range(300), 300)
    links = [
        (node, f"chain {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(node, "hub") for node in range(300, 700)] + [
        (700, None),
        (701, None),
        (702, "own"),
        (702, "own"),
    ]
    components = graph.linked_groups(
        local_dataframe(spark, links, "node bigint, link string")
    )
    expected = [
        (node, 0, 300) if node < 300 else (node, 300, 400) for node in range(700)
    ]
    assert_same_rows(
        components, [*expected, (700, 700, 1), (701, 701, 1), (702, 702, 1)]
    )


def test_pagerank_matches_dense_power_iteration(spark, as_if_huge):
    rng, num_nodes = Random(4), 30
    weights = {
        (rng.randrange(20), rng.randrange(28)): rng.randint(1, 5) for _ in range(40)
    }
    weights.update({(0, target): 1 for target in range(1, 28)})
    adjacency = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        adjacency[edge] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * (scores / adjacency.sum(axis=1)) @ adjacency

    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = local_dataframe(spark, edges, "source bigint, target bigint, weight bigint")
    assert_same_rows(
        graph.pagerank(spark.range(num_nodes).toDF("node"), edges, steps=7),
        enumerate(scores.tolist()),
    )
