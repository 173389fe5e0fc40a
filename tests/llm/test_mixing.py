"""Tests for source mixing, comparing histogram-based thresholds with sorting documents by random draw."""

from __future__ import annotations

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm.mixing import (
    mix_sources,
    replicate_rows,
    repeating_weights,
    compute_source_targets,
    with_sizes,
)
from starmart.operators.frames import local_dataframe
from tests.helpers import plan_of, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import assert_columns_passed_through, with_clashing_columns


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 1000), max_size=9), st.sampled_from([0, 0.5, 1.5, 2, 3]))
def test_source_targets_match_iterative_redistribution(counts, budget):
    sizes = {f"s{i}": size for i, size in enumerate(counts)}
    targets = compute_source_targets(
        sizes, repeating_weights(3, 1, 2)(list(sizes)), budget, 2
    )
    expected = brute_force.source_targets(sizes, budget)
    assert {
        source: float(target) for source, target in targets.items()
    } == pytest.approx(expected)


def test_nested_budgets_select_lowest_draws_to_approximate_target_without_shuffle(
    spark,
):
    # Draws that differ only in their low-order bits exercise every level of the threshold search.
    sized = spark.range(3000).selectExpr(
        "string(least(id % 4, 1)) AS source", "id % 17 AS size", "id * id AS draw"
    )
    mixed = mix_sources(sized, {"0": 1, "1": 1}, budgets=[0.1, 0.4, 0.9])
    assert "Sort" not in plan_of(mixed) and "hashpartitioning" not in plan_of(mixed)

    mixed_pdf = mixed.toPandas().sort_values(["draw", "budget"])
    for _, group in mixed_pdf.groupby(["source", "budget"]):
        target = group.target.iloc[0]
        min_error = min(
            abs(num_words - target)
            for num_words in accumulate([*group["size"]] * 2, initial=0)
        )
        assert (
            abs(group.taken.sum() - target) == pytest.approx(min_error)
            and group.copies.is_monotonic_decreasing
        )
    assert mixed_pdf.groupby("draw").copies.is_monotonic_increasing.all()


def test_samples_duplicate_rows_together_and_skips_unweighted_or_empty_sources(spark):
    rows = [(1, "a b c", "web")] * 2 + [
        (2, "d e", None),
        (3, "f", "unweighted"),
        (4, None, "blank"),
    ]
    documents = with_clashing_columns(
        local_dataframe(spark, rows, "doc_id bigint, text string, source string"),
        "size",
    )
    mixed = mix_sources(with_sizes(documents), {"web": 5, None: 5, "blank": 1})
    assert collect_sorted_rows(mixed.select("doc_id", "target", "taken")) == [
        (1, 5.0, 3)
    ] * 2 + [(2, 4.0, 4), (3, 0, 0), (4, 0, 0)]
    assert collect_sorted_rows(
        replicate_rows(mixed).select("doc_id", F.col("epoch"))
    ) == [(1, 0), (1, 0), (2, 0), (2, 1)]
    assert_columns_passed_through(mixed)
