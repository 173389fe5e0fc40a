"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from starmart.llm.queries import read_table
from starmart.scratch import materialize
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    BOILERPLATE,
    assert_columns_passed_through,
    with_clashing_columns,
    split_words,
)

RESULT_NAMES = (
    "score",
    "rejected",
    "n_lines",
    "size",
    "copies",
    "target",
    "epoch",
    "length",
)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dirs):
    """Return the edge-case input, with extra columns that test name collisions, and each stage's output."""
    corpus_dir = corpus_dirs["odd"]
    stage_dfs = {
        "input": with_clashing_columns(
            read_table(spark, corpus_dir, "documents"), *RESULT_NAMES
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs[name] = materialize(
            stage(spark, list(stage_dfs.values())[-1], corpus_dir)
        )
    return stage_dfs


def texts(df) -> list[tuple]:
    return [tuple(row) for row in df.select("doc_id", "text").collect()]


def test_all_stages_except_last_preserve_schema(outputs):
    for df in list(outputs.values())[:-1]:
        assert df.dtypes == outputs["input"].dtypes
        assert_columns_passed_through(df)


def test_language_id_drops_non_alphabetic_texts_and_keeps_prose(outputs):
    before = Counter(texts(outputs["input"]))
    after = Counter(texts(outputs["language_id"]))
    assert not after - before and all(any(map(str.isalpha, text)) for _, text in after)
    assert all(len(split_words(text)) < 30 for _, text in before - after)


def test_line_dedup_keeps_boilerplate_once_and_updates_n_chars(outputs):
    rows = outputs["line_dedup"].collect()
    assert len(rows) == outputs["language_id"].count() and all(
        row.n_chars == len(row.text) for row in rows
    )
    assert sum(BOILERPLATE in row.text for row in rows) == 1


def test_simhash_dedup_keeps_one_document_per_group(outputs):
    groups = brute_force.simhash_groups(
        [(i, text) for i, (_, text) in enumerate(texts(outputs["line_dedup"]))]
    )
    group_by_fingerprint = {
        fingerprint: group_id for _, fingerprint, group_id in groups
    }
    retained_group_ids = [
        group_by_fingerprint[brute_force.simhash(text)]
        for _, text in texts(outputs["simhash_near_dedup"])
    ]
    assert sorted(retained_group_ids) == sorted(set(group_by_fingerprint.values()))


def test_mixing_upsamples_documents_and_every_copy_is_packed(outputs):
    mixed = texts(outputs["source_mixing"])
    assert (
        set(mixed) <= set(texts(outputs["simhash_near_dedup"]))
        and max(Counter(mixed).values()) == 2
    )
    assert_same_rows(
        [row[:5] for row in outputs["best_fit_packing"].collect()],
        brute_force.pieces(mixed),
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[1:4]])
def test_downstream_stage_handles_unfiltered_input(spark, outputs, corpus_dirs, name):
    assert_columns_passed_through(
        dict(corpus_pipeline.STAGES)[name](spark, outputs["input"], corpus_dirs["odd"])
    )


def test_empty_corpus_returns_empty_output_with_same_schema(
    spark, outputs, corpus_dirs
):
    result = corpus_pipeline.run(spark, corpus_dirs["empty"])
    assert result.dtypes == outputs["best_fit_packing"].dtypes and result.isEmpty()
