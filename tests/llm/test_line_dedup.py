"""Tests for line deduplication across batches, incremental loads and restarts."""

from __future__ import annotations

import pytest

from starmart import files
from starmart.llm.line_dedup import LineIndex, dedup_lines, hash_lines
from starmart.operators.frames import local_dataframe
from tests.helpers import plan_of, collect_sorted_rows, stopped_at
from tests.llm.corpora import (
    BOILERPLATE,
    assert_columns_passed_through,
    make_documents,
    with_clashing_columns,
)

LINE_IN_TWO_DOCS = "a line that only two documents hold"


def delivery(spark, *doc_ids: int):
    return local_dataframe(
        spark,
        [(doc_id, f"own\n{BOILERPLATE}") for doc_id in doc_ids],
        "doc_id bigint, text string",
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_keeps_duplicate_line_only_in_last_document_for_any_batch_count(spark, batches):
    texts = [
        f"a\n {BOILERPLATE.upper()}\r\nb",
        f"{LINE_IN_TWO_DOCS}\n{LINE_IN_TWO_DOCS}",
        BOILERPLATE,
        f"{BOILERPLATE}\n{BOILERPLATE}",
    ]
    documents = with_clashing_columns(
        make_documents(spark, [*texts, LINE_IN_TWO_DOCS, None]), "n_lines"
    )
    result = dedup_lines(documents, batches=batches)
    assert collect_sorted_rows(
        result.select("doc_id", "text", "n_lines", "n_dropped")
    ) == [
        (0, "a\nb", 3, 1),
        (1, texts[1], 2, 0),
        (2, "", 1, 1),
        (3, texts[3], 2, 0),
        (4, LINE_IN_TWO_DOCS, 1, 0),
        (5, "", 1, 0),
    ]
    assert_columns_passed_through(result)
    assert "Python" not in plan_of(result) and "Arrow" not in plan_of(result)


def test_restart_resumes_from_persisted_runs_and_preserves_line_ownership(
    spark, tmp_path
):
    with LineIndex(spark, str(tmp_path)) as index:
        index.add(hash_lines(delivery(spark, 1, 2)))
        with stopped_at(files, "publish_bytes"):
            index.add(hash_lines(delivery(spark, 3)))
    with LineIndex(spark, str(tmp_path)) as index:
        assert index.batches == 1
        assert collect_sorted_rows(
            dedup_lines(delivery(spark, 3), batches=1, index=index).select("text")
        ) == [("own",)]
        assert collect_sorted_rows(index.merged().select("holders", "keeper")) == [
            (3, 2)
        ]


def test_runs_are_compacted_by_level_and_joined_without_being_shuffled(spark, tmp_path):
    with LineIndex(spark, str(tmp_path), fanout=2) as index:
        for doc_id in range(5):
            index.add(hash_lines(delivery(spark, doc_id)))
        assert [(run.first, run.last, run.level) for run in index.runs] == [
            (0, 3, 2),
            (4, 4, 0),
        ]
        assert {path.name for path in tmp_path.glob("starmart_run_*")} == {
            run.name for run in index.runs
        }
        assert collect_sorted_rows(index.merged().select("holders", "keeper")) == [
            (5, 0)
        ]
        assert "Exchange" not in plan_of(index.merged())

        plan = plan_of(index.unseen(index.bucketed(hash_lines(delivery(spark, 9)))))
        assert (
            plan.count("SortMergeJoin") == plan.count("LeftAnti") == 2
            and plan.count("Exchange") == 1
        )
