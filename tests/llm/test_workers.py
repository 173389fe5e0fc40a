"""Tests that documents are repartitioned only when there are too few input files to use all cores."""

from __future__ import annotations

import pytest

from starmart.llm.workers import repartition_for_parallelism
from tests.helpers import plan_of


@pytest.mark.parametrize(
    ("rows", "files", "shuffled"),
    [(40_000, 1, True), (40_000, 4, False), (10, 1, False), (0, 1, False)],
)
def test_repartitions_only_large_tables_with_few_files(
    spark, tmp_path, rows, files, shuffled
):
    path = str(tmp_path / "documents")
    spark.range(0, rows, 1, files).selectExpr(
        "id AS doc_id", "sha2(string(id), 256) AS text"
    ).write.parquet(path)
    documents = repartition_for_parallelism(spark.read.parquet(path))
    assert ("Exchange" in plan_of(documents)) == shuffled
    assert documents.count() == rows
