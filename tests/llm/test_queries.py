"""Test corpus queries against SQL or brute-force references on sample, edge-case (large-scale conf) and empty data."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

from starmart.llm import queries
from starmart.registry import expand_includes
from tests.helpers import assert_same_rows, large_scale_session
from tests.llm import brute_force
from tests.llm.corpora import read_rows, split_words


def in_fold(doc_id: int | None, num_folds: int, fold: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % num_folds == fold


def read_texts(folder: str) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in read_rows(folder)]


def make_sql_check(name: str):
    def check(rows: list, folder: str, _: bool) -> None:
        with duckdb.connect() as connection:
            connection.read_parquet(f"{folder}/documents.parquet").create_view(
                "documents"
            )
            expected = connection.sql(expand_includes(f"FROM ${{llm/{name}}}"))
            assert_same_rows(
                [[row[column] for column in expected.columns] for row in rows],
                expected.fetchall(),
            )

    return check


def check_embeddings(rows: list, folder: str, _: bool) -> None:
    vectors = [
        (row["vec_id"], row["embedding"]) for row in read_rows(folder, "embeddings")
    ]
    assert_same_rows(rows, brute_force.embedding_duplicates(vectors))


def check_toxicity(rows: list, folder: str, is_sample: bool) -> None:
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, in_fold(doc_id, 5, 0)) for doc_id, _ in read_texts(folder)],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    if is_sample:
        labels = {
            label["doc_id"]: label["toxic"] for label in read_rows(folder, "labels")
        }
        correct = [
            row.predicted == labels[row.doc_id]
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
        assert sum(correct) >= 0.97 * len(correct)


def check_simhash(rows: list, folder: str, _: bool) -> None:
    groups = brute_force.simhash_groups(read_texts(folder))
    assert_same_rows(
        rows,
        [
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in groups
        ],
    )


def check_languages(rows: list, folder: str, is_sample: bool) -> None:
    expected = [
        (i, in_fold(i, 3, 1), not any(map(str.isalpha, text or "")))
        for i, text in read_texts(folder)
    ]
    assert_same_rows(
        [(row.doc_id, row.held_out, row.lang_pred == "und") for row in rows], expected
    )
    languages = {row["doc_id"]: row["lang"] for row in read_rows(folder)}
    assert all(
        0 <= row.score <= 1 and row.lang_pred in {"und", *languages.values()} - {None}
        for row in rows
    )
    correct = [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
    assert not is_sample or sum(correct) >= 0.99 * len(correct)


def check_quality(rows: list, folder: str, is_sample: bool) -> None:
    make_sql_check("quality_counts")(rows, folder, is_sample)
    assert not any(row.kept and row.base_failed for row in rows)
    if is_sample:
        high_quality_ids = {
            label["doc_id"] for label in read_rows(folder, "labels") if label["quality"]
        }
        assert all(
            row.kept or row.base_failed
            for row in rows
            if row.doc_id in high_quality_ids
        )


def check_packing(rows: list, folder: str, _: bool) -> None:
    assert_same_rows([row[:5] for row in rows], brute_force.pieces(read_texts(folder)))
    fills = brute_force.validate_sequence_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == brute_force.pack_sequentially((row.length for row in rows), 4096)


def check_mix(rows: list, folder: str, _: bool) -> None:
    documents = read_rows(folder)
    source_sizes = Counter()
    sampled_words = Counter()
    for document in documents:
        source_sizes[document["source"]] += len(split_words(document["text"]))
    targets = brute_force.source_targets(source_sizes)
    expected = [
        (
            row["doc_id"],
            len(split_words(row["text"])),
            source_sizes[row["source"]],
            float(targets[row["source"]]),
        )
        for row in documents
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source_size, row.target] += row.taken
    assert len(sampled_words) == len(source_sizes)
    for (source_size, target), word_count in sampled_words.items():
        assert (
            abs(word_count - target)
            <= max(row.size for row in rows if row.source_size == source_size) / 2
        )


def check_personal_data(rows: list, folder: str, _: bool) -> None:
    def hash_spans(spans: list[str]) -> str:
        return hashlib.sha256(",".join(spans).encode()).hexdigest()

    expected = []
    for doc_id, text in read_texts(folder):
        spans = brute_force.identifiers(text)
        counts = (
            sum(span[0] == pii_type for span in spans)
            for pii_type in brute_force.IDENTIFIER_PATTERNS
        )
        expected.append(
            (doc_id, *counts, hash_spans([":".join(map(str, span)) for span in spans]))
        )
    assert_same_rows([row[:6] for row in rows], expected)
    for row in rows:
        assert (
            hash_spans(
                [span for span in row.spans.split(",") if not span.startswith("term:")]
            )
            == row.base_sha256
        )


def check_licenses(rows: list, folder: str, is_sample: bool) -> None:
    make_sql_check("license_phrases")(rows, folder, is_sample)
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.8 <= row.score <= 1 if row.labels else row.score == 0


CHECKS = {
    "embedding_near_duplicates": check_embeddings,
    "deduplicated_lines": make_sql_check("deduplicated_lines"),
    "toxicity_scores": check_toxicity,
    "simhash_near_duplicates": check_simhash,
    "document_languages": check_languages,
    "quality_verdicts": check_quality,
    "packed_pieces": check_packing,
    "source_mix": check_mix,
    "personal_data": check_personal_data,
    "license_labels": check_licenses,
}


@pytest.fixture(scope="module")
def results(side_by_side, spark, corpus_dirs):
    def run_query(name: str, tables: str) -> list:
        session = large_scale_session(spark) if tables == "odd" else spark.newSession()
        return getattr(queries, name)(session, corpus_dirs[tables]).collect()

    return side_by_side(test_query_returns_what_the_plain_version_does, run_query)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", CHECKS)
def test_query_returns_what_the_plain_version_does(
    request, results, corpus_dirs, name, tables
):
    CHECKS[name](
        results[request.node.nodeid].result(), corpus_dirs[tables], tables == "sample"
    )
