"""Tests that compression-ratio bands keep prose of any length and reject synthetic low-quality text."""

from __future__ import annotations

import base64
from random import Random

import pytest

from starmart.llm.quality import fit_bands, evaluate_quality
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)


def reasons(spark, texts: list) -> list:
    return [
        row.reason
        for row in evaluate_quality(make_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


def test_keeps_prose_of_any_length_and_script(spark):
    texts = [
        random_text(Random(num_words), num_words, language)
        for language in SYLLABLES
        for num_words in (50, 150, 2000, 200_000)
    ]
    assert reasons(spark, texts) == [None] * len(texts)


def test_rejects_low_quality_text_with_expected_reason(spark):
    rng = Random(0)
    numbered_items = " ".join(f"catalogue-item-number-{i:06}" for i in range(200))
    cases = [
        (None, "few_words"),
        (random_text(rng, 49), "few_words"),
        (f"{random_text(rng, 30)} " * 2, "repeated_words"),
        (numbered_items, "repetitive"),
        (base64.encodebytes(rng.randbytes(6000)).decode(), "incompressible"),
        (
            numbered_items + " " + base64.encodebytes(rng.randbytes(4000)).decode(),
            "odd_chunks",
        ),
        (random_text(rng, 5000) + " " + numbered_items, None),
    ]
    assert reasons(spark, [text for text, _ in cases]) == [
        reason for _, reason in cases
    ]


def test_fitted_bands_detect_padding_when_a_third_of_corpus_is_duplicates(spark):
    rng = Random(1)
    clean = [random_text(rng, int(100 * 2 ** rng.uniform(0, 4))) for _ in range(800)]
    padded = random_text(rng, 300).replace(" ", " | ")
    documents = make_documents(spark, [*clean, *[padded] * 400, None])
    assert evaluate_quality(documents).where("kept").count() == 1200
    result = evaluate_quality(documents, fit_bands(documents))
    assert {row.doc_id for row in result.where("kept").collect()} == set(range(800))


@pytest.mark.parametrize(
    "texts, doublings",
    [(800, 4), (120, 4), (120, 0.2)],
    ids=["well-filled lengths", "sparse lengths", "one length"],
)
def test_fitted_bands_detect_padding_at_outlier_lengths(spark, texts, doublings):
    rng = Random(2)
    typical_texts = [
        random_text(rng, int(400 * 2 ** rng.uniform(0, doublings)))
        for _ in range(texts)
    ]
    outlier_texts = [random_text(rng, num_words) for num_words in (300, 10_000, 40_000)]
    # The synthetic padding is appended directly to each word so that it doesn't count as repeated words.
    documents = make_documents(
        spark,
        [
            *typical_texts,
            *outlier_texts,
            *(text.replace(" ", "|| ") for text in outlier_texts),
        ],
    )
    assert evaluate_quality(documents).where("not kept").count() == 0
    result = (
        evaluate_quality(documents, fit_bands(documents))
        .select("doc_id", "reason")
        .orderBy("doc_id")
    )
    assert [row.reason for row in result.collect()] == [None] * (texts + 3) + [
        "repetitive"
    ] * 3


def test_allows_repeated_word_ratio_up_to_exactly_half(spark):
    def make_text(num_unique_words: int) -> str:
        return " ".join(
            [f"r{i % 15}" for i in range(30)]
            + [f"w{i}" for i in range(num_unique_words)]
        )

    result = evaluate_quality(
        with_clashing_columns(
            make_documents(spark, [make_text(30), make_text(29)]), "kept"
        )
    )
    assert [(row.n_repeat_words, row.base_failed) for row in result.collect()] == [
        (30, False),
        (30, True),
    ]
    assert_columns_passed_through(result)
