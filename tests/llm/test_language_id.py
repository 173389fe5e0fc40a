"""Tests for language ID codewords, decoding and held-out accuracy on synthetic languages."""

from __future__ import annotations

from dataclasses import replace
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm.language_id import (
    LanguageModel,
    codewords,
    identify_languages,
    compute_ngram_vectors,
    train_language_model,
)
from starmart.llm.training import sample_labelled_texts
from starmart.operators.frames import local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"


def make_untrained_model(num_languages: int) -> LanguageModel:
    code = codewords(num_languages)
    return LanguageModel(
        tuple(map(str, range(num_languages))),
        code,
        np.empty(0),
        np.full(code.shape, 1 / code.shape[1]),
    )


@pytest.mark.parametrize(
    ("languages", "errors"), [(2, 0), (4, 1), (6, 7), (7, 4), (100, 9)]
)
def test_decoding_corrects_bit_errors(languages, errors):
    model = make_untrained_model(languages)
    rng = np.random.default_rng(0)
    flips = rng.permuted(
        np.where(np.indices(model.codewords.shape)[1] < errors, -1, 1), axis=1
    )
    assert model.chances(3.0 * model.codewords * flips).argmax(axis=1).tolist() == list(
        range(languages)
    )


def test_decoding_ignores_bit_with_zero_weight_for_language():
    model = make_untrained_model(4)
    margins = model.codewords[:1] * np.array([-20.0, 1, 1, 1, 1, 1, 1])
    reweighted_model = replace(
        model, trust=np.vstack([[0] + [1 / 6] * 6, model.trust[1:]])
    )
    assert (
        model.chances(margins).argmax()
        != 0
        == reweighted_model.chances(margins).argmax()
    )


def test_ngram_vectors_are_batch_independent_and_cover_full_text():
    texts = ["ab", "", "Abc, dé 1", "a" * 300_000 + " zq"]
    batch_vectors = compute_ngram_vectors(pa.array(texts))
    for text, (buckets, values) in zip(texts, batch_vectors):
        np.testing.assert_equal(
            compute_ngram_vectors(pa.array([text])), [(buckets, values)]
        )
    assert set(compute_ngram_vectors(pa.array(["zq"]))[0][0]) <= set(
        batch_vectors[-1][0]
    )


def test_identifies_unseen_texts_and_rejects_ambiguous_ones(spark):
    rng = Random(1)
    training_rows = [
        (doc_id, random_text(rng, 40, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 40)
    ]
    model = train_language_model(
        local_dataframe(
            spark, [*training_rows, (-1, None, "east"), (-2, "x", None)], SCHEMA
        )
    )
    texts = [random_text(rng, 4, lang) for lang in SYLLABLES] + [
        "只有没学过的文字",
        "12 !",
        "́",
        "",
        None,
    ]
    predictions = identify_languages(
        with_clashing_columns(make_documents(spark, texts), "score"), model
    )
    rows = (
        predictions.orderBy("doc_id")
        .select("lang_pred", "ambiguous", "rejected", "score")
        .collect()
    )
    assert [row[:3] for row in rows[:3]] == [(lang, False, False) for lang in SYLLABLES]
    assert (
        rows[3].ambiguous
        and rows[3].rejected
        and rows[4:] == [("und", False, True, 0.0)] * 4
    )
    assert_columns_passed_through(predictions)


def test_learns_many_languages_with_random_codewords(spark):
    rng = Random(2)
    alphabets = {
        f"l{i}": rng.sample("abcdefghijklmnopqrstuvwxyz", 8) for i in range(12)
    }
    labels = list(alphabets) * 30
    rows = [
        (doc_id, "".join(rng.choices([*alphabets[lang], " "], k=200)), lang)
        for doc_id, lang in enumerate(labels)
    ]
    model = train_language_model(local_dataframe(spark, rows[:300], SCHEMA))
    assert (
        identify_languages(local_dataframe(spark, rows[300:], SCHEMA), model)
        .where("lang != lang_pred")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("label", "expected"),
    [(None, ("und", 0.0, False)), ("north", ("north", 1.0, False))],
)
def test_model_with_at_most_one_language_accepts_alphabetic_text(
    spark, label, expected
):
    documents = local_dataframe(spark, [(1, "some words", label)], SCHEMA)
    predictions = identify_languages(documents, train_language_model(documents))
    assert collect_sorted_rows(
        predictions.select("lang_pred", "score", "rejected")
    ) == [expected]


def test_training_sample_is_capped_per_class(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "string(id) AS text", "id < 50 AS label"
    )
    assert collect_sorted_rows(
        sample_labelled_texts(df, df, 300).groupBy("label").count()
    ) == [(False, 300), (True, 50)]
