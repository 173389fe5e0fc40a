"""Tests for text normalisation, lexicon matching and lexicon learning. The insults and obfuscations are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.toxicity import SEED_LEXICON, Lexicon, learn_lexicon, score_toxicity
from starmart.operators.frames import local_dataframe
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)


def matched(lexicon: Lexicon, *texts: str) -> list[str]:
    hits = lexicon.hits(pa.array(texts))
    return [
        texts[row][start:end]
        for row, start, end in zip(hits.rows, hits.starts, hits.ends)
    ]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOTS",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "𝐢𝐝𝐢𝐨𝐭",
        "ídíöt",
        "id​iót",
        "$cum",
        "1053r",
        "worthle55",
        "stup!d",
    ],
)
def test_matches_obfuscated_term_at_original_offsets(disguise):
    assert matched(SEED_LEXICON, "", f"\U0001f3b5 what­  an ({disguise})!!") == [
        disguise
    ]


@pytest.mark.parametrize(
    "text",
    ["oxymoron", "scumble", "10532 apples", "an idiot-proof trash can", "pond   SCUM"],
)
def test_ignores_substrings_numbers_and_exception_phrases(text):
    assert matched(SEED_LEXICON, text) == []


def test_exceptions_suppress_only_their_span_and_phrases_do_not_cross_texts():
    assert matched(
        SEED_LEXICON, "take out the trash, trash!", "shut", "up", "moron$$$"
    ) == ["trash", "moron"]


def test_accented_entry_requires_matching_accents():
    assert matched(Lexicon({"mèr*": 1.0}), "mer mère mér") == ["mère"]
    assert matched(Lexicon({}), "anything") == []


def test_score_depends_on_term_weight_and_text_length(spark):
    filler = random_text(Random(0), 200_000)
    texts = [
        "you stupid idiot",
        f"{filler} you stupid idiot",
        "what a clown",
        filler[:999],
        "",
        None,
    ]
    scored = score_toxicity(
        with_clashing_columns(make_documents(spark, texts), "score")
    )
    short, diluted, mild, clean, empty, null = (
        row.score for row in scored.orderBy("doc_id").collect()
    )
    assert short > 0.5 > mild > diluted > clean == empty == null > 0
    assert_columns_passed_through(scored)


def test_learns_stem_from_labels_and_matches_unseen_forms(spark):
    rng = Random(1)
    texts = [
        random_text(rng, 60)
        + (f" zrak{random_text(rng, 1)}" * 2 if doc_id % 5 == 0 else "")
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (None, 1),
        (301, None),
        (0, 0),
    ]
    documents = make_documents(spark, texts)
    lexicon = learn_lexicon(
        with_clashing_columns(documents),
        local_dataframe(spark, labels, "doc_id bigint, toxic int"),
    )
    flagged = score_toxicity(documents, lexicon).where(F.col("score") >= 0.5)
    assert lexicon.terms["zrak*"] > 2 and {
        row.doc_id for row in flagged.collect()
    } == set(range(0, 400, 5))


def test_held_out_recall_and_precision_meet_thresholds(spark, large_sample_dir):
    labels = queries.read_table(spark, large_sample_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(
        row.toxic for row in rows
    ) and true_positives >= 0.97 * sum(row.predicted for row in rows)
