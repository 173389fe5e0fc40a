"""Tests for redacting direct identifiers and quasi-identifiers. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import time
from random import Random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from starmart.llm.identifiers import find_identifiers
from starmart.llm.pii import RedactionPolicy, find_disclosures, sanitize
from tests.helpers import large_scale_session
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents,
    with_clashing_columns,
)

FRAGMENTS = [
    *"a@._-+ ()07٣",
    "@b.c",
    "1.2.",
    "255",
    "256",
    "0001",
    "4111 1111",
    "-1111",
    "+49",
    "555 0100",
]
EMAIL_ADDRESS = "q@example.org"
COMMON_WORDS = "the of and to in is that it for on with as at by from or".split()


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example("a@b.c_d@e.f @g.h@i.j 999.1.2.3.4.5.6.7 +4111 1111 1111 1111 x1.2.3.4@5.6.7.8")
def test_find_identifiers_matches_reference_patterns(text):
    assert find_identifiers(text) == brute_force.identifiers(text)


def test_find_identifiers_avoids_quadratic_time_on_repetitive_input():
    start_time = time.process_time()
    assert (
        find_identifiers(
            " x ".join(fragment * 300_000 for fragment in ("a", "1", "a@", "+1", "1 "))
        )
        == []
    )
    assert time.process_time() - start_time < 10


def make_corpus() -> list[str]:
    """Build a corpus in which two names occur only alongside one email address.

    A third name and a prefix of the first are also common in unrelated documents.
    """
    rng = Random(0)

    def make_filler() -> str:
        return " ".join(rng.sample(COMMON_WORDS, 4))

    pii_texts = [
        f"{make_filler()} Marlinspike {make_filler()} Zyx {make_filler()} Smith {make_filler()} {EMAIL_ADDRESS}"
        for _ in range(4)
    ]
    duplicates = ["quoth unique raven: call +1 555 010 0199"] * 30
    return (
        pii_texts
        + duplicates
        + [
            f"{make_filler()} marlin smith example org q {make_filler()}"
            for _ in range(60)
        ]
        + [None]
    )


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "shuffled"])
def test_generalises_or_redacts_quasi_identifiers_and_preserves_other_text(spark, huge):
    texts = make_corpus()
    result = sanitize(
        with_clashing_columns(
            make_documents(large_scale_session(spark) if huge else spark, texts),
            "spans",
        )
    )
    replacements = {
        "Marlinspike": "marl…",
        "Zyx": "[REDACTED]",
        EMAIL_ADDRESS: "[EMAIL]",
        "+1 555 010 0199": "[PHONE]",
    }
    for row in result.collect():
        expected = original = texts[row.doc_id] or ""
        for old, new in replacements.items():
            expected = expected.replace(old, new)
        assert row.text == expected
        assert [original[start:end] for _, start, end in row.spans] == [
            old for old in replacements if old in original
        ]
    assert_columns_passed_through(result)


def make_letter(rng: Random, distance: int, heading: str = "") -> str:
    """Build a synthetic letter with `distance` words between a name and the email address in its signature."""
    return f"{heading}{rng.choice(COMMON_WORDS)} Zyx {' '.join(rng.choices(COMMON_WORDS, k=distance))} {EMAIL_ADDRESS}"


def make_unrelated_texts(rng: Random) -> list[str]:
    return [" ".join(rng.sample(COMMON_WORDS, len(COMMON_WORDS))) for _ in range(200)]


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "shuffled"])
def test_redacts_name_at_any_distance_from_email_address(spark, huge):
    rng = Random(0)
    texts = [
        make_letter(rng, distance) for distance in (30, 300, 30_000)
    ] + make_unrelated_texts(rng)
    result = sanitize(
        make_documents(large_scale_session(spark) if huge else spark, texts)
    )
    expected = [
        text.replace("Zyx", "[REDACTED]").replace(EMAIL_ADDRESS, "[EMAIL]")
        for text in texts
    ]
    assert {
        row.doc_id for row in result.collect() if row.text == expected[row.doc_id]
    } == set(range(len(texts)))


def test_disclosure_includes_distant_and_duplicate_occurrences_despite_shared_heading(
    spark,
):
    rng = Random(0)
    letters = [
        make_letter(rng, distance, heading="To Zyx only: ")
        for distance in [3] * 4 + [100] * 16
    ]
    disclosures = find_disclosures(
        make_documents(spark, letters + letters[-5:] + make_unrelated_texts(rng))
    ).collect()
    num_distinct_contexts = len({tuple(text.split()[3:6]) for text in letters})
    assert [
        (row.sightings, row.disclosure) for row in disclosures if row.term == "zyx"
    ] == [(num_distinct_contexts, 1)]


def test_redacts_name_before_long_list_of_email_addresses(spark):
    addresses = " ".join(f"member{i}@example.org" for i in range(3000))
    texts = [f"{word} Zyx and the {addresses}" for word in ("to", "from")]
    result = sanitize(
        make_documents(spark, texts + make_unrelated_texts(Random(0)))
    ).where("doc_id < 2")
    assert [row.text.split()[1:] for row in result.collect()] == [
        ["[REDACTED]", "and", "the", *["[EMAIL]"] * 3000]
    ] * 2


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    texts = make_corpus()
    disclosures = find_disclosures(
        make_documents(spark, texts),
        RedactionPolicy(protected=["ZYX"], max_disclosure=0.0),
    )
    disclosure_by_term = {
        row.term: row.disclosure
        for row in disclosures.collect()
        if row.entity == "protected:zyx"
    }
    mutual_information = math.log2(4 / 64 / (4 / len(texts)))
    assert disclosure_by_term["marlinspike"] == 1
    assert disclosure_by_term["smith"] == pytest.approx(
        mutual_information / math.log2(len(texts) / 4)
    )
