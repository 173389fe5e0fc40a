"""Tests for licence detection on verbatim, edited, scrambled and near-identical notices. The edits are intentional."""

from __future__ import annotations

from functools import cache
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.license_templates import TEMPLATES, Template
from starmart.llm.licenses import lcs_length, scan_licenses
from tests.llm.corpora import (
    assert_columns_passed_through,
    make_documents,
    random_text,
    with_clashing_columns,
)

NOTICES = {
    label: text
    for label, text, _ in sorted(TEMPLATES, key=lambda template: len(template.text))
}
MIT = NOTICES["mit"].split()
# Insert a word after every tenth word so that no single alignment diagonal reaches the vote threshold.
MIT_WITH_INSERTIONS = " ".join(
    f"{word} indeed" if i % 10 == 9 else word for i, word in enumerate(MIT)
)

CASES = {
    "verbatim": (f"# {NOTICES['bsd'].upper()}".replace(", ", ",\n# "), ["bsd"]),
    "with added words": (MIT_WITH_INSERTIONS, ["mit"]),
    "with missing words": (" ".join(MIT[:20] + MIT[25:]), ["mit"]),
    "at the end of a long text": (
        f"{random_text(Random(0), 100_000)} {NOTICES['isc']}",
        ["isc"],
    ),
    "only its beginning": (" ".join(MIT[:22]), []),
    "scrambled": (
        " ".join(" ".join(MIT[start : start + 4]) for start in range(48, -1, -4)),
        [],
    ),
    "one of two related notices": (NOTICES["lgpl"], ["lgpl", "gpl"]),
    "the longest short name": ("Licensed under CC BY-NC-SA 4.0.", ["cc-by-nc-sa"]),
    "a phrase twice in a row": ("MIT License MIT License", ["mit", "mit"]),
    "a broken phrase": ("general and public license", []),
    "nothing": (None, []),
}


@pytest.fixture(scope="module")
def matches(spark):
    scanned = scan_licenses(make_documents(spark, [text for text, _ in CASES.values()]))
    return dict(
        zip(
            CASES,
            (
                row.matches
                for row in scanned.select("doc_id", "matches")
                .orderBy("doc_id")
                .collect()
            ),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_license_labels(matches, case):
    assert [match.label for match in matches[case]] == CASES[case][1]


def test_match_reports_alignment_span_and_similarity(matches):
    (exact,), (fuzzy,) = (
        matches["at the end of a long text"],
        matches["with added words"],
    )
    assert (exact.first_word, exact.last_word, exact.similarity) == (
        100_000,
        100_033,
        1,
    )
    assert fuzzy.first_word == 0 and 0.9 < fuzzy.similarity < 1


def find_license_spans(
    spark, word_lists: list[list[str]], **options
) -> list[list[tuple]]:
    rows = (
        scan_licenses(make_documents(spark, map(" ".join, word_lists)), **options)
        .select("doc_id", "matches")
        .collect()
    )
    return [
        [(match.first_word, match.last_word, match.similarity) for match in row.matches]
        for row in sorted(rows)
    ]


@pytest.mark.parametrize("min_similarity, most", [(0.9, 10), (0.8, 24), (0.7, 42)])
def test_tolerates_contiguous_insertions_up_to_similarity_threshold(
    spark, min_similarity, most
):
    # The inserted words are synthetic test data.
    word_lists = [
        MIT[:24] + ["indeed"] * num_inserted + MIT[24:]
        for num_inserted in (9, most, most + 1)
    ]
    expected = [
        [(0, 48 + num_inserted, 98 / (98 + num_inserted))] for num_inserted in (9, most)
    ]
    assert find_license_spans(spark, word_lists, min_similarity=min_similarity) == [
        *expected,
        [],
    ]


@pytest.mark.parametrize("min_similarity", [0.8, 0.6])
def test_nearby_fragments_and_adjacent_copy_do_not_affect_match(spark, min_similarity):
    gap = ["indeed"] * 18
    spans = find_license_spans(
        spark,
        [MIT[:3] + gap + MIT + gap + MIT[-3:], MIT + MIT],
        min_similarity=min_similarity,
    )
    assert spans == [[(21, 69, 1)], [(0, 48, 1), (49, 97, 1)]]


@settings(deadline=None, database=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_lcs_length_matches_recursive_reference(left, right):
    @cache
    def reference_lcs(a: str, b: str) -> int:
        return (
            a
            and b
            and max(
                reference_lcs(a[1:], b),
                reference_lcs(a, b[1:]),
                reference_lcs(a[1:], b[1:]) + (a[0] == b[0]),
            )
            or 0
        )

    assert lcs_length(left, right) == reference_lcs(left, right)


def test_scans_custom_templates_and_breaks_ties_by_label(spark):
    documents = with_clashing_columns(
        make_documents(spark, ["strictly Confidential!"]), "matches"
    )
    scanned = scan_licenses(
        documents,
        [Template("secret", "confidential"), Template("private", "confidential")],
    )
    assert [match[:3] for match in scanned.first().matches] == [(1, 1, "private")]
    assert_columns_passed_through(scanned)
