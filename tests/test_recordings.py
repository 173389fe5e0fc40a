"""Check that catalog rows and logged tracks resolve to the right recordings, using a labelled synthetic catalog."""

from __future__ import annotations

import pytest

from starmart.matching.recordings import resolve_recordings
from tests.helpers import make_catalog, make_events

# Each case is (song_id, artist_id, artist_name, title, duration) and the expected recording ID.
CATALOG_CASES = {
    "original": (("S1", "A1", "The Lanterns", "Long Way Home", 200), "S1"),
    "reissue": (("S2", "A1", "The Lanterns", "Long Way Home", 204), "S1"),
    "remaster": (
        ("S3", "A1", "The Lanterns", "Long Way Home (2011 Remaster)", 229),
        "S1",
    ),
    "guest credit": (
        ("S4", "A2", "The Lanterns feat. Ann", "Long Way Home", 200),
        "S1",
    ),
    "renamed artist": (("S5", "A1", "Lantern Club", "long way home", None), "S1"),
    "corrected title": (("S5", "A1", "Lantern Club", "The Way Home", 200), "S1"),
    "no song id": ((None, "A1", "The Lanterns", "Long Way Home", 201), "S1"),
    "live take": (("S6", "A1", "The Lanterns", "Long Way Home (Live)", 200), "S6"),
    "extended version": (("S7", "A1", "The Lanterns", "Long Way Home", 420), "S7"),
    "cover": (("S8", "A3", "Somebody Else", "Long Way Home", 200), "S8"),
    "numbered piece": (("S9", "A1", "The Lanterns", "Nocturne No. 2", 100), "S9"),
    "artist known by id only": (("S0", "A3", None, "Unsigned", 90), "S0"),
    "first of two acts on a compilation": (("T1", "B1", "Alpha", "Intro", 60), "T1"),
    "its compilation credit": (("T1", "B1", "Various Artists", "Intro", 60), "T1"),
    "second of two acts on a compilation": (("T2", "B2", "Beta", "Intro", 85), "T2"),
    "that one's compilation credit": (
        ("T2", "B2", "Various Artists", "Intro", 85),
        "T2",
    ),
    **{
        f"step {step} of a ladder of durations": (
            (f"U{step}", "C1", "Gamma", "Drift", 200 + 29 * step),
            recording_id,
        )
        for step, recording_id in enumerate(["U0", "U0", "U2", "U3", "U4", "U5"])
    },
    "solo credit": (("V1", "D1", "Delta", "Duet", 180), "V1"),
    "guest without a full stop": (("V2", "D2", "Delta feat Eve", "Duet", 180), "V1"),
    "joint credit": (("V3", "D3", "Delta & Eve", "Duet", 181), "V1"),
    "band with a similar name": (("V4", "D4", "Delta & The Waves", "Duet", 205), "V4"),
    "nothing known": ((None, None, None, None, None), None),
}

# Each case is (artist, song, length), the expected recording ID and the expected match evidence.
PLAY_CASES = {
    "as listed": (("The Lanterns", "Long Way Home", 200), "S1", "same_name"),
    "told apart by length": (("The Lanterns", "Long Way Home", 415), "S7", "same_name"),
    "other case and spaces": (
        (" LANTERN  CLUB", "Long Way Home (Remastered)", None),
        "S1",
        "same_name",
    ),
    "listed without a name": (("Somebody Else", "Unsigned", 90), "S0", "same_name"),
    "typo in the title": (("The Lanterns", "Lnog Way Home", 200), "S1", "title_typo"),
    "typo in the name": (("Somebody Els", "Long Way Home", 200), "S8", "artist_typo"),
    "similar title, other length": (("The Lanterns", "Long Way Hope", 300), None, None),
    "other number": (("The Lanterns", "Nocturne No. 3", 100), None, None),
    "unlisted joint credit": (("Delta and Eve", "Duet", 180), "V1", "joint_credit"),
    "unlisted joint credit, other length": (("Delta and Eve", "Duet", 300), None, None),
    "credited to a compilation": (("Various Artists", "Intro", 84), "T2", "same_name"),
    "unknown": (("", "", None), None, None),
}


@pytest.fixture(scope="module")
def identities(spark):
    columns = ("song_id", "artist_id", "artist_name", "title", "duration")
    catalog = [dict(zip(columns, row)) for row, _ in CATALOG_CASES.values()]
    events = [
        dict(zip(("artist", "song", "length"), track), ts=1)
        for track, *_ in PLAY_CASES.values()
    ]
    return resolve_recordings(
        make_events(spark, *events * 2), make_catalog(spark, *catalog * 2)
    ).collect()


@pytest.mark.parametrize("case", CATALOG_CASES)
def test_catalog_row_resolves_to_expected_recording(identities, case):
    (song_id, _, *track), expected_id = CATALOG_CASES[case]
    assert [
        row.recording_id
        for row in identities
        if row[:5] == ("catalog", song_id, *track)
    ] == [expected_id]


@pytest.mark.parametrize("case", PLAY_CASES)
def test_logged_track_resolves_to_expected_recording_or_null(identities, case):
    track, *expected_match = PLAY_CASES[case]
    assert [row[5:] for row in identities if row[:5] == ("log", None, *track)] == [
        (1, *expected_match)
    ]
