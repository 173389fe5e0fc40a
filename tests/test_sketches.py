"""Compare sketch estimates with exact counts on edge-case data and on synthetic data that overflows every sketch."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.clock import EPOCH
from starmart.sketches import audiences, distributions
from starmart.sources.dataset import Dataset


def ts_to_date(ts: int) -> date:
    return EPOCH + timedelta(seconds=int(ts / 1000))


@pytest.fixture(params=["odd", "many"])
def songplays(request, spark, odd_dir):
    if request.param == "odd":
        return Dataset(spark, odd_dir).songplays.select(
            "artist_id", "user_id", "start_time"
        )
    user_id_expr = "id % 4 * 15000 + pmod(xxhash64(id), 40000) as user_id"
    return spark.range(160_000).selectExpr(
        "concat('A', id % 4) as artist_id", user_id_expr, "id * 20000 as start_time"
    )


@pytest.fixture(params=["odd", "many"])
def events(request, spark, odd_dir):
    if request.param == "odd":
        return Dataset(spark, odd_dir).events.select(
            "user_id", "session_id", "ts", "artist"
        )
    long_tail_artist_expr = (
        "string(nullif(int(pow(1e6, pmod(hash(id), 100000) / 1e5)), 2)) as artist"
    )
    session_exprs = (
        "id div 2 as user_id",
        "1L as session_id",
        "bigint(hash(id)) as ts",
    )
    return spark.range(100_000).selectExpr(*session_exprs, long_tail_artist_expr)


def test_monthly_listener_estimates_are_within_tolerance_and_play_counts_are_exact(
    songplays,
):
    listeners = defaultdict(list)
    for artist_id, user_id, ts in songplays.collect():
        listeners[artist_id, ts_to_date(ts).replace(day=1)].append(user_id)
    daily_sketches = audiences.daily_listener_sketches(songplays)
    monthly_rows = audiences.merge_listener_sketches(
        daily_sketches, F.trunc("play_date", "month")
    ).collect()
    assert {row[:2]: row.plays for row in monthly_rows} == {
        key: len(users) for key, users in listeners.items()
    }
    for row in monthly_rows:
        assert row.listeners == pytest.approx(
            len(set(listeners[row[:2]])), rel=0.05, abs=2
        )


def test_audience_overlaps_are_within_tolerance_for_each_top_artist_pair(songplays):
    rows = songplays.collect()
    play_counts = Counter(row.artist_id for row in rows)
    top_artists = sorted(
        sorted(play_counts, key=lambda artist: (-play_counts[artist], artist))[:4]
    )
    listeners = {
        artist: {user for artist_id, user, _ in rows if artist_id == artist}
        for artist in top_artists
    }
    pairs = sorted(audiences.top_audience_overlaps(songplays, artists=4).collect())
    assert [pair[:2] for pair in pairs] == list(combinations(top_artists, 2))
    for a, b, *estimates in pairs:
        exact_counts = [
            len(listeners[a] | listeners[b]),
            len(listeners[a] & listeners[b]),
        ]
        assert estimates == pytest.approx(
            exact_counts, abs=max(2, 0.05 * exact_counts[0])
        )


def test_session_quantile_rank_error_is_within_half_a_percent(events):
    timestamps_by_session = defaultdict(list)
    durations_by_week = defaultdict(list)
    for *session_key, ts in events.drop("artist").dropna().collect():
        timestamps_by_session[tuple(session_key)].append(ts)
    for timestamps in timestamps_by_session.values():
        end_date = ts_to_date(max(timestamps))
        durations_by_week[end_date - timedelta(end_date.weekday())].append(
            max(timestamps) - min(timestamps)
        )
    rows = distributions.session_length_quantiles(events).collect()
    assert {row[:2] for row in rows} == {
        (week, pct) for week in durations_by_week for pct in (50, 90, 99)
    }
    for week, pct, session_count, duration in rows:
        durations = np.array(durations_by_week[week])
        assert session_count == len(durations)
        assert (durations <= duration).sum() >= (pct / 100 - 0.005) * session_count - 1
        assert (durations < duration).sum() <= (pct / 100 + 0.005) * session_count + 1


def test_frequent_items_estimates_heavy_hitters_and_excludes_rare_values(events):
    rows = events.collect()
    columns = ["artist", "user_id"]
    exact_counts = Counter(
        (name, None if row[name] is None else str(row[name]))
        for row in rows
        for name in columns
    )
    estimates = {
        row[:2]: row.row_estimate
        for row in distributions.find_frequent_items(events, columns).collect()
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= estimates.keys()
    assert ("artist", None) in estimates
    for item, estimate in estimates.items():
        assert exact_counts[item] >= 0.005 * len(rows)
        assert estimate == pytest.approx(exact_counts[item], abs=0.0025 * len(rows))
