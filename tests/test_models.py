"""Evaluate the models on held-out data and check that they recover known patterns in synthetic data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate, combinations, islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmart.functions.clock import DAY_MS, HOUR_MS, SECOND_MS, date_to_epoch_ms
from starmart.models import (
    anomalies,
    embeddings,
    forecast,
    propensity,
    queries,
    recommend,
    segments,
)
from starmart.operators.frames import local_dataframe
from starmart.operators.groups import Groups
from starmart.sources.dataset import Dataset
from tests.helpers import assert_matches_sql, assert_same_rows, make_events, sql_rows

CUTOFF = date(2025, 1, 4)
CUTOFF_MS = date_to_epoch_ms(CUTOFF)
EDGE_CASE_EVENTS = [
    {"ts": None},
    {"ts": -1500},
    {"ts": 0, "level": None},
    {"ts": CUTOFF_MS - 1, "user_id": None},
]


def area_under_roc(predictions: pd.DataFrame) -> float:
    labels = predictions.iloc[:, -1]
    positives = labels.sum()
    u_statistic = (
        predictions.probability.rank()[labels].sum() - positives * (positives + 1) / 2
    )
    return u_statistic / positives / (len(labels) - positives)


@pytest.fixture(scope="module")
def population(spark):
    """Synthetic events in which infrequent users tend to churn and Upgrade page visitors tend to upgrade."""
    rng, rows = Random(0), list(EDGE_CASE_EVENTS)
    for user_id in range(300):
        visit_rate, pages = rng.choice([0.02, 0.3]), rng.choice(
            [["Home"], ["Upgrade"] * 3 + ["Submit Upgrade"]]
        )
        days = (day for day in range(-90, 28) if rng.random() < visit_rate)
        rows += [
            {
                "user_id": user_id,
                "ts": CUTOFF_MS + day * DAY_MS,
                "page": rng.choice(pages),
            }
            for day in days
        ]
    return make_events(spark, *rows, *rows[::10])


@pytest.mark.parametrize("predict", [propensity.churn, propensity.upgrade])
def test_propensity_models_predict_outcomes_without_leakage(population, predict):
    predictions = predict(population, CUTOFF)
    assert area_under_roc(predictions.toPandas()) > 0.8
    history_only = predict(population.where(F.col("ts") < CUTOFF_MS), CUTOFF)
    assert_same_rows(
        predictions.select("user_id", "probability"),
        history_only.select("user_id", "probability"),
    )


@pytest.mark.parametrize("predict", [propensity.churn, propensity.upgrade])
def test_propensity_models_use_old_events_but_ignore_near_epoch_timestamps(
    spark, population, predict
):
    base_rows = [
        {"user_id": user_id, "ts": CUTOFF_MS - 5 * DAY_MS}
        for user_id in (1001, 1002, 1003)
    ]
    extra_df = make_events(
        spark,
        *base_rows,
        {"user_id": 1002, "ts": CUTOFF_MS - 200 * DAY_MS},
        {"user_id": 1003, "ts": 7},
    )
    scores = dict(
        predict(population.union(extra_df), CUTOFF, snapshots=2)
        .select("user_id", "probability")
        .collect()
    )
    assert scores[1001] == pytest.approx(scores[1003]) and scores[
        1001
    ] != pytest.approx(scores[1002])


def test_propensity_users_and_labels_match_reference_sql(spark, odd_dir):
    events_sql = f"(SELECT *, (ts - {CUTOFF_MS}) / {DAY_MS} AS day FROM staged_events WHERE ts + user_id IS NOT NULL)"
    churn_sql = f"""
        SELECT user_id, NOT bool_or(day >= 0 AND day < 28) AS churned FROM {events_sql}
        GROUP BY user_id HAVING bool_or(day >= -28 AND day < 0)"""
    upgrade_sql = f"""
        SELECT user_id, count(*) FILTER (day >= 0 AND day < 28 AND page = 'Submit Upgrade') > 0 AS upgraded FROM {events_sql}
        GROUP BY user_id HAVING last(level ORDER BY ts, level) FILTER (day < 0 AND level IS NOT NULL) = 'free'"""
    assert_matches_sql(
        queries.predict_churn(spark, odd_dir).drop("probability"), churn_sql, odd_dir
    )
    assert_matches_sql(
        queries.predict_upgrade(spark, odd_dir).drop("probability"),
        upgrade_sql,
        odd_dir,
    )


@pytest.mark.parametrize("query", [queries.predict_churn, queries.predict_upgrade])
def test_propensity_auc_and_calibration_on_sample_data(spark, large_sample_dir, query):
    predictions = query(spark, large_sample_dir).toPandas()
    assert area_under_roc(predictions) >= 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.iloc[:, -1].mean(), abs=0.15
    )


def test_recommendations_are_complete_ranked_lists_of_unplayed_artists(spark, odd_dir):
    songplays = Dataset(spark, odd_dir).songplays
    artists_by_user = defaultdict(set)
    recs_by_user = defaultdict(list)
    for play in songplays.collect():
        artists_by_user[play.user_id].add(play.artist_id)
    for row in sorted(recommend.build_recommendations(songplays).collect()):
        recs_by_user[row.user_id].append(row)
    artists = set().union(*artists_by_user.values())
    for user_id, played in artists_by_user.items():
        rows, recommended = recs_by_user[user_id], {
            row.artist_id for row in recs_by_user[user_id]
        }
        assert recommended <= artists - played and len(recommended) == min(
            10, len(artists - played)
        )
        assert [row.place for row in rows] == list(range(1, len(recommended) + 1))
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@pytest.mark.parametrize(
    "floors",
    [recommend.AFFINITY_THRESHOLDS, (0.05, 0.01)],
    ids=["usual_floors", "high_floors"],
)
def test_recommendations_match_brute_force_scoring(spark, floors):
    rng = Random(3)
    rows = [
        (user, ts, f"A{int(90 * rng.random() ** 2)}")
        for user in range(120)
        for ts in range(1 + user % 15)
    ]
    plays = local_dataframe(
        spark, rows, "user_id bigint, start_time bigint, artist_id string"
    )
    affinities = (
        recommend.compute_artist_affinities(Groups.of(plays, ["user_id"]))
        .dropna()
        .collect()
    )
    assert max(Counter(row.artist_id for row in affinities).values()) > 20
    expected = []
    for user in range(120):
        play_counts, scores = (
            Counter(artist for listener, _, artist in rows if listener == user),
            Counter(),
        )
        for artist, candidate, affinity in affinities:
            scores[candidate] += (
                float(np.log1p(play_counts[artist]))
                * affinity
                * (candidate not in play_counts)
            )
        expected += [
            (user, rank, score)
            for rank, (_, score) in enumerate((+scores).most_common(2), start=1)
        ]
    actual = recommend.build_recommendations(plays, places=2, floors=floors).where(
        "score > 0"
    )
    assert_same_rows(actual.select("user_id", "place", "score"), expected)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_sample_dir):
    history, holdout = defaultdict(set), set()
    songplays = sql_rows(
        "SELECT user_id, artist_id, start_time FROM ${star/songplay_rows}",
        large_sample_dir,
    )
    for user, artist, ts in songplays:
        if ts < date_to_epoch_ms(date(2025, 1, 18)):
            history[user].add(artist)
        else:
            holdout.add((user, artist))
    listener_counts = Counter(
        artist for played in history.values() for artist in played
    )
    ranking = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    baseline = {
        (user, top)
        for user in history
        for top in islice((a for a in ranking if a not in history[user]), 10)
    }
    recommended = set(
        queries.recommend_artists(spark, large_sample_dir)
        .select("user_id", "artist_id")
        .collect()
    )
    assert len(recommended & holdout) > len(baseline & holdout)


def test_segments_recover_synthetic_listener_profiles(spark):
    profiles = [(hour, level) for hour in (3, 12, 20) for level in ("free", "paid")]
    rows = [
        {
            "user_id": 100 * profile_id + member,
            "ts": day * DAY_MS + hour * HOUR_MS,
            "level": level,
        }
        for profile_id, (hour, level) in enumerate(profiles)
        for member in range(10)
        for day in (0, 1, 1)
    ]
    listeners = segments.segment_listeners(
        make_events(spark, *rows, {"ts": None}, {"ts": 1, "user_id": None})
    ).collect()
    assert (
        len({(row.user_id // 100, row.segment) for row in listeners})
        == len({row.segment for row in listeners})
        == 6
    )
    assert min(listeners)[:5] == pytest.approx((0, np.log(2), 0.0, 1.0, 0.0))


def test_segments_form_compact_clusters_on_sample_data(spark, large_sample_dir):
    listeners = queries.listener_segments(spark, large_sample_dir).toPandas()
    features = listeners[list(segments.FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(listeners.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == listeners.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(scaled)), listeners.segment].sum()
        <= (scaled**2).to_numpy().sum() / 2
    )


def test_forecast_reproduces_daily_pattern_without_leakage(spark):
    evenings = [
        {"ts": CUTOFF_MS + day * DAY_MS + 20 * HOUR_MS + play}
        for day in range(-21, 0)
        for play in (0, 1, 1)
    ]
    holdout_event = {"ts": CUTOFF_MS, "level": "paid"}
    hours = forecast.forecast_hourly(
        make_events(spark, *evenings, holdout_event, *EDGE_CASE_EVENTS), CUTOFF
    ).collect()
    assert (
        len({hour[:2] for hour in hours}) == 672
        and sum(hour.actual_plays for hour in hours) == 1
    )
    for hour in hours:
        assert hour.forecast_plays == pytest.approx(
            2 * (hour.hour_start.hour == 20 and hour.level == "free")
        )


def test_forecast_beats_seasonal_naive_baseline(spark, large_sample_dir):
    last_week_sql = """
        SELECT level, isodow(moment), hour(moment), count(*) FROM ${star/distinct_plays}
        WHERE moment >= '2025-01-11' AND moment < '2025-01-18' GROUP BY ALL"""
    baseline = Counter(
        {row[:3]: row[3] for row in sql_rows(last_week_sql, large_sample_dir)}
    )
    hours = queries.forecast_hourly_plays(spark, large_sample_dir).collect()
    baseline_error = sum(
        abs(baseline[level, ts.isoweekday(), ts.hour] - actual)
        for ts, level, _, actual in hours
    )
    assert (
        sum(abs(hour.forecast_plays - hour.actual_plays) for hour in hours)
        < baseline_error
    )


def test_nearest_song_embedding_has_same_genre(spark):
    rng = Random(1)
    rows = [
        (user, 1, f"{user % 3}-{song}")
        for user in range(150)
        for song in rng.choices(range(10), k=4)
    ]
    rows += [(1, None, "sessionless")] * 9 + [
        (user, 1, "rare") for user in range(4)
    ] * 2
    songplays = local_dataframe(
        spark, rows, "user_id bigint, session_id bigint, song_id string"
    )
    songs = embeddings.train_song_embeddings(songplays).collect()
    assert {song.song_id: song.sessions for song in songs} == Counter(
        song for *_, song in set(rows) if "-" in song
    )
    vectors = np.array([song.embedding for song in songs])
    assert (
        np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-3)
        and vectors.shape[1] == 32
    )
    nearest = (vectors @ vectors.T - 2 * np.eye(len(songs))).argmax(axis=1)
    assert all(
        song.song_id[0] == songs[neighbour].song_id[0]
        for song, neighbour in zip(songs, nearest)
    )


def test_cooccurring_songs_have_more_similar_embeddings(spark, large_sample_dir):
    songs = queries.song_embeddings(spark, large_sample_dir).collect()
    indices = {song.song_id: i for i, song in enumerate(songs)}
    vectors = np.array([song.embedding for song in songs])
    sessions_sql = """
        SELECT list(DISTINCT song_id) FROM ${star/songplay_rows}
        WHERE session_id IS NOT NULL GROUP BY user_id, session_id"""
    pair_counts = Counter()
    for (session_songs,) in sql_rows(sessions_sql, large_sample_dir):
        pair_counts.update(
            combinations(
                sorted(indices[song] for song in session_songs if song in indices), 2
            )
        )
    cooccurring_similarity = np.mean(
        [vectors[a] @ vectors[b] for (a, b), count in pair_counts.items() if count >= 3]
    )
    overall_similarity = (
        ((vectors.sum(axis=0) ** 2).sum() - len(songs)) / len(songs) / (len(songs) - 1)
    )
    assert cooccurring_similarity - overall_similarity >= 0.15


def test_flags_only_bot_accounts_with_expected_reasons(spark):
    rng = Random(2)

    def make_plays(
        user_id: int, gaps: list[int], songs: int = 50, artists: int = 10
    ) -> list[dict]:
        plays = (
            (CUTOFF_MS + second * SECOND_MS, rng.randrange(songs))
            for second in accumulate(gaps)
        )
        return [
            {
                "user_id": user_id,
                "ts": ts,
                "song": str(song),
                "artist": str(song % artists),
            }
            for ts, song in plays
        ]

    def make_human_gaps() -> list[int]:
        return [
            rng.randint(5, 300) if rng.random() < 0.9 else 40_000 for _ in range(80)
        ]

    humans = [
        play
        for user_id in range(10, 50)
        for play in make_plays(user_id, make_human_gaps())
    ]
    bots = make_plays(2, [31] * 300) + make_plays(
        3, [rng.randint(100, 300) for _ in range(900)]
    )
    bots += make_plays(6, make_human_gaps() * 8, artists=1)
    replay_bot = make_plays(4, make_human_gaps(), songs=1)
    new_user = make_plays(5, [10, 10, 10], songs=1)
    scores = anomalies.score_accounts(
        make_events(
            spark, *humans * 2, *bots, *replay_bot, *new_user, *EDGE_CASE_EVENTS
        )
    )
    assert dict(scores.where("flagged").select("user_id", "reasons").collect()) == {
        2: "rapid_share,metronome_share",
        3: "peak_day_plays,peak_day_hours",
        4: "top_track_share,top_artist_share",
        6: "top_artist_share",
    }


def test_flags_bot_farm_and_gives_normal_accounts_distinct_scores(spark):
    rng = Random(4)

    def make_plays(user_id: int, num_plays: int, song: str | None = None) -> list[dict]:
        timestamps = rng.sample(range(0, 20 * DAY_MS, 40 * SECOND_MS), num_plays)
        songs = (song or str(rng.randrange(30)) for _ in timestamps)
        return [
            {"user_id": user_id, "ts": ts, "song": title, "artist": title}
            for ts, title in zip(timestamps, songs)
        ]

    humans = [
        play
        for user_id in range(100, 140)
        for play in make_plays(user_id, rng.randint(20, 90))
    ]
    bots = [play for user_id in range(50) for play in make_plays(user_id, 12, "pushed")]
    scores = anomalies.score_accounts(
        make_events(spark, *humans, *bots, *make_plays(99, 12, "a lone favourite"))
    ).collect()
    assert {row.user_id: row.reasons for row in scores if row.flagged} == dict.fromkeys(
        range(50), "farm_share"
    )
    assert len({row.score for row in scores if row.user_id >= 100}) == 40
