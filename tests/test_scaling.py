"""Tests that job disk usage and per-task memory scale well as the event log grows."""

from __future__ import annotations

import json
import re
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starmart.functions.clock import DAY_MS, date_to_epoch_ms
from starmart.graphs import artists
from starmart.matching import recordings
from starmart.models import embeddings, recommend
from starmart.operators.codes import DictionaryEncoder
from starmart.operators.frames import local_dataframe
from starmart.plans import etl, evolution, inventory
from starmart.plans import queries as jobs
from starmart.plans.colocation import ColocatedStaging
from starmart.quality import audit
from starmart.quality.queries import audit_star
from starmart.reports import sequences
from starmart.schema import SONGPLAYS, STAGING_EVENTS
from starmart.sources.dataset import Dataset
from starmart.star import fact, log
from starmart.star.queries import star_view
from starmart.streaming.queries import stream_trending_artists
from starmart.warehouse import Warehouse
from tests import odd_data
from tests.helpers import (
    assert_same_rows,
    make_catalog,
    make_events,
    large_scale_session,
    plan_of,
    stages_run,
)


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Capture the query plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plans.append(plan_without_expr_ids(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans


def plan_without_expr_ids(df) -> str:
    return re.sub(r"#\d+L?", "", plan_of(df))


def test_recommendations_do_not_materialize_score_terms_or_depend_on_block_size(
    spark, written
):
    rng = Random(5)
    rows = [
        (user, ts, f"A{int(70 * rng.random() ** 2)}")
        for user in range(90)
        for ts in range(1 + user % 12)
    ]
    plays = local_dataframe(
        spark, rows, "user_id bigint, start_time bigint, artist_id string"
    )
    expected = recommend.build_recommendations(plays, places=3, floors=())
    assert not any("liking * affinity" in plan for plan in written)
    assert_same_rows(
        recommend.build_recommendations(
            plays, places=3, floors=(0.03, 0.005), block_rows=70
        ),
        expected,
    )


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory) -> str:
    """Write a dataset of 600 plays by 60 users, each delivered twice: a third in November, the rest in December."""
    data_dir = tmp_path_factory.mktemp("log")
    plays = []
    for i in range(600):
        user = i % 60
        day = date(2024, 11 if i % 60 < 20 else 12, 8 + i // 300)
        track = {"artist": f"Band {i % 7}", "song": f"Tune {i % 70}"}
        plays.append(
            {
                **track,
                "user_id": user,
                "ts": date_to_epoch_ms(day) + 1000 * i,
                "delivery_date": day,
            }
        )
    songs = [
        {"artist_name": f"Band {n % 7}", "title": f"Tune {n}", "song_id": f"S{n}"}
        for n in range(70)
    ]
    make_events(spark, *plays, *plays).coalesce(1).write.parquet(
        str(data_dir / "staged_events.parquet")
    )
    make_catalog(spark, *songs).write.parquet(str(data_dir / "staged_songs.parquet"))
    feeds_dir = odd_data.write_tables(tmp_path_factory.mktemp("feeds"), size=0)
    for name in ("log_lines", "song_files", "log_paths"):
        (data_dir / f"{name}.parquet").symlink_to(f"{feeds_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def small_tasks(spark):
    """Return a session that targets 100 rows per task and whose samples include every row."""
    session = spark.newSession()
    session.conf.set("spark.starmart.taskRows", "100")
    session.conf.set("spark.starmart.maxGroupRows", "100")
    return session


def shuffle_partition_counts(key_suffix: str, *plans: str) -> list[int]:
    """Return the partition count of each shuffle whose keys end with `key_suffix`."""
    return [
        int(count)
        for plan in plans
        for count in re.findall(rf"hashpartitioning\(.*{key_suffix}, (\d+)\)", plan)
    ]


def shuffles_fact_by_week(plans: list[str]) -> bool:
    fact_plans = [plan for plan in plans if "song_id" in plan and "week_start" in plan]
    assert fact_plans
    return bool(shuffle_partition_counts("week_start", *fact_plans))


def test_songplays_deduplicate_across_song_titles_without_reshuffling_other_plays(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    events = make_events(
        session,
        *({"ts": DAY_MS, "song": song} for song in ("Tune", "Tune II", "Air") * 2),
    )
    catalog = make_catalog(
        session,
        {},
        {},
        {"title": "Tune II"},
        {"song_id": "S2"},
        {"title": "Air", "song_id": "S3"},
    )
    songplays = fact.songplay_rows(events, catalog)
    assert plan_without_expr_ids(songplays).splitlines()[1] == "+- Union"
    assert sorted(row.song_id for row in songplays.collect()) == ["S1", "S2", "S3"]


def test_large_append_assigns_surrogate_keys_without_shuffling_fact_by_week(
    small_tasks, log_dir, written
):
    report = jobs.rerun_etl_append(small_tasks, log_dir).where(
        "table_name = 'songplays'"
    )
    assert_same_rows(report, [(1, "songplays", 600, 599), (2, "songplays", 1200, 1199)])
    assert not shuffles_fact_by_week(written)


def test_retraction_does_not_shuffle_fact_by_week(small_tasks, log_dir, written):
    report = jobs.retract_deliveries(small_tasks, log_dir).where(
        "table_name = 'songplays'"
    )
    assert_same_rows(
        report, [("songplays", str(user), 10, 5) for user in range(20, 60)]
    )
    assert not shuffles_fact_by_week(written)


def test_erasure_redacts_staging_without_shuffling_it(small_tasks, log_dir, written):
    report = jobs.erase_inactive_users(small_tasks, log_dir)
    assert_same_rows(report.drop("last_ts"), [(user, 20, 10, 1) for user in range(20)])
    assert not shuffle_partition_counts("delivery_date", *written)


def test_incremental_load_does_not_shuffle_initial_fact_by_week(
    small_tasks, log_dir, written
):
    report = jobs.load_new_deliveries(small_tasks, log_dir).where(
        "table_name = 'songplays'"
    )
    assert report.first().rows_before == 600
    assert not shuffles_fact_by_week(
        [plan for plan in written if "_stored" not in plan]
    )


def test_song_embeddings_avoid_session_shuffle_and_do_not_depend_on_blocks_or_long_sessions(
    spark, written
):
    rng = Random(7)
    rows = [(user, 1, f"S{rng.randrange(200)}") for user in range(90) for _ in range(4)]
    rows += [(0, 2, f"S{song}") for song in range(200)]

    def train_embeddings(session, **kwargs) -> np.ndarray:
        plays = local_dataframe(
            session, rows, "user_id bigint, session_id bigint, song_id string"
        )
        songs = embeddings.train_song_embeddings(
            plays, dimensions=4, min_sessions=1, steps=2, **kwargs
        )
        return np.array([song.embedding for song in sorted(songs.collect())])

    expected = train_embeddings(spark)
    assert not shuffle_partition_counts(
        "user_id, session_id", *(plan for plan in written if "x0" in plan)
    )
    assert expected.shape == (200, 4)
    assert train_embeddings(
        large_scale_session(spark), block_rows=100
    ) == pytest.approx(expected, abs=1e-5)


def test_reset_empties_tables_without_shuffling_fact_by_week(
    small_tasks, log_dir, written
):
    assert {
        row.row_count for row in jobs.reset_warehouse(small_tasks, log_dir).collect()
    } == {0}
    assert not shuffles_fact_by_week(written)


def test_trending_artists_partitions_scale_with_plays_and_counts(
    small_tasks, log_dir, written
):
    small_tasks.conf.set("spark.starmart.taskRows", "40")
    assert stream_trending_artists(small_tasks, log_dir).count() == 4 * 4 * 7
    assert set(shuffle_partition_counts("fingerprint_b", *written)) == {30}
    assert 6 in shuffle_partition_counts("artist", *written)


def test_compaction_repartitions_by_input_size_before_aggregating(small_tasks, log_dir):
    requests = log.compact_events(Dataset(small_tasks, log_dir).events)
    _, pre_shuffle_plan = plan_without_expr_ids(requests).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan and shuffle_partition_counts(
        "user_id", plan_without_expr_ids(requests)
    ) == [12]
    assert [row.copies for row in requests.collect()] == [2] * 600


def test_large_buckets_are_written_by_several_tasks(small_tasks, log_dir, tmp_path):
    dataset = Dataset(small_tasks, log_dir)
    staging = ColocatedStaging(Warehouse.open(small_tasks, str(tmp_path)), 2)
    staging.store(dataset.events, dataset.catalog)
    assert len(staging.events.read().inputFiles()) > 2
    with staging.songplay_rows() as songplays:
        assert_same_rows(songplays, dataset.songplays)


def test_track_successors_partitions_scale_with_plays(small_tasks, log_dir):
    successors = sequences.track_successors(Dataset(small_tasks, log_dir).events)
    assert set(
        shuffle_partition_counts(
            "user_id, session_id", plan_without_expr_ids(successors)
        )
    ) == {12}


def test_artist_pagerank_partitions_scale_with_plays(small_tasks, log_dir, written):
    ranks = artists.compute_pagerank(Dataset(small_tasks, log_dir).events, steps=1)
    assert sum(row.score for row in ranks.collect()) == pytest.approx(1)
    assert shuffle_partition_counts("user_id, session_id", *written) == [12]


def test_staging_is_read_in_bounded_splits_without_changing_session_config(
    small_tasks, log_dir
):
    unsplit_events = Dataset(small_tasks, log_dir).events
    small_tasks.conf.set("spark.starmart.splitBytes", "2000")
    original_conf = small_tasks.conf.getAll
    events = Dataset(small_tasks, log_dir).events
    assert unsplit_events.rdd.getNumPartitions() == 1 < events.rdd.getNumPartitions()
    assert (
        events.sparkSession is small_tasks and small_tasks.conf.getAll == original_conf
    )
    assert_same_rows(events, unsplit_events)


def test_large_refresh_assigns_surrogate_keys_without_shuffling_fact_by_week(
    small_tasks, log_dir, written
):
    report = jobs.refresh_star(small_tasks, log_dir, date(2024, 12, 1)).where(
        "table_name = 'songplays'"
    )
    assert_same_rows(report, [("songplays", 200, 600, 600)])
    assert not shuffles_fact_by_week(written)


def test_audit_does_not_shuffle_fact_by_week(small_tasks, log_dir, written):
    report = audit_star(small_tasks, log_dir, date(2024, 12, 1)).where(
        "table_name = 'songplays'"
    )
    assert_same_rows(report, [("songplays", 200, 400, 0)])
    assert not shuffles_fact_by_week(written)


def test_star_view_materializes_fact_with_zstd_compression(small_tasks, log_dir):
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    view_df = star_view(small_tasks, log_dir)
    assert any(path.endswith(".zstd.parquet") for path in view_df.inputFiles())
    assert view_df.count() == 600


def test_recording_resolution_excludes_single_version_works_from_connected_components(
    spark, monkeypatch
):
    graph_nodes = set()
    original_linked_groups = recordings.linked_groups

    def linked_groups_spy(edges):
        graph_nodes.update(edge.node for edge in edges.collect())
        return original_linked_groups(edges)

    monkeypatch.setattr(recordings, "linked_groups", linked_groups_spy)
    catalog = make_catalog(
        spark, {}, {"song_id": "S2"}, {"song_id": "S3", "title": "Air"}
    )
    resolved_df = recordings.resolve_recordings(
        make_events(spark, {"ts": 1}), catalog
    ).where("source = 'catalog'")
    assert_same_rows(
        resolved_df.select("song_id", "recording_id"),
        [("S1", "S1"), ("S2", "S1"), ("S3", "S3")],
    )
    assert graph_nodes == {"S1", "S2"}


def test_typed_and_raw_deliveries_are_written_to_partitions_without_sorting(
    spark, warehouse, log_dir
):
    dataset = Dataset(spark, log_dir)
    files = [
        (f"{n}.json", date(2025, 2, 1 + n % 3), f'{{"song_id": "S{n}"}}')
        for n in range(33)
    ]
    with stages_run(spark) as stages:
        warehouse.table(STAGING_EVENTS).append(dataset.events, regroup=False)
        etl.stage_catalog(
            warehouse,
            local_dataframe(
                spark, files, "file_path string, delivery_date date, body string"
            ),
        )
    write_metrics = [
        (stage.outputRecords(), stage.peakExecutionMemory())
        for stage in stages
        if stage.outputRecords()
    ]
    assert write_metrics[:2] == [(1200, 0), (33, 0)]
    assert_same_rows(warehouse.table(STAGING_EVENTS).read(), dataset.events)


def plays_with_long_agents(session, data_dir, num_plays: int = 2000):
    """Return Parquet-backed plays and their 70-song catalog, using 500 synthetic user agents of 250 hex digits each."""
    rng = Random(3)
    user_agents = [rng.randbytes(125).hex() for _ in range(500)]
    plays = (
        {"ts": n, "song": f"Tune {n % 70}", "user_agent": rng.choice(user_agents)}
        for n in range(num_plays)
    )
    make_events(session, *plays).coalesce(1).write.parquet(str(data_dir / "plays"))
    catalog = make_catalog(
        session, *({"title": f"Tune {n}", "song_id": f"S{n}"} for n in range(70))
    )
    return session.read.parquet(str(data_dir / "plays")), catalog


def test_large_catalog_join_does_not_shuffle_long_strings(small_tasks, tmp_path):
    events, catalog = plays_with_long_agents(small_tasks, tmp_path)
    expected = fact.match_plays_to_catalog(events, catalog).collect()
    small_tasks.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    songplays = fact.songplay_rows(events, catalog)
    with stages_run(small_tasks) as stages:
        assert_same_rows(songplays, expected)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 60 * len(expected)


def test_dictionary_encoder_preserves_out_of_dictionary_values(small_tasks):
    values = ["often", "often", "often", "seldom", "0", "", None, "long " * 100]
    pairs = [(first, second) for first in values for second in values] * 3
    df = local_dataframe(small_tasks, pairs, "first string, second string")
    encoder = DictionaryEncoder.of(df, df.columns, len(pairs), max_codes=3)
    encoded_df = encoder.encode(df)
    assert {row.second for row in encoded_df.collect()} == set(values) - {"often"}
    assert_same_rows(encoder.decode(encoded_df), pairs)
    assert_same_rows(encoder.decode(encoded_df.distinct()), set(pairs))


def max_shuffled_rows_per_task(stages: list) -> float:
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_artist_edges_are_not_coalesced_into_too_few_partitions(small_tasks):
    rng = Random(11)
    plays = [
        {"ts": n, "user_id": n % 50, "artist": f"Band {rng.randrange(60)}"}
        for n in range(1000)
    ]
    events = make_events(small_tasks, *plays)
    original_conf = small_tasks.conf.getAll
    with stages_run(small_tasks) as stages:
        ranks = artists.compute_pagerank(events, steps=1)
    assert max_shuffled_rows_per_task(stages) <= 250
    assert (
        ranks.sparkSession is small_tasks and small_tasks.conf.getAll == original_conf
    )
    assert_same_rows(
        ranks,
        artists.compute_pagerank(
            make_events(small_tasks.newSession(), *plays), steps=1
        ),
    )


def test_backfill_matches_rows_to_log_lines_in_one_shuffle_sized_to_input(
    small_tasks, log_dir, tmp_path, written
):
    bodies = (json.dumps({"ts": n // 2, "appBuild": n}) for n in range(600))
    rows = [("events.json", n, date(2025, 2, 1), body) for n, body in enumerate(bodies)]
    lines = local_dataframe(
        small_tasks,
        rows,
        "file_path string, line_no bigint, delivery_date date, body string",
    )
    warehouse = Warehouse.open(small_tasks, str(tmp_path))
    log_paths = Dataset(small_tasks, log_dir).log_paths
    etl.stage_log(warehouse, lines, log_paths)
    evolution.add_log_fields(warehouse, lines, log_paths, {"app_build": "$.appBuild"})
    assert shuffle_partition_counts("fingerprint_b", *written) == [
        12
    ] and not shuffle_partition_counts("turn", *written)
    backfilled_df = warehouse.table(STAGING_EVENTS).read(whole=True)
    assert_same_rows(
        backfilled_df.select("ts", "app_build"), [(n // 2, str(n)) for n in range(600)]
    )


def test_distinct_key_count_on_large_fact_bounds_rows_per_task(
    small_tasks, log_dir, tmp_path
):
    warehouse = Warehouse.open(small_tasks, str(tmp_path))
    songplays = warehouse.table(SONGPLAYS)
    songplays.append(Dataset(small_tasks, log_dir).songplays)
    songplays.append(songplays.read().where("songplay_id < 50"))
    with stages_run(small_tasks) as stages:
        report = inventory.collect_table_metrics(
            warehouse, [SONGPLAYS], rows=inventory.rows, keys=inventory.distinct_keys
        )
    assert_same_rows(report, [("songplays", 650, 600)])
    assert max_shuffled_rows_per_task(stages) <= 100


def test_audit_bounds_rows_per_task_and_does_not_shuffle_long_strings(
    small_tasks, tmp_path
):
    rebuilt_df = fact.match_plays_to_catalog(
        *plays_with_long_agents(small_tasks, tmp_path)
    )
    altered_df = rebuilt_df.where("start_time < 7").withColumns(
        {"user_agent": F.lit(None), "song_id": F.lit(None)}
    )
    stored_df = (
        rebuilt_df.where("start_time >= 30")
        .union(rebuilt_df.where("start_time >= 1990"))
        .union(altered_df)
    )
    with stages_run(small_tasks) as stages:
        report = audit.diff_tables({SONGPLAYS: stored_df}, {SONGPLAYS: rebuilt_df})
        assert_same_rows(report, [("songplays", 1987, 30, 17)])
    diff_stage = max(stages, key=lambda stage: stage.shuffleReadRecords())
    assert diff_stage.shuffleReadRecords() <= 100 * diff_stage.numTasks()
    assert diff_stage.shuffleReadBytes() < 60 * diff_stage.shuffleReadRecords()
