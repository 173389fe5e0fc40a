"""Check the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starmart.functions.clock import DAY_MS
from starmart.matching.inexact import find_unmatched_tracks
from starmart.operators.arrivals import LoadBounds
from starmart.operators.frames import estimated_bytes, measured_bytes
from starmart.operators.keys import numbered
from starmart.operators.skew import skew_join
from starmart.plans.colocation import ColocatedStaging
from starmart.reports import charts, sessions
from starmart.scratch import materialize
from starmart.session import overridden
from starmart.sources.dataset import Dataset
from starmart.star import dimensions
from starmart.star.fact import select_matchable_tracks
from tests.helpers import assert_same_rows, make_events, plan_of


def shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning columns of each hash shuffle in the plan."""
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


def test_time_dimension_reads_and_shuffles_one_column(spark, sample_dir):
    plan = plan_of(dimensions.time_rows(Dataset(spark, sample_dir).events))
    assert "PushedFilters: [IsNotNull(ts)], ReadSchema: struct<ts:bigint>" in plan
    assert shuffle_keys(plan) == ["start_time"]


def test_fact_pushes_down_play_filter_and_broadcasts_small_catalog(spark, sample_dir):
    plan = plan_of(Dataset(spark, sample_dir).songplays)
    assert "EqualTo(page,NextSong)" in plan and "first_name" not in plan
    assert "BroadcastHashJoin" in plan


def test_large_catalog_uses_salted_join_instead_of_broadcast(
    spark, odd_dir, as_if_huge
):
    assert (
        shuffle_keys(plan_of(Dataset(spark, odd_dir).songplays)).count(
            "artist, song, _salt"
        )
        == 2
    )


def test_lookup_with_underestimated_size_is_salted_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.starmart.maxGroupRows", "12")
    lookup_df = materialize(
        session.range(2000).select("id", F.lit("long name " * 1500).alias("artist"))
    )
    assert estimated_bytes(lookup_df) < 1 << 20 < 10 << 20 < measured_bytes(lookup_df)
    uniform_df = session.range(2000)
    skewed_df = uniform_df.select(F.least("id", F.lit(500)).alias("id"))
    assert (
        shuffle_keys(plan_of(skew_join(skewed_df, lookup_df, ["id"], "left")))
        == ["id, _salt"] * 2
    )
    assert "Broadcast" not in plan_of(skew_join(uniform_df, lookup_df, ["id"], "left"))


def test_measured_bytes_includes_nested_values(spark):
    nested_df = spark.sql(
        "SELECT array(named_struct('a', 'xyz', 'b', 1), NULL) AS items, map('k', 'vw') AS pairs"
    )
    assert measured_bytes(nested_df) == (8 + 11 + 8 + 8 + 8) + (8 + 9 + 10)
    assert measured_bytes(nested_df.limit(0)) == 0


def test_lookup_measured_at_threshold_is_broadcast_in_final_plan(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    lookup_bytes = measured_bytes(select_matchable_tracks(data.catalog).distinct())
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": str(lookup_bytes)}):
        tracks = find_unmatched_tracks(data.events, data.catalog)
        tracks.collect()
    assert "isFinalPlan=true" in plan_of(tracks) and "SortMergeJoin" not in plan_of(
        tracks
    )


def test_id_assignment_does_not_shuffle_or_sort(spark, as_if_huge):
    with numbered(spark.range(10), "key") as (df, _):
        assert not shuffle_keys(plan_of(df)) and "Sort" not in plan_of(df)


def test_load_bounds_skip_gap_after_near_epoch_timestamp(spark, sample_dir):
    batch_df = make_events(spark, {"ts": 5}, {"ts": 20_000 * DAY_MS})
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(LoadBounds(batch_df).narrow(Dataset(spark, sample_dir).events))
    assert (
        f"LessThanOrEqual(ts,{DAY_MS})" in plan
        and f"GreaterThanOrEqual(ts,{20_000 * DAY_MS - 1000})" in plan
    )


def test_session_summaries_deduplicate_and_aggregate_in_one_shuffle(spark, sample_dir):
    assert shuffle_keys(
        plan_of(sessions.summarize_sessions(Dataset(spark, sample_dir).events))
    ) == ["user_id, session_id"]


def test_weekly_chart_applies_top_n_limit_before_shuffle(spark, sample_dir):
    plan = plan_of(charts.weekly_chart(Dataset(spark, sample_dir).songplays))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_colocated_tables_preserve_rows_shard_hot_keys_and_join_without_shuffle(
    spark, warehouse, odd_dir, as_if_huge
):
    data = Dataset(spark, odd_dir)
    staging = ColocatedStaging(warehouse, buckets=8)
    staging.store(data.events, data.catalog)
    assert_same_rows(staging.events.read().drop("shard"), data.events)
    assert_same_rows(
        staging.catalog.read().where("replica = 0").drop("shard", "replica"),
        data.catalog,
    )
    assert (
        staging.events.read()
        .where("artist = 'Band' and song = 'Tune'")
        .select("shard")
        .distinct()
        .count()
        > 1
    )
    with staging.matched() as joined_dfs:
        assert all(
            "SortMergeJoin" in plan and "Exchange" not in plan
            for plan in map(plan_of, joined_dfs)
        )
