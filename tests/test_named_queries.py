"""Test each named query against its reference SQL on sample, edge-case (large-scale conf) and empty data."""

from __future__ import annotations

import pytest

from starmart.registry import expand_includes, discover_queries, plain_sql
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    connect_duckdb,
    large_scale_session,
    plan_of,
)

QUERIES = discover_queries()
# Invariants on the ``result`` of queries that have no SQL equivalent. Models are tested separately.
PROPERTIES = {
    "reset_warehouse": "SELECT count(DISTINCT table_name) = 7 AND count(*) = 61 AND max(row_count) = 0 FROM result",
    "approx_artist_listeners": """
        SELECT bool_and(coalesce(plays = rows AND abs(listeners - users) <= 2 + users / 20, false))
        FROM result FULL JOIN (
            SELECT artist_id, date_trunc('month', moment)::DATE AS month_start, count(*) AS rows,
                   count(DISTINCT user_id) AS users
            FROM ${star/songplay_rows} GROUP BY ALL) USING (artist_id, month_start)""",
    "approx_audience_overlap": """
        WITH heard AS (SELECT artist_id, list(DISTINCT user_id) AS users FROM ${star/songplay_rows} GROUP BY ALL)
        SELECT bool_and(abs(shared - len(list_intersect(one.users, two.users))) <= 2 + either / 20)
        FROM result AS pairs(a, b, either, shared)
        JOIN heard AS one ON a = one.artist_id JOIN heard AS two ON b = two.artist_id""",
    "approx_session_quantiles": """
        SELECT (SELECT sum(sessions) FROM result) = 3 * count(DISTINCT (user_id, session_id))
        FROM staged_events WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL""",
    "approx_heavy_join_keys": """
        SELECT count(*) > 0 AND bool_and(abs(estimate - rows) <= (SELECT count(*) FROM staged_events) / 400)
        FROM result AS found(name, value, estimate)
        JOIN (SELECT artist AS value, count(*) AS rows FROM staged_events GROUP BY ALL) USING (value)
        WHERE name = 'artist'""",
    "resolve_song_identities": """
        SELECT sum(plays) = (SELECT count(artist || song) FROM ${star/distinct_plays})
               AND count(DISTINCT song_id) = count(DISTINCT song_id || '/' || recording_id)
               AND bool_and(recording_id <= song_id) AND bool_and((evidence IS NULL) = (recording_id IS NULL))
        FROM result""",
    "detect_artificial_listening": """
        SELECT (sum(plays), count(*)) = (SELECT (count(*), count(DISTINCT user_id)) FROM ${star/distinct_plays})
               AND min(score) >= 0 AND max(score) <= 1 AND count(DISTINCT score) > count(*) / 2
        FROM result""",
}
CASES = [
    (name, tables)
    for tables in ("sample", "odd", "empty")
    for name, query in QUERIES.items()
    if tables != "sample" or plain_sql(query) or name in PROPERTIES
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(df) -> None:
    plan = plan_of(df)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS)


@pytest.fixture(scope="module")
def writes_are_inspected(spark):
    """Check the plan of every write under the large-scale conf, since a materialized result's plan is just a scan."""
    dataframe_cls = type(spark.range(0))
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    original_write = dataframe_cls.write.fget

    def write_with_plan_check(df):
        if df.sparkSession.conf.get(threshold_key) == LARGE_SCALE_CONF[threshold_key]:
            assert_scalable(df)
        return original_write(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "write", property(write_with_plan_check))
        yield


@pytest.fixture(scope="module")
def checks(writes_are_inspected, side_by_side, spark, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def check_query(name: str, tables: str) -> None:
        result = QUERIES[name](
            large_scale_session(spark) if tables == "odd" else spark.newSession(),
            data_dirs[tables],
        )
        assert_scalable(result)
        if reference_sql := plain_sql(QUERIES[name]):
            assert_matches_sql(result, reference_sql, data_dirs[tables])
            return
        arrow_table = result.toArrow()
        assert arrow_table.num_rows or tables == "empty"
        if name in PROPERTIES and tables != "empty":
            with connect_duckdb(data_dirs[tables]) as conn:
                assert conn.register("result", arrow_table).sql(
                    expand_includes(PROPERTIES[name])
                ).fetchall() == [(True,)]

    return side_by_side(test_query_returns_what_its_sql_states, check_query)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_what_its_sql_states(request, checks, name, tables):
    checks[request.node.nodeid].result()


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
