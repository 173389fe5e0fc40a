from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from starmart.session import build_session, overridden
from starmart.warehouse import Warehouse
from tests import odd_data
from tests.helpers import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs gain nothing from the optimizing JIT compiler or from large memory pages.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving time to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_data.write_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return odd_data.write_tables(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark):
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits ``run_case(**params)`` for each selected case and returns futures by node ID.

    A query over a few rows uses about one core, so running cases concurrently makes the suite several times faster.
    """
    with ThreadPoolExecutor(min(6, os.cpu_count())) as pool:

        def submit_cases(test_func, run_case):
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            return {
                case.nodeid: pool.submit(run_case, **case.callspec.params)
                for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
