"""Shared fixtures. TEST_DATA_DIR names the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from moodreel.session import build_session
from tests.support import write_dirty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual time zone and charset to verify that results do not depend on the system defaults.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def damaged_dir(tables_dir, tmp_path_factory):
    return write_dirty_tables(tables_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="session", params=["tables_dir", "damaged_dir"])
def any_dir(request):
    """Parametrize over the original sample tables and a copy with injected nulls and duplicate rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def start_all(request):
    """Yield a function that submits `run_query(query)` for each selected `query` in the module and returns the futures.

    Small queries spend most of their time in query planning, so running them concurrently saves minutes.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    selected_queries = dict.fromkeys(test.callspec.params["query"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield lambda run_query: {
        query: pool.submit(run_query, query) for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)
