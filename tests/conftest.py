"""Shared fixtures for the Spark session and small edge-case datasets."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from reelrank.queries.runner import named_queries
from reelrank.session import build_session
from tests import odd_tables, planted_tables
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # Disable partition coalescing so that even small inputs span multiple tasks.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("reelrank tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def empty_log_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("empty"), odd_tables.build() | {"ratings": []}
    )


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("planted"), planted_tables.build())


@pytest.fixture(scope="session")
def small_sample_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the queries for a module's selected tests concurrently, as one alone leaves cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return named_queries()[name](spark, data_dir).toArrow()

    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    query_args = [
        mark.args for item in module_tests for mark in item.iter_markers("query")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, fixture_name): pool.submit(
            run_query, name, request.getfixturevalue(fixture_name)
        )
        for name, fixture_name in dict.fromkeys(query_args)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def answer(request, running_queries) -> pa.Table:
    """Return the result of the query named in the test's `query` marker."""
    return running_queries[request.node.get_closest_marker("query").args].result()
