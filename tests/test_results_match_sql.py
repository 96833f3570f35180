"""Check that each job with a reference SQL query returns exactly the same result."""

import os
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql
from viewguard.catalog import QUERIES


def get_reference_sql(name):
    """Return the SQL constant named after the job from its sibling sql module, or None."""
    module_name = QUERIES[name].__module__.removesuffix("queries") + "sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Disable auto-broadcast for the edge-case dataset so every join also exercises its large-table path.
SPARK_CONF_BY_DATASET = {"awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"}}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases, keyed by dataset and query name.

    Query planning dominates on small tables, so jobs run concurrently in separate sessions.
    """

    def run_query(name, data_dir, spark_conf):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(case["tables"]),
            SPARK_CONF_BY_DATASET.get(case["tables"], {}),
        )
        for case in cases
        if case["tables"] != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_result_matches_sql(request, results, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        results[tables, name].result(), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_jobs_without_reference_sql_handle_empty_tables(results, tables, name):
    assert results[tables, name].result().num_rows == 0
