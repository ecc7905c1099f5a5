"""Tests that each query with a reference SQL statement matches the DuckDB result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pytest

from tamiz.sql_checks import load_check_statements
from tests.compare import assert_same_rows, query_duckdb
from tests.plans import run_query

STATEMENTS = load_check_statements()
QUERIES_UNDER_TEST = {
    name: query
    for package in ("plans", "reports", "quality", "jobs", "streaming")
    for name, query in vars(import_module(f"tamiz.{package}.queries")).items()
    if name in STATEMENTS
}


@pytest.fixture(scope="module", params=["small", "odd"])
def outcomes(request, spark, huge_settings) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs.

    The edge-case ("odd") snapshot runs with settings that force large-table query plans.
    """
    snapshot = request.getfixturevalue(f"{request.param}_snapshot")
    session = spark.newSession()
    if request.param == "odd":
        for setting, value in huge_settings.items():
            session.conf.set(setting, value)

    def run_on_both_engines(name: str) -> tuple:
        return *run_query(QUERIES_UNDER_TEST[name], session, snapshot), query_duckdb(
            snapshot, STATEMENTS[name]
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["outcomes"] == request.param]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_on_both_engines, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_UNDER_TEST)
def test_query_matches_reference_sql(outcomes, name):
    actual, unscalable_operators, expected = outcomes[name].result()
    assert_same_rows(actual, expected)
    assert not unscalable_operators
