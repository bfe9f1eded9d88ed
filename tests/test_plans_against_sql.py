"""Verify that each deterministic plan returns exactly the same result as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import connect
from tidehouse.plans.catalogue import discover_plans

PLANS = discover_plans()
STATEMENTS = {
    name: statement
    for name, plan in PLANS.items()
    if (
        statement := getattr(
            import_module(f"{plan.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Yield a future for each selected test's plan result, keyed by (plan name, data directory).

    Plans run concurrently because a single plan leaves most cores idle.
    """
    selected_cases = [
        (item.callspec.params["name"], data_dirs[item.callspec.params["data_dir"]])
        for item in request.session.items
        if item.function is test_plan_matches_its_statement
    ]

    def run_plan(name, data_dir):
        return PLANS[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run_plan, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_plan_matches_its_statement(results, data_dir, name):
    connection = connect(data_dir)
    actual = connection.from_arrow(results[name, data_dir].result())
    connection.execute(f"CREATE TABLE expected AS {STATEMENTS[name]}")
    expected = connection.table("expected")

    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert actual.order("ALL").fetchall() == expected.order("ALL").fetchall()
