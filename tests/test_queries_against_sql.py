"""Verify that each built-in query with a reference SQL statement returns the same results as that SQL."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import wickgrid.queries
from tests.awkward_tables import TINY_LIMIT_OVERRIDES
from tests.comparison import assert_matches_sql, get_physical_plan

QUERY_MODULES = [
    importlib.import_module(f"wickgrid.queries.{module.name}")
    for module in pkgutil.iter_modules(wickgrid.queries.__path__)
]
QUERIES_WITH_SQL = {
    name: (query, statement)
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if not name.startswith("_")
    and callable(query)
    and (statement := getattr(module, f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_tables, awkward_tables):
    """Run the selected comparisons concurrently and yield their futures, keyed by query name and dataset.

    A single comparison leaves most cores idle, so they share a thread pool. The edge-case tables
    (``awkward_tables``) run with very low limits to exercise the code paths meant for very large datasets.
    """
    low_limit_session = spark.newSession()
    for limit, value in TINY_LIMIT_OVERRIDES.items():
        low_limit_session.conf.set(limit.key, value)
    setups = {
        "sample": (spark, small_tables),
        "awkward": (low_limit_session, awkward_tables),
    }

    def run_comparison(name: str, tables: str) -> None:
        (query, statement), (session, data_dir) = QUERIES_WITH_SQL[name], setups[tables]
        result_df = query(session, data_dir)
        plan = get_physical_plan(result_df)
        assert not any(
            operator in plan
            for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        assert_matches_sql(result_df, data_dir, statement)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
