"""Every query that SQL can state is compared with that SQL, run by DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import ordermart
from ordermart.cli import find_queries
from ordermart.expected import expected_sql
from tests.support import assert_matches_sql, create_duckdb

QUERIES = find_queries()
STATEMENTS = {
    **{
        path.stem: path.stem
        for path in sorted(Path(ordermart.__file__).parent.glob("*/sql/*.sql"))
        if path.stem in QUERIES
    },
    "stream_order_load": "load_orders",
    "stream_net_commissions": "net_commissions",
    # The sketches are exact at this size.
    "approx_distinct_orders": "exact_distinct_orders",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, small_data, awkward_data):
    """The selected comparisons, run a few at a time, as one small query leaves most cores idle."""
    folders = {"small": small_data, "awkward": awkward_data}

    def compare(name: str, data: str) -> None:
        result = QUERIES[name](spark, folders[data])
        assert_matches_sql(
            result, create_duckdb(folders[data]), expected_sql(STATEMENTS[name])
        )

    selected = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.originalname == test_query_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(comparisons, name, data):
    comparisons[name, data].result()
