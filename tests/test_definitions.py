"""Test that every query with a SQL definition matches it on sample, edge-case, all-null and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tests.comparison import assert_matches_definition
from tillmart.definitions import sql_files
from tillmart.registry import discover_queries

QUERIES = {
    name: query for name, query in discover_queries().items() if name in sql_files()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, blank_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently because each spends most of its time waiting."""
    data_dirs = {
        "sample": sample_dir,
        "odd": odd_dir,
        "blank": blank_dir,
        "empty": empty_dir,
    }

    @inheritable_thread_target(spark)
    def run_comparison(name, data):
        assert_matches_definition(
            name, QUERIES[name](spark, data_dirs[data]), data_dirs[data]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "blank", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(comparisons, name, data):
    comparisons[name, data].result()
