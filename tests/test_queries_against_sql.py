"""Compare every query that has a SQL equivalent with DuckDB on generated, edge-case and empty tables."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from lauter.queries.catalog import discover_queries
from tests.helpers import assert_matches_sql

# These queries re-serialize JSON, so whitespace and escaping may differ from the reference.
PAYLOAD_REWRITING_QUERIES = {"page_records", "raw_json_export", "records_to_json"}

# These queries, and those in the estimates module, cannot be expressed in SQL; other tests cover them.
QUERIES_WITHOUT_SQL = {
    "json_scan_inferred",
    "place_spelling_variants",
    "curated_listings",
    "kpi_curated",
}

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name not in QUERIES_WITHOUT_SQL and not query.__module__.endswith("estimates")
}


def compare(spark, name, data_dir):
    query = QUERIES[name]
    sql = getattr(importlib.import_module(f"{query.__module__}_sql"), name.upper())
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        sql,
        ["payload"] if name in PAYLOAD_REWRITING_QUERIES else [],
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because small queries leave most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
