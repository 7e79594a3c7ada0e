"""Check each query against its reference SQL, where one exists, on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from barlake.cli import QUERY_PACKAGES, discover_queries
from tests.compare import assert_matches_sql
from tests.odd_tables import write_edge_case_tables, write_tables

QUERIES = discover_queries()

EXPECTED_SQL = {
    name.lower(): sql
    for package in QUERY_PACKAGES
    for name, sql in vars(import_module(f"barlake.{package}.expected_sql")).items()
    if name.lower() in QUERIES
}


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single query leaves most cores idle on data this small."""
    data_dirs = {
        "sample": sample_dir,
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def check_query(name: str, tables: str) -> None:
        result_df = QUERIES[name](spark, data_dirs[tables])
        if name in EXPECTED_SQL:
            assert_matches_sql(result_df, EXPECTED_SQL[name], data_dirs[tables])
        else:
            # Each package's own tests check these results against a brute-force implementation or held-out data.
            assert not result_df.collect() or tables != "empty"

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name, tables):
    checks[name, tables].result()
