"""Compare each exact query with the reference SQL in its companion ``_sql`` module."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from daybook.queries.catalog import Query, discover_queries
from tests.helpers import MULTI_TASK_CONF, assert_matches_sql, write_inputs


def get_reference_sql(query: Query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


EXACT_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}
APPROXIMATE_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name not in EXACT_QUERIES
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset. Small jobs mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    if request.param == "awkward":
        for setting in MULTI_TASK_CONF.items():
            session.conf.set(*setting)

    def compare_with_sql(query: Query) -> None:
        row_count = assert_matches_sql(
            query(session, data_dir), data_dir, get_reference_sql(query)
        )
        assert (
            row_count or request.param == "empty"
        ), "the tables give this query nothing to find"

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        case["name"] for case in selected_cases if case["comparisons"] == request.param
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(compare_with_sql, EXACT_QUERIES[name]) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_rows_and_types_match_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", APPROXIMATE_QUERIES)
def test_approximate_queries_handle_edge_case_and_empty_tables(
    spark, awkward_dir, empty_dir, name
):
    edge_case_df = APPROXIMATE_QUERIES[name](spark, awkward_dir)
    empty_df = APPROXIMATE_QUERIES[name](spark, empty_dir)
    assert edge_case_df.toArrow().column_names == empty_df.columns
    assert empty_df.isEmpty()
