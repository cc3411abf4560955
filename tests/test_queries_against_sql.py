"""Tests that every built-in query with reference SQL matches that SQL's result in DuckDB."""

import pytest

from reelmill.queries import get_all_queries, load_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.building import write_tables
from tests.comparing import (
    assert_matches_sql,
    run_checks_concurrently,
    get_sample_folder,
)

QUERIES = get_all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if load_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_as_if_large, awkward_folder, tmp_path_factory):
    empty_folder = tmp_path_factory.mktemp("empty")
    write_tables(empty_folder, **dict.fromkeys(generate_edge_case_tables(), []))

    def compare_with_sql(name, tables):
        session = spark_as_if_large if tables == "awkward_as_if_large" else spark
        if tables == "sample":
            folder = get_sample_folder("sf0.01")
        else:
            folder = str(empty_folder) if tables == "empty" else awkward_folder
        assert_matches_sql(QUERIES[name](session, folder), name, folder)

    yield from run_checks_concurrently(request, compare_with_sql)


@pytest.mark.parametrize("tables", ["sample", "awkward_as_if_large", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, comparisons, name, tables):
    comparisons[request.node].result()
