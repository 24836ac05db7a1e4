"""Tests comparing each built-in query with its reference SQL on typical, edge-case and empty datasets."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_matches_sql
from weightbook import statements
from weightbook.queries import QUERIES

# Maps each dataset fixture to the Spark session fixture used to read it.
SESSION_FIXTURE_BY_DATASET = {
    "medium_tables": "spark",
    "odd_tables": "strained",
    "empty_tables": "spark",
}


def check(spark: SparkSession, name: str, data_dir: str, has_rows: bool) -> None:
    """Check a query against its reference SQL, if any, and verify that it returns rows only when expected.

    Approximate and model-based queries have no reference SQL, so they are only smoke-tested here.
    Other tests cover them in more detail.
    """
    result = QUERIES[name](spark, data_dir)
    if name in statements.SQL_FILES:
        assert_matches_sql(result, statements.load_statement(name), data_dir)
    assert result.isEmpty() != has_rows


@pytest.fixture(scope="module")
def checks(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                check,
                request.getfixturevalue(SESSION_FIXTURE_BY_DATASET[case["tables"]]),
                case["name"],
                request.getfixturevalue(case["tables"]),
                has_rows=case["tables"] != "empty_tables",
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", SESSION_FIXTURE_BY_DATASET)
def test_query_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
