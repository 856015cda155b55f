"""Check that every query with a reference SQL statement returns exactly the same result.

Each query is compared on three datasets: the sample tables, edge-case tables with every larger
group split as if it were a hot key, and empty tables.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, collect_rows, run_sql
from tidyreel.plans.registry import named_queries
from tidyreel.plans.statements import statement, list_statement_names

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_statement_names())

# Reports with sorted output, mapped to the columns used to verify row order.
SORTED_REPORTS = {
    "fill_rates": ["stage", "column_name"],
    "profile_nulls": ["column_name"],
    "profile_staging": ["check_name", "column_name"],
    "quality_log": ["metric_name", "stage"],
    "reject_breakdown": ["reject_reason"],
    "sales_by_film_category": ["total_sales"],
    "sales_by_store": ["store"],
}


@pytest.fixture(scope="module")
def comparisons(request, spark, splitting, sample, awkward, empty):
    """Run the selected comparisons concurrently, as one small query cannot saturate the cores."""
    datasets = {
        "sample": (spark, sample),
        "awkward": (splitting, awkward),
        "empty": (spark, empty),
    }

    def compare(query_name: str, dataset_name: str) -> None:
        session, data_dir = datasets[dataset_name]
        assert_matches_sql(
            QUERIES[query_name](session, data_dir), data_dir, statement(query_name)
        )

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_statement(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", SORTED_REPORTS)
def test_report_is_sorted(spark, sample, name):
    actual = QUERIES[name](spark, sample).toArrow()
    expected = run_sql(sample, statement(name))
    columns = SORTED_REPORTS[name]
    assert collect_rows(actual.select(columns)) == collect_rows(
        expected.select(columns)
    )


def test_comparison_detects_value_mismatch(spark, sample):
    modified_sql = statement("customer_list").replace("'active'", "'Active'")
    with pytest.raises(AssertionError):
        assert_matches_sql(
            QUERIES["customer_list"](spark, sample), sample, modified_sql
        )
