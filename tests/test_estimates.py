"""Test that approximate and sampled results match exact results within stated error bounds."""

from math import ceil, floor
from statistics import median

import pytest

from tests.support import assert_rows, data_folder, collect_rows, run_sql
from tidyreel.plans.imports import quality
from tidyreel.plans.imports import queries as imports
from tidyreel.plans.rentals import queries as rentals
from tidyreel.plans.statements import statement
from tidyreel.sources.tables import read_table


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request):
    return (
        data_folder("sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def rows_by_key(table, num_key_columns: int = 1) -> dict:
    return {row[:num_key_columns]: row[num_key_columns:] for row in collect_rows(table)}


def test_approx_distinct_counts(spark, folder):
    sql = f"SELECT column_name, count(value), count(DISTINCT value) FROM ({statement('raw_cells')})"
    exact = rows_by_key(run_sql(folder, f"{sql} GROUP BY ALL"))
    assert rows_by_key(imports.approx_distinct_profile(spark, folder)) == {
        column: (non_null_count, pytest.approx(distinct_count, rel=0.05))
        for column, (non_null_count, distinct_count) in exact.items()
    }


def test_approx_frequent_values(spark, folder):
    sql = f"SELECT column_name, value, count(*) FROM ({statement('raw_cells')})"
    exact = rows_by_key(
        run_sql(folder, f"{sql} WHERE value IS NOT NULL GROUP BY ALL"), 2
    )
    total = read_table(spark, folder, "staging_customers").count()
    estimated = rows_by_key(imports.approx_frequent_values(spark, folder), 2)
    assert {
        value for value, (count,) in exact.items() if count > 0.01 * total
    } <= estimated.keys()
    for value, (estimate,) in estimated.items():
        assert exact[value][0] >= 0.005 * total >= abs(estimate - exact[value][0])


def test_approx_rental_duration_quantiles(spark, folder):
    sql = f"""
        SELECT category, list_sort(list((epoch_us(return_date) - epoch_us(rental_date)) // 1000000))
        FROM rental JOIN inventory USING (inventory_id)
        JOIN ({statement("film_categories")}) USING (film_id)
        WHERE return_date >= rental_date GROUP BY ALL"""
    exact = rows_by_key(run_sql(folder, sql))
    estimated = rows_by_key(rentals.approx_rental_quantiles(spark, folder))
    assert estimated.keys() == exact.keys()
    for category, (count, *estimates) in estimated.items():
        (durations,) = exact[category]
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            assert (
                estimate in durations[min_rank - 1 : ceil((quantile + 0.005) * count)]
            )


def test_approx_active_renters(spark, folder):
    sql = """
        SELECT DISTINCT store_id, rental_date::date AS day,
            count(*) OVER span, count(DISTINCT customer_id) OVER span
        FROM rental JOIN inventory USING (inventory_id)
        WINDOW span AS (PARTITION BY store_id ORDER BY day RANGE INTERVAL 29 DAYS PRECEDING)"""
    exact = rows_by_key(run_sql(folder, sql), 2)
    assert rows_by_key(rentals.approx_active_renters(spark, folder), 2) == {
        key: (count, pytest.approx(renters, rel=0.05))
        for key, (count, renters) in exact.items()
    }


def test_reject_sample_is_uniform_and_deterministic(spark, folder):
    sql = f"SELECT reject_reason, list(staging_id) FROM ({statement('judged_orders')})"
    rejected = collect_rows(
        run_sql(folder, f"{sql} WHERE reject_reason IS NOT NULL GROUP BY ALL")
    )
    sample = collect_rows(imports.sample_rejects(spark, folder))
    assert len(sample) == sum(min(len(ids), 100) for _, ids in rejected)
    for reason, ids in rejected:
        sampled_ids = {row[0] for row in sample if row[1:] == (reason, len(ids))}
        assert len(sampled_ids & set(ids)) == min(len(ids), 100)
        median_id = median(ids)
        assert len(ids) < 200 or 25 <= sum(key < median_id for key in sampled_ids) <= 75

    repartitioned_df = read_table(spark, folder, "staging_customers").repartition(3)
    assert_rows(quality.sample_rejects(repartitioned_df), sample)
