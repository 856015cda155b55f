"""Tests for the physical plan properties that determine whether the jobs scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import NOW, order, collect_rows, session_with_conf, make_table
from tidyreel.operators.filters import filter_computed
from tidyreel.operators.lookup import join_aggregates
from tidyreel.plans.imports import quality
from tidyreel.plans.imports.cleansing import clean_orders
from tidyreel.plans.imports.identity import find_probable_matches
from tidyreel.plans.registry import named_queries
from tidyreel.plans.rentals.facts import join_rental_inventory
from tidyreel.schemas import STAGING_CUSTOMERS
from tidyreel.sources.tables import read_table

QUERIES = named_queries()

# Maximum number of shuffles per report when no table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "clean_contact_fields": 0,
    "type_order_fields": 0,
    "fulltext_terms": 0,
    "profile_staging": 1,
    "profile_duplicates": 1,
    "double_charges": 1,
    "acceptance_ratios": 2,
    "reject_breakdown": 2,
    "customer_history": 2,
    "customer_list": 2,
    "film_list": 2,
    "inventory_in_stock": 2,
    "check_foreign_keys": 2,
    "standardize_cities": 2,
    "film_utilization": 3,
    "get_customer_balance": 6,
}


@pytest.fixture(scope="module")
def large_tables(spark):
    """A session that simulates large tables: no auto-broadcast and an 8 KB skew threshold."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    return session_with_conf(spark, conf)


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(large_tables):
    """Skewed rentals where a third of the rows share one inventory_id."""
    return large_tables.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS rental_id", "if(id % 3 = 0, 0, id) AS inventory_id"
    )


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_reports_run_in_jvm_within_shuffle_budget(large_tables, sample, plan, name):
    plan_text = plan(QUERIES[name](large_tables, sample))
    assert plan_text.count("Exchange") <= SHUFFLE_BUDGETS[name]
    assert not any(
        operator in plan_text for operator in ("Broadcast", "Cartesian", "Python")
    )


@pytest.mark.parametrize(
    "name", ["profile_staging", "profile_columns", "approx_distinct_profile"]
)
def test_profile_scans_table_once(spark, sample, plan, name):
    assert plan(QUERIES[name](spark, sample)).count("FileScan") == 1


def test_quality_reports_scan_staging_once(spark, sample, plan):
    orders = clean_orders(read_table(spark, sample, "staging_customers"))
    for report in (
        quality.quality_log(orders, NOW),
        QUERIES["fill_rates"](spark, sample),
    ):
        assert plan(report, "formatted").count("staging_customers.parquet") == 1


def test_stemmed_search_has_no_joins_or_shuffles(large_tables, sample, plan):
    plan_text = plan(QUERIES["film_search_stemmed"](large_tables, sample))
    assert "Join" not in plan_text and "Exchange" not in plan_text


def test_scan_uses_date_predicate_pushdown_and_column_pruning(spark, sample, plan):
    plan_text = plan(QUERIES["rewards_report"](spark, sample), "formatted")
    assert "GreaterThanOrEqual(payment_date,2026-03-01T00:00)" in plan_text
    assert (
        "struct<customer_id:bigint,amount:decimal(5,2),payment_date:timestamp_ntz>"
        in plan_text
    )


def test_load_summary_prunes_name_capitalization(spark, sample, plan):
    assert "upper(" in plan(QUERIES["clean_contact_fields"](spark, sample))
    assert "upper(" not in plan(QUERIES["load_summary"](spark, sample))


def test_filter_computed_evaluates_column_once(spark, plan):
    df = spark.range(4).selectExpr("sqrt(id) AS root")
    filtered_df = filter_computed(df, F.col("root") <= 1)
    assert plan(filtered_df).count("SQRT") == 1 and filtered_df.count() == 2


def test_top_n_applies_partial_limit_before_shuffle(spark, sample, plan):
    assert "row_number(), 10, Partial" in plan(
        QUERIES["top_films_by_category"](spark, sample)
    )


def test_inventory_join_uses_skew_join_for_hot_key(large_tables, skewed, plan):
    inventory = large_tables.range(100).selectExpr(
        "id AS inventory_id", "id film_id", "id store_id"
    )
    joined = join_rental_inventory(skewed, inventory)
    joined.toArrow()
    assert "skew=true" in plan(joined)


def test_join_aggregates_uses_skew_join_for_hot_key(skewed, plan):
    totals = skewed.groupBy("inventory_id").agg(F.count("*").alias("rentals"))
    joined = join_aggregates(skewed, totals, "inventory_id")
    joined.toArrow()
    assert "skew=true" in plan(joined)


def test_matching_does_not_broadcast_agreement_patterns(spark, plan):
    # Synthetic customers with two orders each.
    customers = [
        {"last_name": f"name{n}", "email": f"p{n}@mail.test", "phone": f"555{n:07}"}
        for n in range(100)
    ]
    orders = [order(index, **fields) for index, fields in enumerate(customers * 2)]
    matches = find_probable_matches(
        clean_orders(make_table(spark, STAGING_CUSTOMERS, *orders))
    )
    assert "Broadcast" not in plan(matches)
    assert {row[:2] for row in collect_rows(matches)} == {
        (n, (n + 100) % 200) for n in range(200)
    }
