"""Tests for invariants that must hold regardless of input, partitioning or task retries."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import NOW, assert_matches_sql, assert_rows, collect_rows
from tidyreel.plans.imports import routing
from tidyreel.plans.imports.cleansing import REQUIRED_FIELDS, clean_orders
from tidyreel.plans.rentals import stock
from tidyreel.plans.statements import statement
from tidyreel.sources.scratch import materialize
from tidyreel.sources.tables import read_table, read_tables


def store_with_task_retry(df):
    """Materialize the DataFrame with every task failing partway through its first attempt."""

    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("this task was lost")

    return materialize(df.mapInArrow(fail_first_attempt, df.schema))


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_and_ids_are_stable_across_retries_and_partitioning(
    splitting, awkward, partitions
):
    staging = read_table(splitting, awkward, "staging_customers").repartition(
        partitions
    )
    cities = read_table(splitting, awkward, "dim_city_lookup")
    candidates = store_with_task_retry(routing.build_candidate_table(staging, cities))
    customers = store_with_task_retry(routing.build_customer_table(candidates, NOW))
    assert_matches_sql(candidates, awkward, statement("clean_customer_candidates"))
    assert_matches_sql(customers, awkward, statement("final_customers"))


def test_clean_orders_is_idempotent(spark, awkward):
    fields = REQUIRED_FIELDS
    staging = read_table(spark, awkward, "staging_customers")
    cleaned = clean_orders(staging)
    restaged = cleaned.withColumns(
        {f"{field}_raw": F.col(field).cast("string") for field in fields}
    )
    recleaned = clean_orders(materialize(restaged.select(*staging.columns)))
    assert_rows(
        recleaned.select("staging_id", *fields),
        collect_rows(cleaned.select("staging_id", *fields)),
    )


def test_every_staged_row_is_either_accepted_or_rejected(spark, awkward):
    staging = read_table(spark, awkward, "staging_customers")
    rejected = routing.get_staged_rejections(staging).select("staging_id")
    routed = routing.get_accepted_orders(clean_orders(staging), "staging_id").union(
        rejected
    )
    assert_rows(routed, collect_rows(staging.select("staging_id")))


def test_every_inventory_item_is_either_in_or_out_of_stock(spark, awkward):
    tables = read_tables(spark, awkward, "inventory", "rental")
    in_stock_ids = stock.film_in_stock(**tables).select(F.explode("inventory_ids"))
    inventory_ids = in_stock_ids.union(
        stock.film_not_in_stock(**tables).select("inventory_id")
    )
    assert_rows(inventory_ids, collect_rows(tables["inventory"].select("inventory_id")))
