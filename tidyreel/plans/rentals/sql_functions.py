"""SQL UDFs for single-key stock, balance and reward lookups.

The functions query views of the set-based reports. Spark inlines them, so a constant argument is
pushed down as a scan filter, and calling one for every row of a table is planned as a join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidyreel.plans.rentals import billing, stock
from tidyreel.plans.rentals.reports import register_views
from tidyreel.schemas import RENTAL_TABLES

_FUNCTION_DEFINITIONS = (
    """inventory_in_stock(copy_id bigint) RETURNS boolean
    RETURN SELECT count_if(NOT in_stock) = 0 FROM copy_stock WHERE inventory_id = copy_id""",
    """inventory_held_by_customer(copy_id bigint) RETURNS bigint
    RETURN SELECT max(customer_id) FROM copy_holders WHERE inventory_id = copy_id""",
    """film_in_stock(film bigint, store bigint) RETURNS TABLE
    RETURN SELECT inventory_id FROM copy_stock
    WHERE film_id = film AND store_id = store AND in_stock""",
    """film_not_in_stock(film bigint, store bigint) RETURNS TABLE
    RETURN SELECT inventory_id FROM copy_stock
    WHERE film_id = film AND store_id = store AND NOT in_stock""",
    """get_customer_balance(account bigint, effective timestamp_ntz) RETURNS decimal(18,2)
    RETURN SELECT zeroifnull(sum(coalesce(rental_fee + late_fee, -paid))) FROM customer_ledger
    WHERE customer_id = account AND booked_at <= effective""",
    f"""rewards_report(min_purchases int, min_amount decimal(18,2), as_of date DEFAULT NULL)
    RETURNS TABLE
    RETURN SELECT accounts.* FROM rental_customer AS accounts
    JOIN monthly_payments USING (customer_id)
    WHERE
        month_end = last_day(add_months(ifnull(as_of, current_date), -{billing.REWARD_MONTHS_BACK}))
        AND if(
            min_purchases = 0 OR min_amount = 0,
            raise_error('{billing.ZERO_MINIMUM_MESSAGE}'),
            purchases > min_purchases AND amount > min_amount
        )""",
)


def register_sql(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register ``tables`` as temporary views for ``spark.sql``.

    If all rental tables are present, also register the standard reports and SQL functions.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    if RENTAL_TABLES.keys() <= tables.keys():
        register_views(tables)
        _register_functions(spark, tables)


def _register_functions(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    rental = tables["rental"]
    inventory = tables["inventory"]
    payment = tables["payment"]
    helper_views = {
        "copy_stock": stock.with_stock_flag(inventory, rental),
        "copy_holders": stock.get_current_renters(rental),
        "customer_ledger": billing.build_ledger(
            rental, inventory, tables["film"], payment
        ),
        "monthly_payments": billing.monthly_payments(payment),
    }
    for name, df in helper_views.items():
        df.createOrReplaceTempView(name)
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
