"""Sales by film, category and store. Totals include refunds and duplicate payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import month_end
from tidyreel.functions.contacts import full_name
from tidyreel.functions.numbers import money_sum
from tidyreel.operators.ranking import top_per_group
from tidyreel.plans.rentals.catalogue import explode_categories
from tidyreel.plans.rentals.facts import map_rentals_to_stores
from tidyreel.sources.scratch import materialize


def sales_by_copy(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return ``total_sales`` for each copy with at least one payment.

    This is the expensive step for reports that take ``copy_sales``. Pre-aggregating makes every
    join one-to-one, which avoids skewed join keys.
    """
    rental_sales = _sum_sales_by(
        payment.withColumnRenamed("amount", "total_sales"), "rental_id"
    )
    copy_sales = _sum_sales_by(rental_sales.join(rental, "rental_id"), "inventory_id")
    return copy_sales.join(inventory.drop("last_update"), "inventory_id")


def sales_by_film_category(copy_sales: DataFrame, film: DataFrame) -> DataFrame:
    """Sum sales per category, highest first. A film counts in full in each of its categories."""
    film_sales = _sum_sales_by(copy_sales, "film_id").join(film, "film_id")
    return _sum_sales_by(explode_categories(film_sales), "category").orderBy(
        F.desc("total_sales")
    )


def sales_by_store(
    copy_sales: DataFrame, staff: DataFrame, address: DataFrame
) -> DataFrame:
    """Sum sales by the store that owns each copy, returning one row per store manager."""
    store_sales = _sum_sales_by(copy_sales, "store_id")
    managers = staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        F.col("managed_store_id").alias("store_id"),
        F.col("store_address_id").alias("address_id"),
        full_name().alias("manager"),
    )
    location = F.concat_ws(",", "city", "country").alias("store")
    return (
        managers.join(address, "address_id")
        .join(store_sales, "store_id")
        .orderBy("country", "city")
        .select("manager_staff_id", "store_id", location, "manager", "total_sales")
    )


def sales_rollup(
    payment: DataFrame, rental: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Roll up payments, exact distinct payers and sales by store and month, store, and overall."""
    store_payments = payment.join(map_rentals_to_stores(rental, inventory), "rental_id")
    # The rollup triples its input rows, so pre-aggregate by store, month and payer.
    by_payer_month = store_payments.groupBy(
        "store_id", month_end("payment_date").alias("month_end"), "customer_id"
    )
    monthly_totals = by_payer_month.agg(
        F.count("*").alias("payments"), F.sum("amount").alias("sales")
    )
    return monthly_totals.rollup("store_id", "month_end").agg(
        F.sum("payments").alias("payments"),
        F.count_distinct("customer_id").alias("payers"),
        money_sum("sales").alias("total_sales"),
    )


def top_films_by_category(
    copy_sales: DataFrame, film: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the ``top_n`` films by sales in each category, with their share of category sales."""
    film_sales = _sum_sales_by(copy_sales, "film_id").join(film, "film_id")
    category_films = materialize(
        explode_categories(film_sales).select(
            "category", "film_id", "title", "total_sales"
        )
    )
    category_sales = _sum_sales_by(category_films, "category").withColumnRenamed(
        "total_sales", "category_sales"
    )
    top_films = top_per_group(
        category_films, ["category"], [-F.col("total_sales"), "film_id"], top_n
    )
    return top_films.join(category_sales, "category").selectExpr(
        "category",
        "place",
        "film_id",
        "title",
        "total_sales",
        "try_divide(double(total_sales), double(category_sales)) AS sales_share",
    )


def _sum_sales_by(sales: DataFrame, key: str) -> DataFrame:
    return sales.groupBy(key).agg(money_sum("total_sales").alias("total_sales"))
