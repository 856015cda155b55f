"""Entry points that run the rental reports on a directory of Parquet tables."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tidyreel.plans.dates import LAST_QUARTER, RUN_TIME
from tidyreel.plans.rentals import (
    billing,
    catalogue,
    customers,
    directory,
    estimates,
    ratings,
    reports,
    sales,
    stock,
)
from tidyreel.schemas import RENTAL_TABLES
from tidyreel.sources.tables import read_table, read_tables
from tidyreel.sources.warehouse import create_scratch_warehouse

# To earn a reward, a customer's monthly payment count and total must both exceed these thresholds.
REWARD_MIN_PURCHASES = 5
REWARD_MIN_AMOUNT = Decimal("30.00")

_CAST_TABLES = ("film", "film_actor")
_STOCK_TABLES = ("inventory", "rental")
_SALES_TABLES = ("payment", "rental", "inventory")
_BILLING_TABLES = ("rental", "inventory", "film", "payment")


def _load_sales_by_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_by_copy(**read_tables(spark, data_dir, *_SALES_TABLES))


def customer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with their address and status."""
    return directory.customer_list(
        **read_tables(spark, data_dir, "rental_customer", "address")
    )


def staff_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff with their address and store."""
    return directory.staff_list(**read_tables(spark, data_dir, "staff", "address"))


def film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue by film and category, with price and cast."""
    return catalogue.film_list(**read_tables(spark, data_dir, *_CAST_TABLES))


def nicer_but_slower_film_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue by film and category, with consistently capitalised actor names."""
    return catalogue.nicer_but_slower_film_list(
        **read_tables(spark, data_dir, *_CAST_TABLES)
    )


def actor_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each actor's films by category in a single string."""
    return catalogue.actor_info(**read_tables(spark, data_dir, *_CAST_TABLES))


def fulltext_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional term index over film titles and descriptions."""
    return catalogue.film_terms(read_table(spark, data_dir, "film"))


def fulltext_stemmed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each film's English word stems, so that searches match inflected forms."""
    return catalogue.film_stems(read_table(spark, data_dir, "film"))


def film_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("lighthouse", "keeper", "storm"),
    phrase: Sequence[str] = ("lighthouse", "keeper"),
) -> DataFrame:
    """Score films against a keyword search and flag exact phrase matches."""
    return catalogue.film_search(read_table(spark, data_dir, "film"), terms, phrase)


def film_search_stemmed(
    spark: SparkSession, data_dir: str, words: str = "chasing the keepers"
) -> DataFrame:
    """Find films that match all search terms after stemming."""
    return catalogue.film_search_stemmed(read_table(spark, data_dir, "film"), words)


def sales_by_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per film category in descending order."""
    film = read_table(spark, data_dir, "film")
    return sales.sales_by_film_category(_load_sales_by_copy(spark, data_dir), film)


def sales_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per store, with its location and manager."""
    tables = read_tables(spark, data_dir, "staff", "address")
    return sales.sales_by_store(_load_sales_by_copy(spark, data_dir), **tables)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and payers by store and month, with store subtotals and a grand total."""
    return sales.sales_rollup(**read_tables(spark, data_dir, *_SALES_TABLES))


def top_films_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten films by sales in each category."""
    film = read_table(spark, data_dir, "film")
    return sales.top_films_by_category(_load_sales_by_copy(spark, data_dir), film)


def store_offer_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's cumulative stock and sales up to each rating limit."""
    return ratings.store_offer_by_rating(
        **read_tables(spark, data_dir, *_SALES_TABLES, "film")
    )


def inventory_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``in_stock`` flag for each copy."""
    return stock.inventory_in_stock(**read_tables(spark, data_dir, *_STOCK_TABLES))


def inventory_held_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current renter of each copy, if any."""
    return stock.inventory_held_by_customer(
        **read_tables(spark, data_dir, *_STOCK_TABLES)
    )


def film_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available copies per film and store."""
    return stock.film_in_stock(**read_tables(spark, data_dir, *_STOCK_TABLES))


def film_not_in_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checked-out copies with their film and store."""
    return stock.film_not_in_stock(**read_tables(spark, data_dir, *_STOCK_TABLES))


def copies_out_by_day(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2026, 6, 30),
) -> DataFrame:
    """Count each store's checked-out copies at the start of each day."""
    tables = read_tables(spark, data_dir, *_STOCK_TABLES)
    return stock.copies_out_by_day(**tables, first_day=first_day, last_day=last_day)


def film_utilization(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 1, 1),
    end: datetime = RUN_TIME,
) -> DataFrame:
    """Compute the fraction of a period that copies were checked out, per film and store."""
    return stock.film_utilization(
        **read_tables(spark, data_dir, *_STOCK_TABLES), start=start, end=end
    )


def overlapping_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals of the same copy whose intervals overlap."""
    return stock.overlapping_rentals(read_table(spark, data_dir, "rental"))


def get_customer_balance(
    spark: SparkSession, data_dir: str, effective: datetime = LAST_QUARTER
) -> DataFrame:
    """Return each customer's rental fees plus late fees minus payments as of ``effective``."""
    ledger = billing.build_ledger(**read_tables(spark, data_dir, *_BILLING_TABLES))
    accounts = read_table(spark, data_dir, "rental_customer")
    return billing.customer_balances(accounts, ledger, effective)


def balance_at_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's balance at the time of each rental, including that rental's charges."""
    tables = read_tables(spark, data_dir, *_BILLING_TABLES)
    checkouts = tables["rental"].select("rental_id", "customer_id", "rental_date")
    return billing.balances_as_of(checkouts, billing.build_ledger(**tables))


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's month-end statements, with a running balance."""
    ledger = billing.build_ledger(**read_tables(spark, data_dir, *_BILLING_TABLES))
    return billing.monthly_statements(
        read_table(spark, data_dir, "rental_customer"), ledger
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the charges left unpaid after FIFO allocation of each customer's payments."""
    return billing.receivables_aging(
        **read_tables(spark, data_dir, *_BILLING_TABLES), as_of=as_of
    )


def overdue_rentals(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return overdue rentals with contact details, late fee and any replacement charge."""
    tables = read_tables(
        spark, data_dir, *_STOCK_TABLES, "film", "rental_customer", "address"
    )
    return billing.overdue_rentals(**tables, as_of=as_of)


def rewards_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2026, 6, 15),
    min_purchases: int = REWARD_MIN_PURCHASES,
    min_amount: Decimal = REWARD_MIN_AMOUNT,
) -> DataFrame:
    """Return customers whose payment count and total exceed the thresholds in the reward month."""
    accounts, payments = read_tables(
        spark, data_dir, "rental_customer", "payment"
    ).values()
    return billing.rewards_report(accounts, payments, as_of, min_purchases, min_amount)


def rewards_by_month(
    spark: SparkSession,
    data_dir: str,
    min_purchases: int = REWARD_MIN_PURCHASES,
    min_amount: Decimal = REWARD_MIN_AMOUNT,
) -> DataFrame:
    """Return payment totals for each month in which a known customer earned a reward."""
    accounts, payments = read_tables(
        spark, data_dir, "rental_customer", "payment"
    ).values()
    eligible_months = billing.reward_months(payments, min_purchases, min_amount)
    return eligible_months.join(accounts, "customer_id", "left_semi")


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that duplicate a previous payment within one minute."""
    return billing.double_charges(read_table(spark, data_dir, "payment"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first rental month."""
    return customers.cohort_retention(read_table(spark, data_dir, "rental"))


def films_rented_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of films rented in the same checkout."""
    return customers.films_rented_together(
        **read_tables(spark, data_dir, *_STOCK_TABLES)
    )


def approx_rental_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of actual rental duration per category."""
    return estimates.estimate_rental_time_quantiles(
        **read_tables(spark, data_dir, *_STOCK_TABLES, "film")
    )


def approx_active_renters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 30-day distinct renters for each store and day with rentals."""
    return estimates.estimate_active_renters(
        **read_tables(spark, data_dir, *_STOCK_TABLES)
    )


def publish_rental_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register tables and reports as SQL views, write the reports, and return summary metrics."""
    tables = read_tables(spark, data_dir, *RENTAL_TABLES)
    return reports.publish_reports(create_scratch_warehouse(spark), tables)
