"""Customer analytics: rental activity, cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.functions.clock import to_calendar_date
from tidyreel.functions.numbers import money_sum
from tidyreel.operators.baskets import compute_item_cooccurrence
from tidyreel.plans.rentals.facts import join_rental_inventory

# Composite key shared by all rentals in the same checkout.
CHECKOUT_KEY = ("customer_id", "staff_id", "rental_date")


def customer_activity(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Return ``(customer_id, rentals, last_rental, total_paid)`` for each renter or payer."""
    events = rental.select("customer_id", "rental_date").unionByName(
        payment.select("customer_id", "amount"), allowMissingColumns=True
    )
    return events.groupBy("customer_id").agg(
        F.count("rental_date").alias("rentals"),
        F.max("rental_date").alias("last_rental"),
        money_sum("amount").alias("total_paid"),
    )


def cohort_retention(rental: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first rental month.

    Partitions in both windows have at most one row per calendar month.
    """
    month = F.trunc(to_calendar_date("rental_date"), "month").alias("month")
    active_months = rental.select("customer_id", month).distinct()
    with_cohort = active_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = with_cohort.groupBy("cohort_month", months_since).agg(
        F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": F.col("active_customers") / cohort_size,
        }
    )


def films_rented_together(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return film pairs that co-occur in at least two checkouts, with confidence and lift."""
    pairs = compute_item_cooccurrence(
        join_rental_inventory(rental, inventory), CHECKOUT_KEY, "film_id"
    )
    return pairs.toDF("film_id_a", "film_id_b", "checkouts", "confidence", "lift")
