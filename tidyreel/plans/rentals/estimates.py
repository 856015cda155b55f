"""Approximate rental statistics, for tables too large to sort or deduplicate for every query."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import to_calendar_date, full_seconds_between
from tidyreel.operators.sketches import approx_rolling_distinct
from tidyreel.plans.rentals.catalogue import explode_categories
from tidyreel.plans.rentals.facts import join_rental_inventory, join_rental_films

PERCENTILES = (50, 90, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def estimate_rental_time_quantiles(
    rental: DataFrame, inventory: DataFrame, film: DataFrame
) -> DataFrame:
    """Estimate duration percentiles, in seconds, for the returned rentals in each category."""
    returned_rentals = join_rental_films(
        rental.filter("return_date >= rental_date"), inventory, explode_categories(film)
    )
    duration_seconds = full_seconds_between(F.col("rental_date"), F.col("return_date"))
    quantiles = F.percentile_approx(
        duration_seconds, [pct / 100 for pct in PERCENTILES], _RANK_ACCURACY
    )
    return returned_rentals.groupBy("category").agg(
        F.count("*").alias("rentals"),
        *[
            quantiles[index].alias(f"p{pct}_seconds")
            for index, pct in enumerate(PERCENTILES)
        ],
    )


def estimate_active_renters(
    rental: DataFrame, inventory: DataFrame, days: int = 30
) -> DataFrame:
    """Count each store's rentals over the trailing ``days``, and estimate its distinct renters."""
    store_rentals = join_rental_inventory(rental, inventory).withColumn(
        "activity_date", to_calendar_date("rental_date")
    )
    rolling_counts = approx_rolling_distinct(
        store_rentals, "store_id", "activity_date", "customer_id", days
    )
    return rolling_counts.toDF(
        "store_id", "activity_date", f"rentals_{days}d", "renters_estimate"
    )
