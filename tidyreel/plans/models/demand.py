"""Forecast each store's daily rentals as its recent level times chain-wide weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import to_calendar_date
from tidyreel.plans.rentals.facts import join_rental_inventory
from tidyreel.sources.scratch import materialize

# Exponential decay factor: the weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.75


def forecast_store_demand(
    rental: DataFrame, inventory: DataFrame, first_day: date, days: int = 28
) -> DataFrame:
    """Return ``forecast`` and ``actual`` rentals per store for ``days`` days from ``first_day``.

    The forecast uses only rentals before ``first_day``, and is zero for stores with no history.
    """
    daily_rentals = materialize(
        join_rental_inventory(rental, inventory)
        .groupBy("store_id", to_calendar_date("rental_date").alias("day"))
        .agg(F.count("*").alias("actual"))
    )
    start, end = (F.lit(day) for day in (first_day, first_day + timedelta(days - 1)))
    weeks_back = F.floor((F.datediff(start, "day") - 1) / 7)
    history = daily_rentals.filter(F.col("day") < start).withColumn(
        "weight", WEEKLY_DECAY**weeks_back
    )

    # Sum the weights of all weeks since the store's first rental, including weeks with no rentals.
    total_weight = (1 - F.min("weight") * WEEKLY_DECAY) / (1 - WEEKLY_DECAY)
    levels = history.groupBy("store_id").agg(
        (F.sum(F.col("actual") * F.col("weight")) / total_weight).alias("per_week")
    )
    by_weekday = dict(history.groupBy(F.weekday("day")).agg(F.sum("actual")).collect())
    seasonality = [
        by_weekday.get(day, 0) / max(sum(by_weekday.values()), 1) for day in range(7)
    ]

    stores = inventory.select("store_id").distinct().join(levels, "store_id", "left")
    forecast = F.round(
        F.col("per_week") * F.get(F.lit(seasonality), F.weekday("day")), 6
    )
    return (
        stores.withColumn("day", F.explode(F.sequence(start, end)))
        .join(
            daily_rentals.filter(F.col("day").between(start, end)),
            ["store_id", "day"],
            "left",
        )
        .select(
            "store_id",
            F.col("day").alias("forecast_date"),
            forecast.alias("forecast"),
            "actual",
        )
        .fillna(0, ["forecast", "actual"])
    )
