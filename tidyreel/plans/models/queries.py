"""Entry points for training and applying the models on a directory of Parquet tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tidyreel.plans.dates import LAST_QUARTER
from tidyreel.plans.models import (
    categories,
    demand,
    late_returns,
    recommendations,
    segments,
)
from tidyreel.sources.tables import read_table, read_tables


def predict_late_returns(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Predict the late-return probability of each rental that starts at or after the cutoff."""
    tables = read_tables(spark, data_dir, "rental", "inventory", "film")
    return late_returns.predict_late_returns(**tables, cutoff=cutoff)


def recommend_films(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAST_QUARTER
) -> DataFrame:
    """Recommend ten films per customer, excluding those they rented before the cutoff."""
    tables = read_tables(spark, data_dir, "rental", "inventory")
    return recommendations.recommend_films(**tables, cutoff=cutoff)


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.cluster_customers(
        **read_tables(spark, data_dir, "rental", "payment")
    )


def forecast_store_demand(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 6, 3)
) -> DataFrame:
    """Forecast each store's daily rentals for four weeks, with actuals for comparison."""
    tables = read_tables(spark, data_dir, "rental", "inventory")
    return demand.forecast_store_demand(**tables, first_day=first_day)


def suggest_film_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every film, to fill in missing labels and flag possible errors."""
    return categories.suggest_film_category(read_table(spark, data_dir, "film"))
