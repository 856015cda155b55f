"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import to_calendar_date
from tidyreel.plans.rentals.customers import customer_activity
from tidyreel.sources.scratch import materialize

FEATURE_COLUMNS = ("rentals", "recency_days", "total_paid")


def cluster_customers(
    rental: DataFrame, payment: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the RFM features and a zero-based ``segment`` for each customer with rentals.

    The features are heavily skewed, so they are log-transformed and standardised before clustering.
    """
    activity = materialize(customer_activity(rental, payment).filter("rentals > 0"))
    last_rental_day = F.unix_date(to_calendar_date("last_rental"))
    as_of_day = activity.agg(F.max(last_rental_day)).first()[0]
    customers = activity.withColumn(
        "recency_days", F.lit(as_of_day).cast("int") - last_rental_day
    )
    customers = customers.select("customer_id", *FEATURE_COLUMNS)
    if as_of_day is None:
        return customers.withColumn("segment", F.lit(0))

    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in FEATURE_COLUMNS
    ]
    stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = customers.withColumn("features", array_to_vector(F.array(*scaled)))
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.005, seed=seed
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
