"""Predict the probability that a rental is returned late.

The model is logistic with two additive effects: the film's rental duration and the customer. Each
customer effect is estimated with one Newton step from zero under a normal prior, so short histories
shrink towards zero and new customers get the base rate. Fitting takes a single aggregation.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit, full_days_between
from tidyreel.operators.lookup import join_aggregates
from tidyreel.plans.rentals.facts import join_rental_films
from tidyreel.sources.scratch import materialize

# Prior variance of the customer effect, on the log-odds scale.
PUNCTUALITY_VARIANCE = 2.0


def predict_late_returns(
    rental: DataFrame, inventory: DataFrame, film: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on rentals returned before ``cutoff`` and score those that start at or after it.

    ``was_late`` is the actual outcome, null while the rental is open. It is not used for scoring.
    """
    was_late = full_days_between(F.col("rental_date"), F.col("return_date")) > F.col(
        "rental_duration"
    )
    rentals = join_rental_films(rental, inventory, film).withColumn(
        "was_late", was_late
    )
    is_before_cutoff = F.col("rental_date") < timestamp_ntz_lit(cutoff)

    history = materialize(
        rentals.filter(
            is_before_cutoff & (F.col("return_date") < timestamp_ntz_lit(cutoff))
        )
        .groupBy("customer_id", "rental_duration")
        .agg(F.count("*").alias("returned"), F.count_if("was_late").alias("late"))
    )
    base_rates = history.groupBy("rental_duration").agg(
        F.expr("(sum(late) + 1) / (sum(returned) + 2) AS rate")
    )
    gradient = F.expr("sum(late - returned * rate)")
    precision = F.expr("sum(returned * rate * (1 - rate))") + 1 / PUNCTUALITY_VARIANCE
    customer_effects = (
        join_aggregates(history, base_rates, "rental_duration")
        .groupBy("customer_id")
        .agg((gradient / precision).alias("effect"))
    )

    scored = join_aggregates(
        rentals.filter(~is_before_cutoff), base_rates, "rental_duration", "left"
    )
    scored = join_aggregates(scored, customer_effects, "customer_id", "left").fillna(
        {"rate": 0.5, "effect": 0.0}
    )
    return scored.selectExpr(
        "rental_id",
        "round(rate / (rate + (1 - rate) * exp(-effect)), 9) AS late_probability",
        "was_late",
    )
