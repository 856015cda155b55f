"""Find rentals and payments that satisfy every constraint but are logically inconsistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import all_matching_labels
from tidyreel.operators.metrics import stack_metrics


def check_consistency(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Return ``(table_name, row_id, problem)`` for each inconsistency.

    Payments with no matching rental cannot be checked here; the foreign key audit reports them.
    """
    invalid_rentals = rental.filter("return_date < rental_date").selectExpr(
        "rental_id AS row_id", "'returned before it was rented' AS problem"
    )
    rental_details = rental.selectExpr(
        "rental_id", "rental_date", "customer_id AS renter_id"
    )
    checks = {
        "paid before the rental": F.col("payment_date") < F.col("rental_date"),
        "paid by someone else": F.col("customer_id") != F.col("renter_id"),
    }
    invalid_payments = payment.join(rental_details, "rental_id").select(
        F.col("payment_id").alias("row_id"),
        F.explode(all_matching_labels(checks)).alias("problem"),
    )
    return stack_metrics(
        {"rental": invalid_rentals, "payment": invalid_payments}, "table_name"
    )
