"""Match the rental and payment streams to identify rentals not paid at checkout.

Either side can arrive first, and late rows are never dropped. A stream-stream join would need
unbounded state for both streams. Instead, each payment is buffered only until its rental arrives.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.functions.clock import exact_seconds_between
from tidyreel.functions.numbers import money_sum
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import DELETED_COLUMN, Draft, Warehouse
from tidyreel.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    create_table_if_missing,
    publish_batches,
)

CHECKOUT_PAYMENTS = "checkout_payments"
WAITING_PAYMENTS = "waiting_payments"

_TOTALS_SCHEMA = (
    "payments bigint, paid_amount decimal(18,2), first_paid_at timestamp_ntz"
)
_RENTAL_COLUMNS = ("rental_id", "customer_id", "rental_date")

# Including the release in the key lets a batch buffer payments without reading existing rows.
_WAITING_KEY = ("rental_id", "first_paid_at", "release")


def match_checkout_payments(
    rental: DataFrame,
    payment: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    grace_period: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Aggregate each rental's payments from checkout until ``grace_period`` later, inclusive."""
    rental_schema = "rental_id bigint, customer_id bigint, rental_date timestamp_ntz"
    create_table_if_missing(
        warehouse,
        CHECKOUT_PAYMENTS,
        f"{rental_schema}, {_TOTALS_SCHEMA}",
        ["rental_id"],
    )
    create_table_if_missing(
        warehouse,
        WAITING_PAYMENTS,
        f"rental_id bigint, release int, {_TOTALS_SCHEMA}",
        _WAITING_KEY,
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        incoming = materialize(batch)
        new_rentals = incoming.filter("payments IS NULL")
        new_payments = incoming.filter("payments IS NOT NULL").drop(
            "customer_id", "rental_date"
        )

        existing_rentals = draft.look_up(
            CHECKOUT_PAYMENTS, new_payments.select("rental_id")
        )
        rentals = materialize(new_rentals.unionByName(existing_rentals))
        buffered_payments = draft.look_up(
            WAITING_PAYMENTS, new_rentals.select("rental_id")
        )
        payments = new_payments.unionByName(buffered_payments.drop("release"))
        delay_seconds = exact_seconds_between(
            F.col("rental_date"), F.col("first_paid_at")
        )
        on_time_payments = payments.join(
            rentals.select(*_RENTAL_COLUMNS), "rental_id"
        ).filter(delay_seconds.between(0, grace_period.total_seconds()))
        by_rental = rentals.unionByName(on_time_payments).groupBy(*_RENTAL_COLUMNS)
        unmatched_payments = new_payments.join(rentals, "rental_id", "left_anti")
        unmatched_by_key = unmatched_payments.withColumn(
            "release", F.lit(draft.number)
        ).groupBy(*_WAITING_KEY)
        buffer_inserts = unmatched_by_key.agg(
            *_payment_aggregates(), F.lit(False).alias(DELETED_COLUMN)
        )
        changes = {
            CHECKOUT_PAYMENTS: by_rental.agg(
                *_payment_aggregates(), F.min("first_paid_at").alias("first_paid_at")
            ),
            WAITING_PAYMENTS: buffer_inserts.unionByName(
                buffered_payments.withColumn(DELETED_COLUMN, F.lit(True))
            ),
        }
        draft.upsert_all(changes)

    payment_events = payment.selectExpr(
        "rental_id",
        "1L AS payments",
        "amount AS paid_amount",
        "payment_date AS first_paid_at",
    )
    events = rental.select(*_RENTAL_COLUMNS).unionByName(
        payment_events, allowMissingColumns=True
    )
    return publish_batches(events, warehouse, CHECKOUT_PAYMENTS, process_batch, trigger)


def _payment_aggregates() -> list[Column]:
    payment_count = F.zeroifnull(F.sum("payments"))
    return [
        payment_count.alias("payments"),
        money_sum("paid_amount").alias("paid_amount"),
    ]
