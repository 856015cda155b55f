"""Maintain a replica of the customer table from its change data capture (CDC) stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.plans.integrity.changelog import CUSTOMER, is_delete, get_latest_changes
from tidyreel.sources.warehouse import DELETED_COLUMN, Warehouse
from tidyreel.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    upsert_streaming_aggregate,
    seed_table,
)

CUSTOMER_REPLICA = "customer_replica"


def replicate_customers(
    changes: DataFrame,
    rental_customer: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Seed the replica from ``rental_customer`` and apply ``changes``, which may be out of order.

    The state holds each customer's latest change, including deletes, so a late-arriving older
    change cannot overwrite a newer one or restore a deleted customer.
    """
    initial_snapshot = rental_customer.withColumn(
        "last_change_id", F.lit(None).cast("long")
    )
    seed_table(warehouse, CUSTOMER_REPLICA, initial_snapshot, CUSTOMER)
    latest_changes = get_latest_changes(changes).select(
        *rental_customer.columns,
        F.col("change_id").alias("last_change_id"),
        is_delete().alias(DELETED_COLUMN),
    )
    return upsert_streaming_aggregate(
        latest_changes, warehouse, CUSTOMER_REPLICA, CUSTOMER, trigger
    )
