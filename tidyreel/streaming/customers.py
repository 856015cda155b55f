"""Streaming customer import and data quality metrics for staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.functions.logic import all_not_null
from tidyreel.functions.numbers import percent
from tidyreel.operators.filters import filter_computed
from tidyreel.plans.imports.cleansing import (
    CONTACT_KEY,
    clean_orders,
    is_valid,
    standardize_cities,
)
from tidyreel.plans.imports.routing import get_latest_orders, raw_record
from tidyreel.sources.warehouse import DELETED_COLUMN, Warehouse
from tidyreel.streaming.runner import AVAILABLE_NOW, Trigger, upsert_streaming_aggregate

ACCEPTED_CUSTOMERS = "accepted_customers"
HOURLY_QUALITY = "hourly_quality"

_CUSTOMER_FIELDS = (
    "full_name",
    "city",
    "order_date",
    "customer_segment",
    "total_amount",
)


def accept_customers(
    staging: DataFrame,
    city_lookup: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert accepted customers, deduplicated by email and phone using the latest order.

    Deduplication includes invalid orders, so a customer whose latest order is invalid is deleted.
    """
    orders_with_contact = filter_computed(
        clean_orders(staging), all_not_null(CONTACT_KEY)
    )
    orders = standardize_cities(orders_with_contact, city_lookup)
    customers = get_latest_orders(
        orders, *_CUSTOMER_FIELDS, rows_seen=F.count("*")
    ).selectExpr(
        *CONTACT_KEY,
        "staging_id AS source_staging_id",
        *_CUSTOMER_FIELDS,
        "rows_seen",
        f"NOT valid AS {DELETED_COLUMN}",
    )
    return upsert_streaming_aggregate(
        customers, warehouse, ACCEPTED_CUSTOMERS, CONTACT_KEY, trigger
    )


def quarantine_invalid(
    staging: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append invalid rows to Parquet exactly once, with the reject reason and raw row as JSON."""
    invalid = filter_computed(clean_orders(staging), ~is_valid())
    rejected = invalid.select(
        "staging_id",
        F.col("invalid").alias("reject_reason"),
        raw_record().alias("raw_record"),
    )
    writer = rejected.writeStream.option("checkpointLocation", f"{folder}/_checkpoint")
    return writer.trigger(**trigger).start(folder, format="parquet")


def monitor_quality(
    staging: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain total, invalid and valid row counts per hourly tumbling window on ``loaded_at``."""
    by_hour = clean_orders(staging).groupBy(F.window("loaded_at", "1 hour"))
    counts = by_hour.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("email")).alias("invalid_email_count"),
        F.count_if(F.isnull("phone")).alias("invalid_phone_count"),
        F.count_if(is_valid()).alias("valid_count"),
    )
    metrics = counts.select(
        F.col("window.start").alias("hour_start"),
        *counts.columns[1:],
        percent(F.col("valid_count"), F.col("row_count")).alias("valid_percent"),
    )
    return upsert_streaming_aggregate(
        metrics, warehouse, HOURLY_QUALITY, ["hour_start"], trigger
    )
