"""Named streaming jobs that read Parquet files from landing directories."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidyreel.schemas import CUSTOMER_CHANGES, PAYMENT, RENTAL, STAGING_CUSTOMERS
from tidyreel.sources.tables import read_table
from tidyreel.sources.warehouse import Warehouse
from tidyreel.streaming.checkouts import match_checkout_payments
from tidyreel.streaming.customers import (
    accept_customers,
    monitor_quality,
    quarantine_invalid,
)
from tidyreel.streaming.replica import replicate_customers
from tidyreel.streaming.runner import AVAILABLE_NOW, Trigger, read_parquet_stream
from tidyreel.streaming.sales import track_store_sales
from tidyreel.streaming.stock import STOCK_EVENTS, track_stock_levels
from tidyreel.streaming.visits import track_visits
from tidyreel.tablespec import TableSpec

STREAMS = ("checkouts", "customers", "quality", "replica", "sales", "stock", "visits")


def start_stream(
    name: str,
    landing_dir: str,
    data_dir: str,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Start the queries for a job in `STREAMS`. They must be the only writers while they run.

    Streaming tables are read from ``<landing_dir>/<table>`` and static tables from ``data_dir``.
    """

    def read_stream(spec: TableSpec) -> DataFrame:
        return read_parquet_stream(
            warehouse.spark, f"{landing_dir}/{spec.name}", spec.schema
        )

    read_static = partial(read_table, warehouse.spark, data_dir)
    sink_args = warehouse, trigger
    match name:
        case "checkouts":
            return [
                match_checkout_payments(
                    read_stream(RENTAL), read_stream(PAYMENT), *sink_args
                )
            ]
        case "customers":
            staging = read_stream(STAGING_CUSTOMERS)
            return [
                accept_customers(staging, read_static("dim_city_lookup"), *sink_args),
                quarantine_invalid(staging, f"{warehouse.root}/quarantine", trigger),
            ]
        case "quality":
            return [monitor_quality(read_stream(STAGING_CUSTOMERS), *sink_args)]
        case "replica":
            changes = read_stream(CUSTOMER_CHANGES)
            return [
                replicate_customers(changes, read_static("rental_customer"), *sink_args)
            ]
        case "sales":
            payment = read_stream(PAYMENT)
            return [
                track_store_sales(
                    payment, read_static("rental"), read_static("inventory"), *sink_args
                )
            ]
        case "stock":
            return [
                track_stock_levels(
                    read_stream(STOCK_EVENTS), read_static("inventory"), *sink_args
                )
            ]
        case "visits":
            return [track_visits(read_stream(RENTAL), *sink_args)]
    raise ValueError(f"{name} is none of {', '.join(STREAMS)}")
