"""Streaming tests that stop and restart each query between input batches. All data is synthetic."""

import os
import time
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import NOW, VALID_ORDER, assert_rows, order, make_table
from tidyreel.plans.imports import etl
from tidyreel.plans.imports.cleansing import built_in_city_lookup
from tidyreel.schemas import (
    CUSTOMER_CHANGES,
    INVENTORY,
    PAYMENT,
    RENTAL,
    RENTAL_CUSTOMER,
    STAGING_CUSTOMERS,
)
from tidyreel.sources.folders import Folder
from tidyreel.streaming import (
    checkouts,
    customers,
    ingest,
    replica,
    sales,
    stock,
    visits,
)
from tidyreel.streaming.jobs import STREAMS, start_stream
from tidyreel.streaming.runner import await_all, read_parquet_stream
from tidyreel.streaming.stock import STOCK_EVENTS
from tidyreel.tablespec import TableSpec


def at_minute(minute: float):
    return NOW + timedelta(minutes=minute)


def make_payment(rental_id: int, minute: float) -> dict:
    return {
        "rental_id": rental_id,
        "amount": Decimal("2.50"),
        "payment_date": at_minute(minute),
    }


class FileStreamFixture:
    """A Parquet input directory for one table and the streaming DataFrame that reads it."""

    def __init__(self, spark, tmp_path, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = tmp_path / spec.name
        self.folder.mkdir()
        self.stream = read_parquet_stream(spark, str(self.folder), spec.schema)

    def deliver(self, *rows: dict) -> None:
        make_table(self.spark, self.spec, *rows).coalesce(1).write.parquet(
            str(self.folder), "append"
        )


def test_csv_files_are_staged_exactly_once_regardless_of_age(tmp_path, warehouse):
    input_dir = tmp_path / "incoming"
    input_dir.mkdir()
    csv_files = {
        "b.csv": f'header\n{VALID_ORDER}\n\n"",,,,,,,,,,x\n',
        "a.csv": "header\n",
    }
    for name, text in csv_files.items():
        (input_dir / name).write_text(text)
        if name == "a.csv":
            one_year_ago = time.time() - 365 * 86_400
            os.utime(input_dir / name, (one_year_ago, one_year_ago))
        ingest.ingest_csv(str(input_dir), warehouse).awaitTermination()
    report_df = ingest.build_ingestion_report(warehouse).drop("file_id")
    assert_rows(report_df, [("a.csv", 0, 0, 0), ("b.csv", 2, 1, 9)])
    assert_rows(
        warehouse.read(etl.STAGING).select("staging_id", "line_no"), [(1, 2), (2, 4)]
    )


def test_newer_invalid_order_removes_accepted_customer(spark, tmp_path, warehouse):
    staging = FileStreamFixture(spark, tmp_path, STAGING_CUSTOMERS)
    city_lookup_df = built_in_city_lookup(spark)
    quarantine_path = str(tmp_path / "quarantine")
    steps = [
        ([order(1), order(2, email=None)], [(1, 1)]),
        ([order(3, age="200", order_date="2026-02-01"), order(4)], []),
        ([order(5, order_date="2026-03-01")], [(5, 4)]),
    ]
    for rows, expected in steps:
        staging.deliver(*rows)
        customers.accept_customers(
            staging.stream, city_lookup_df, warehouse
        ).awaitTermination()
        customers.quarantine_invalid(staging.stream, quarantine_path).awaitTermination()
        accepted_df = warehouse.read(customers.ACCEPTED_CUSTOMERS)
        assert_rows(accepted_df.select("source_staging_id", "rows_seen"), expected)
    assert_rows(
        spark.read.parquet(quarantine_path).drop("raw_record"),
        [(2, "Gecersiz veya eksik e-posta"), (3, "Gecersiz yas")],
    )


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_after_crash_during_publish(
    spark, tmp_path, warehouse, monkeypatch, published
):
    staging = FileStreamFixture(spark, tmp_path, STAGING_CUSTOMERS)
    original_add_text = Folder.add_text

    def failing_add_text(folder, name, text):
        if published:
            original_add_text(folder, name, text)
        raise InterruptedError

    def run_batch(*rows):
        staging.deliver(*rows)
        customers.monitor_quality(staging.stream, warehouse).awaitTermination()

    run_batch(order(1) | {"loaded_at": at_minute(59)}, order(2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "add_text", failing_add_text)
        run_batch(order(3, phone="") | {"loaded_at": at_minute(0)})
    run_batch(order(4) | {"loaded_at": at_minute(30)})
    assert_rows(
        warehouse.read(customers.HOURLY_QUALITY), [(NOW, 3, 0, 1, 2, Decimal("66.67"))]
    )


def test_late_payment_updates_its_event_time_windows(spark, tmp_path, warehouse):
    payments = FileStreamFixture(spark, tmp_path, PAYMENT)
    rental_df = make_table(spark, RENTAL, {"rental_id": 1, "inventory_id": 5})
    inventory_df = make_table(spark, INVENTORY, {"inventory_id": 5, "store_id": 9})
    for rows in ([make_payment(1, 0), make_payment(404, 0)], [make_payment(1, -1)]):
        payments.deliver(*rows)
        query = sales.track_store_sales(
            payments.stream, rental_df, inventory_df, warehouse, period_days=2
        )
        query.awaitTermination()
    assert_rows(
        warehouse.read(sales.STORE_SALES).select("period_start", "payments"),
        [
            (NOW.date() - timedelta(days_ago), count)
            for days_ago, count in enumerate([1, 2, 1])
        ],
    )


def test_late_change_does_not_override_newer_update_or_delete(
    spark, tmp_path, warehouse
):
    def make_change(change_id, customer_id, op):
        key = {
            "change_id": change_id,
            "changed_at": at_minute(change_id),
            "customer_id": customer_id,
        }
        return {**key, "op": op}

    changes = FileStreamFixture(spark, tmp_path, CUSTOMER_CHANGES)
    base_df = make_table(
        spark, RENTAL_CUSTOMER, *({"customer_id": key} for key in (1, 2, 3))
    )
    newer_changes = [make_change(8, 1, "delete"), make_change(9, 2, "update")]
    for rows in (
        newer_changes,
        [
            make_change(1, 1, "update"),
            make_change(2, 2, "delete"),
            make_change(3, 4, "insert"),
        ],
    ):
        changes.deliver(*rows, *rows)
        replica.replicate_customers(
            changes.stream, base_df, warehouse
        ).awaitTermination()
    replica_df = warehouse.read(replica.CUSTOMER_REPLICA).select(
        "customer_id", "last_change_id"
    )
    assert_rows(replica_df, [(2, 9), (3, None), (4, 3)])


def test_payments_are_buffered_until_rental_arrives_then_evicted(
    spark, tmp_path, warehouse
):
    rentals = FileStreamFixture(spark, tmp_path, RENTAL)
    payments = FileStreamFixture(spark, tmp_path, PAYMENT)
    steps = [
        (
            payments,
            [make_payment(1, 60), make_payment(1, 60.001), make_payment(404, 0)],
        ),
        (
            rentals,
            [
                {"rental_id": key, "customer_id": 7, "rental_date": NOW}
                for key in (1, 2)
            ],
        ),
        (payments, [make_payment(1, 0), make_payment(2, -1)]),
    ]
    for source, rows in steps:
        source.deliver(*rows)
        checkouts.match_checkout_payments(
            rentals.stream, payments.stream, warehouse
        ).awaitTermination()
    assert_rows(
        warehouse.read(checkouts.CHECKOUT_PAYMENTS).drop("rental_date"),
        [(1, 7, 2, Decimal("5.00"), NOW), (2, 7, 0, Decimal("0.00"), None)],
    )
    assert_rows(
        warehouse.read(checkouts.WAITING_PAYMENTS).select("rental_id"), [(404,)]
    )


def test_out_of_order_return_does_not_mark_rented_copy_in_stock(
    spark, tmp_path, warehouse
):
    events = FileStreamFixture(spark, tmp_path, STOCK_EVENTS)
    inventory_rows = [
        {"inventory_id": key, "film_id": 1, "store_id": 1} for key in (5, 6)
    ]
    inventory_df = make_table(spark, INVENTORY, *inventory_rows)
    steps = [
        (
            [(1, 5, True, at_minute(2)), (2, 5, False, at_minute(3))],
            (1, 1, 1, at_minute(3)),
        ),
        (
            [(1, 5, False, at_minute(1)), (3, 404, False, at_minute(9))],
            (2, 1, 1, at_minute(3)),
        ),
        ([(2, 5, True, at_minute(4))], (2, 0, 2, at_minute(4))),
    ]
    for rows, expected in steps:
        events.deliver(*(dict(zip(STOCK_EVENTS.names, row)) for row in rows))
        stock.track_stock_levels(
            events.stream, inventory_df, warehouse
        ).awaitTermination()
        assert_rows(warehouse.read(stock.STOCK_LEVELS), [(1, 1, 2, *expected)])


def test_late_rental_merges_two_visit_sessions(spark, tmp_path, warehouse):
    rentals = FileStreamFixture(spark, tmp_path, RENTAL)
    steps = [
        ([0, 0, 60, 90.001], [(0, 0, 2), (60, 60, 1), (90.001, 90.001, 1)]),
        ([30, -30], [(-30, 60, 5), (90.001, 90.001, 1)]),
    ]
    for minutes, expected in steps:
        rentals.deliver(
            *(
                {"customer_id": 7, "rental_date": at_minute(minute)}
                for minute in minutes
            )
        )
        visits.track_visits(rentals.stream, warehouse).awaitTermination()
        assert_rows(
            warehouse.read(visits.CUSTOMER_VISITS).drop(*visits.DAY_RANGE_COLUMNS),
            [
                (7, at_minute(start), at_minute(end), count)
                for start, end, count in expected
            ],
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_publishes_empty_tables_before_first_batch(
    empty, tmp_path, warehouse, name
):
    for spec in (CUSTOMER_CHANGES, PAYMENT, RENTAL, STAGING_CUSTOMERS, STOCK_EVENTS):
        (tmp_path / spec.name).mkdir()
    await_all(start_stream(name, str(tmp_path), empty, warehouse))
    tables = warehouse.current().table_names()
    assert tables and all(warehouse.read(table).isEmpty() for table in tables)
