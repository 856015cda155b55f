"""Test that a small batch does not trigger a full scan or rewrite of a large stored table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import order, session_with_conf
from tidyreel.plans.imports import incremental
from tidyreel.plans.imports.cleansing import built_in_city_lookup
from tidyreel.schemas import INVENTORY, PAYMENT, RENTAL, STAGING_CUSTOMERS
from tidyreel.sources.warehouse import Release, Warehouse
from tidyreel.streaming.jobs import start_stream
from tidyreel.streaming.runner import await_all
from tidyreel.streaming.stock import STOCK_EVENTS

STORED_ROWS = 20_000
UNIQUE_HOUR_EXPR = "timestamp_ntz '2025-01-01' + id * INTERVAL 1 HOUR"

# Each row has a unique rental, inventory item, film and hour. Half of the payments are orphans.
COLUMN_EXPRS = {
    **dict.fromkeys(["rental_id", "inventory_id", "film_id", "staging_id"], "id"),
    **dict.fromkeys(["rental_date", "payment_date", "event_at"], UNIQUE_HOUR_EXPR),
    "store_id": "id % 20",
    "customer_id": "7",
    "amount": "1",
    "is_return": "false",
    "email_raw": "id || '@mail.test'",
}


@pytest.fixture
def paged(spark):
    """Return a session with small Parquet pages to mimic the page-to-table size ratio at scale."""
    return session_with_conf(spark, {"parquet.page.row.count.limit": "200"})


@pytest.fixture
def scanned(monkeypatch):
    """Return a function that starts recording the Parquet rows scanned per stored-table lookup."""
    last_written = Release.last_written
    scan_counts = []

    def last_written_spy(release, *args, **kwargs):
        df = last_written(release, *args, **kwargs)
        scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
        scan_counts.append(scans.head().execute().count())
        return df

    def start_recording() -> list[int]:
        monkeypatch.setattr(Release, "last_written", last_written_spy)
        return scan_counts

    return start_recording


def generate_rows(session, spec, start: int, stop: int, **overrides: str):
    exprs = (
        {name: repr(value) for name, value in order(0).items()}
        | COLUMN_EXPRS
        | overrides
    )
    columns = [
        F.expr(exprs.get(field.name, "null")).cast(field.dataType)
        for field in spec.schema
    ]
    return (
        session.range(start, stop, numPartitions=2).select(*columns).toDF(*spec.names)
    )


def count_stored_rows(warehouse: Warehouse) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root).rglob("*.parquet")
    )


@pytest.mark.parametrize("job", ["checkouts", "sales", "stock", "visits", "import"])
def test_small_batch_avoids_full_table_scan_and_rewrite(paged, tmp_path, scanned, job):
    warehouse = Warehouse(paged, str(tmp_path / "warehouse"))
    paged.conf.set("spark.sql.parquet.enableVectorizedReader", "false")
    for spec in (RENTAL, INVENTORY):
        generate_rows(paged, spec, 0, 3 * STORED_ROWS).write.parquet(
            f"{tmp_path}/{spec.name}.parquet"
        )

    def ingest_batch(start: int, stop: int) -> None:
        if job == "import":
            staging_df = generate_rows(paged, STAGING_CUSTOMERS, start, stop)
            incremental.merge_load(warehouse, staging_df, built_in_city_lookup(paged))
            return
        for spec, overrides in {
            RENTAL: {},
            STOCK_EVENTS: {},
            PAYMENT: {"rental_id": "2 * id"},
        }.items():
            batch_df = generate_rows(paged, spec, start, stop, **overrides)
            batch_df.write.parquet(f"{tmp_path}/{spec.name}", "append")
        await_all(start_stream(job, str(tmp_path), str(tmp_path), warehouse))

    ingest_batch(0, STORED_ROWS)
    initial_row_count = count_stored_rows(warehouse)
    scan_counts = scanned()
    ingest_batch(STORED_ROWS, STORED_ROWS + 2)
    assert scan_counts and max(scan_counts) < STORED_ROWS / 10
    assert 0 < count_stored_rows(warehouse) - initial_row_count < 20
