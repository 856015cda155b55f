"""Compute sliding-window sales totals per store from a payment stream.

Spark disables adaptive query execution in stateful streams, so a join there would shuffle all
rentals on every batch and send a skewed rental key to a single task. Instead, each batch is
pre-aggregated before the join, and the stored totals serve as the state. The rental-to-store
mapping is built once, on the first run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.functions.clock import to_calendar_date
from tidyreel.functions.numbers import money_sum
from tidyreel.plans.rentals.facts import map_rentals_to_stores
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import Draft, Warehouse
from tidyreel.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    create_table_if_missing,
    publish_batches,
    seed_table,
)

STORE_SALES = "store_sales"
RENTAL_STORES = "rental_stores"

_STORE_SALES_SCHEMA = (
    "store_id bigint, period_start date, payments bigint, total_sales decimal(18,2)"
)
_STORE_PERIOD_KEY = ("period_start", "store_id")


def track_store_sales(
    payment: DataFrame,
    rental: DataFrame,
    inventory: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    period_days: int = 7,
) -> StreamingQuery:
    """Maintain payment counts and sales per store over sliding windows that start every midnight.

    ``rental`` and ``inventory`` are static tables. A late payment updates the windows it falls in.
    """
    create_table_if_missing(
        warehouse, STORE_SALES, _STORE_SALES_SCHEMA, _STORE_PERIOD_KEY
    )
    seed_table(
        warehouse,
        RENTAL_STORES,
        map_rentals_to_stores(rental, inventory),
        ["rental_id"],
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        rental_sales = materialize(_aggregate_sales(batch, "rental_id", "day"))
        rental_stores = draft.look_up(RENTAL_STORES, rental_sales.select("rental_id"))
        daily_sales = materialize(
            _aggregate_sales(
                rental_sales.join(rental_stores, "rental_id"), "store_id", "day"
            )
        )
        period_starts = F.sequence(F.date_sub("day", period_days - 1), "day")
        sales_deltas = daily_sales.withColumn(
            "period_start", F.explode(period_starts)
        ).drop("day")
        existing_sales = draft.look_up(
            STORE_SALES, sales_deltas.select(*_STORE_PERIOD_KEY)
        )
        draft.upsert(
            STORE_SALES,
            _aggregate_sales(
                sales_deltas.unionByName(existing_sales), *_STORE_PERIOD_KEY
            ),
        )

    payment_events = payment.select(
        "rental_id",
        to_calendar_date("payment_date").alias("day"),
        F.lit(1).alias("payments"),
        F.col("amount").alias("total_sales"),
    )
    return publish_batches(
        payment_events, warehouse, STORE_SALES, process_batch, trigger
    )


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return sales.groupBy(*keys).agg(
        F.sum("payments").alias("payments"),
        money_sum("total_sales").alias("total_sales"),
    )
