"""Track film availability per store from a stream of checkout and return events.

Events may arrive out of order. Between batches, only rentals with one of their two events are kept
in state, so a return that arrives before its checkout never makes a rented copy appear available.
Each batch propagates deltas from rentals to copies to stock levels, touching only affected keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.plans.rentals.stock import FILM_STORE_KEY
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import DELETED_COLUMN, Draft, Warehouse
from tidyreel.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    create_table_if_missing,
    publish_batches,
    seed_table,
)
from tidyreel.tablespec import TableSpec

STOCK_EVENTS = TableSpec(
    "stock_events",
    "rental_id bigint, inventory_id bigint, is_return boolean, event_at timestamp_ntz",
    composite_key=("rental_id", "is_return"),
)

STOCK_LEVELS = "stock_levels"
COPY_LOANS = "copy_loans"
UNPAIRED_RENTALS = "unpaired_rentals"

_RENTAL_KEY = ["rental_id", "inventory_id"]


def track_stock_levels(
    events: DataFrame,
    inventory: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain counts of checkouts, open rentals and available copies per film and store.

    ``events`` follows the `STOCK_EVENTS` schema. Events for copies not in ``inventory`` are ignored.
    """
    initial_levels = (
        inventory.groupBy(*FILM_STORE_KEY)
        .count()
        .selectExpr(
            *FILM_STORE_KEY,
            "count AS copies",
            "0L AS checkouts",
            "0L AS open_rentals",
            "count AS available_copies",
            "CAST(null AS timestamp_ntz) AS last_event_at",
        )
    )
    seed_table(warehouse, STOCK_LEVELS, initial_levels, FILM_STORE_KEY)
    initial_copies = inventory.selectExpr(
        "inventory_id", *FILM_STORE_KEY, "0L AS loans"
    )
    seed_table(warehouse, COPY_LOANS, initial_copies, ["inventory_id"])
    create_table_if_missing(
        warehouse,
        UNPAIRED_RENTALS,
        "rental_id long, inventory_id long, balance long",
        _RENTAL_KEY,
    )

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        deltas = materialize(_compute_rental_deltas(batch))
        rentals = _update_rental_balances(
            deltas, draft.look_up(UNPAIRED_RENTALS, deltas.select(*_RENTAL_KEY))
        )
        existing_copies = draft.look_up(COPY_LOANS, deltas.select("inventory_id"))
        copies = materialize(_update_copy_loans(rentals, existing_copies))
        changes = {
            UNPAIRED_RENTALS: rentals.filter("moved != 0").withColumn(
                DELETED_COLUMN, F.col("balance") == 0
            ),
            COPY_LOANS: copies.filter("opened != 0"),
            STOCK_LEVELS: _update_stock_levels(
                copies, draft.look_up(STOCK_LEVELS, copies.select(*FILM_STORE_KEY))
            ),
        }
        draft.upsert_all(changes)

    return publish_batches(events, warehouse, STOCK_LEVELS, process_batch, trigger)


def _compute_rental_deltas(events: DataFrame) -> DataFrame:
    deltas = events.selectExpr(
        "*", "if(is_return, -1, 1) AS moved", "int(NOT is_return) AS lent"
    )
    return _aggregate_counts(deltas, _RENTAL_KEY, "moved", "lent")


def _update_rental_balances(
    deltas: DataFrame, unpaired_rentals: DataFrame
) -> DataFrame:
    """Apply deltas to each rental's ``balance``: 1 if open, -1 if only its return has arrived."""
    joined = deltas.join(unpaired_rentals, _RENTAL_KEY, "left").fillna(0, "balance")
    open_rentals_delta = F.expr("int(balance + moved > 0) - int(balance > 0)")
    return joined.withColumns(
        {"opened": open_rentals_delta, "balance": F.expr("balance + moved")}
    )


def _update_copy_loans(rentals: DataFrame, copies: DataFrame) -> DataFrame:
    joined = _aggregate_counts(rentals, ["inventory_id"], "opened", "lent").join(
        copies, "inventory_id"
    )
    on_loan_delta = F.expr("int(loans + opened > 0) - int(loans > 0)")
    return joined.withColumns(
        {"left_shelf": on_loan_delta, "loans": F.expr("loans + opened")}
    )


def _update_stock_levels(copies: DataFrame, levels: DataFrame) -> DataFrame:
    joined = _aggregate_counts(
        copies, FILM_STORE_KEY, "opened", "lent", "left_shelf"
    ).join(levels, list(FILM_STORE_KEY))
    return joined.selectExpr(
        *FILM_STORE_KEY,
        "copies",
        "checkouts + lent AS checkouts",
        "open_rentals + opened AS open_rentals",
        "available_copies - left_shelf AS available_copies",
        "greatest(last_event_at, event_at) AS last_event_at",
    )


def _aggregate_counts(
    df: DataFrame, keys: Sequence[str], *count_columns: str
) -> DataFrame:
    sum_exprs = [F.sum(column).alias(column) for column in count_columns]
    return df.groupBy(*keys).agg(*sum_exprs, F.max("event_at").alias("event_at"))
