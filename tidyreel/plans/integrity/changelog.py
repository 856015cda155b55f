"""Process the customer change data capture (CDC) log.

Each change is either a delete or a full row image. Changes may be duplicated or arrive out of
order, so they are ordered by timestamp, with the change id as a tiebreaker.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.graph import follow_pointers
from tidyreel.operators.history import build_validity_periods
from tidyreel.operators.slicing import slice_hot_groups
from tidyreel.operators.writes import LAST_UPDATE, apply_changes

CUSTOMER = ("customer_id",)
LOG_ORDER = ("changed_at", "change_id")
TRACKED_COLUMNS = ("store_id", "address_id", "email", "activebool")


def is_delete() -> Column:
    """Return a condition that is true for delete operations."""
    return F.col("op") == "delete"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each customer's latest change, with its timestamp as ``last_update``.

    Also supports streaming DataFrames.
    """
    return keep_latest(changes, CUSTOMER, LOG_ORDER).withColumn(
        LAST_UPDATE, F.col("changed_at")
    )


def get_customers_as_of(
    rental_customer: DataFrame, changes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the customer snapshot after applying all changes up to and including ``as_of``."""
    changes_to_apply = changes.filter(F.col("changed_at") <= timestamp_ntz_lit(as_of))
    return apply_changes(
        rental_customer, get_latest_changes(changes_to_apply), CUSTOMER, is_delete()
    )


def customer_history(rental_customer: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer history.

    Each row covers a period in which the customer existed and its tracked columns were unchanged.
    """
    initial_states = rental_customer.selectExpr(
        *CUSTOMER, *TRACKED_COLUMNS, "true AS present"
    )
    events = changes.select(
        *CUSTOMER,
        *TRACKED_COLUMNS,
        (~is_delete()).alias("present"),
        F.col("changed_at").alias("valid_from"),
        "change_id",
    )
    deduplicated = keep_latest(events, [*CUSTOMER, "valid_from"], ["change_id"]).drop(
        "change_id"
    )
    states = deduplicated.unionByName(initial_states, allowMissingColumns=True)
    slicing = slice_hot_groups(events, CUSTOMER, ["valid_from"])
    return build_validity_periods(states, CUSTOMER, TRACKED_COLUMNS, slicing)


def get_key_change_requests(changes: DataFrame) -> DataFrame:
    """Return ``(old_id, new_id)`` for each account's latest key change request."""
    key_changes = changes.filter("new_customer_id IS NOT NULL").select(
        *CUSTOMER, "new_customer_id", *LOG_ORDER
    )
    return (
        keep_latest(key_changes, CUSTOMER, LOG_ORDER)
        .drop(*LOG_ORDER)
        .toDF("old_id", "new_id")
    )


def resolve_account_merges(changes: DataFrame) -> DataFrame:
    """Resolve chained key changes to each account's final id, which is null if ``circular``."""
    resolved = follow_pointers(get_key_change_requests(changes).toDF("node", "target"))
    return resolved.selectExpr(
        "node AS customer_id",
        "root AS final_customer_id",
        "hops",
        "root IS NULL AS circular",
    )
