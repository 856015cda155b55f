"""The incremental customer import, which produces the same result as a full rebuild.

The accepted table is keyed by email and phone. When a contact's latest order is invalid, it is
stored as a tombstone. The tombstone keeps its order date, so it still supersedes older,
late-arriving orders.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.functions.logic import all_not_null
from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.reconcile import fingerprint_tables
from tidyreel.plans.imports.cleansing import (
    CONTACT_KEY,
    DUPLICATE_REASON,
    RECENCY_ORDER,
    clean_orders,
    is_valid,
    standardize_cities,
)
from tidyreel.plans.imports.routing import CANDIDATE_FIELDS, raw_record
from tidyreel.sources.scratch import materialize, scratch_scope
from tidyreel.sources.warehouse import DELETED_COLUMN, Draft, Warehouse

ACCEPTED = "accepted_orders"
REJECTED = "rejected_orders"


def merge_load(warehouse: Warehouse, staging: DataFrame, cities: DataFrame) -> bool:
    """Merge one load of staged rows into the accepted and rejected tables.

    Only the load's rows are cleaned, and only its contacts are shuffled and written. Loads are
    identified by a content fingerprint: if the same rows were already merged, this is a no-op and
    returns False.
    """
    load_key = f"load: {fingerprint_tables(staging)}"
    if warehouse.current().has_finished(load_key):
        return False

    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        _merge_orders(draft, materialize(_prepare_orders(staging, cities)))
        draft.finish(load_key)
    return True


def backfill(
    warehouse: Warehouse,
    staging: DataFrame,
    cities: DataFrame,
    cutoffs: Sequence[datetime],
) -> None:
    """Merge a staging table as one load per ``loaded_at`` interval, resuming if interrupted.

    The final load contains rows at or after the last cutoff and rows with a null ``loaded_at``.
    """
    remaining = staging
    for cutoff in sorted(cutoffs):
        is_before_cutoff = F.col("loaded_at") < timestamp_ntz_lit(cutoff)
        merge_load(warehouse, remaining.filter(is_before_cutoff), cities)
        remaining = staging.filter(~is_before_cutoff | F.isnull("loaded_at"))
    merge_load(warehouse, remaining, cities)


def read_order_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return one row per merged order: accepted with its city, or rejected with its reason."""
    release = warehouse.current()
    accepted = release.read(ACCEPTED).selectExpr(
        "staging_id", *CONTACT_KEY, "true AS accepted", "city"
    )
    rejected = release.read(REJECTED).selectExpr(
        "staging_id", *CONTACT_KEY, "false AS accepted", "reject_reason"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _prepare_orders(staging: DataFrame, cities: DataFrame) -> DataFrame:
    orders = standardize_cities(clean_orders(staging), cities)
    raw = raw_record().alias("raw_record")
    return orders.select(*CANDIDATE_FIELDS, "total_amount", "invalid", raw)


def _merge_orders(draft: Draft, orders: DataFrame) -> None:
    """Upsert the latest new or stored order per contact, and reject invalid or superseded ones."""
    draft.declare(ACCEPTED, orders.schema, CONTACT_KEY)
    candidates = orders
    if draft.folders(ACCEPTED):
        existing_orders = draft.last_written(
            ACCEPTED, matching=orders.select(*CONTACT_KEY)
        ).drop(DELETED_COLUMN)
        candidates = orders.unionByName(materialize(existing_orders))
    latest_orders = keep_latest(
        candidates.filter(all_not_null(CONTACT_KEY)), CONTACT_KEY, RECENCY_ORDER
    )
    latest_orders = draft.upsert(
        ACCEPTED, latest_orders.withColumn(DELETED_COLUMN, ~is_valid())
    )

    # An order redelivered from an earlier load appears twice in the candidates, hence distinct().
    superseded = candidates.filter(is_valid()).join(
        latest_orders, "staging_id", "left_anti"
    )
    rejected = _build_rejections(orders.filter(~is_valid())).union(
        _build_rejections(superseded).distinct()
    )
    draft.declare(REJECTED, rejected.schema, ["staging_id"])
    draft.upsert(REJECTED, rejected)


def _build_rejections(orders: DataFrame) -> DataFrame:
    reason = F.coalesce("invalid", F.lit(DUPLICATE_REASON))
    return orders.select(
        "staging_id", *CONTACT_KEY, reason.alias("reject_reason"), "raw_record"
    )
