"""Sessionize a rental stream into customer visits separated by inactivity gaps.

Spark's session windows require a watermark and drop late data. Here the stored visits serve as the
state, so an arbitrarily late rental can extend a visit or merge two. Each batch reads only the
visits that overlap its rentals' date ranges, padded by the session gap.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.functions.clock import EPOCH, exact_seconds_between, timestamp_ntz_lit
from tidyreel.operators.filters import build_overlap_filter
from tidyreel.operators.intervals import merge_nearby
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import DELETED_COLUMN, Draft, Warehouse
from tidyreel.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    create_table_if_missing,
    publish_batches,
)

CUSTOMER_VISITS = "customer_visits"

# Data skipping works on dates but not on timestamp_ntz, so each visit also stores its date range.
DAY_RANGE_COLUMNS = ("first_day", "last_day")

_VISITS_SCHEMA = """customer_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz,
    rentals bigint, first_day date, last_day date"""
_INTERVAL_RENAMES = {"visit_start": "start", "visit_end": "end"}


def track_visits(
    rental: DataFrame,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    session_gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain one row per visit: a customer's consecutive rentals at most ``session_gap`` apart."""
    create_table_if_missing(
        warehouse, CUSTOMER_VISITS, _VISITS_SCHEMA, ["visit_start", "customer_id"]
    )
    gap_seconds = int(session_gap.total_seconds())
    gap_interval = F.expr(f"INTERVAL {gap_seconds} SECONDS")

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        new_intervals = materialize(_aggregate_by_time_bucket(batch, gap_seconds))
        lookup_bounds = [
            F.col("start"),
            F.col("start") - gap_interval,
            F.col("end") + gap_interval,
        ]
        date_ranges = new_intervals.select(
            [bound.cast("date") for bound in lookup_bounds]
        )
        candidate_visits = draft.look_up(
            CUSTOMER_VISITS,
            new_intervals.select("customer_id"),
            build_overlap_filter(date_ranges, *DAY_RANGE_COLUMNS),
        )
        existing_visits = materialize(
            candidate_visits.drop(*DAY_RANGE_COLUMNS).withColumnsRenamed(
                _INTERVAL_RENAMES
            )
        )
        all_intervals = new_intervals.unionByName(existing_visits)
        merged_visits = merge_nearby(
            all_intervals, "customer_id", gap_interval, rentals=F.sum("rentals")
        )
        draft.upsert(CUSTOMER_VISITS, _diff_visits(existing_visits, merged_visits))

    checkouts = rental.select("customer_id", "rental_date")
    return publish_batches(
        checkouts, warehouse, CUSTOMER_VISITS, process_batch, trigger
    )


def _aggregate_by_time_bucket(rental: DataFrame, bucket_seconds: int) -> DataFrame:
    """Aggregate rentals by customer and time bucket; each group always falls within one visit."""
    bucket = F.floor(
        exact_seconds_between(timestamp_ntz_lit(EPOCH), F.col("rental_date"))
        / bucket_seconds
    ).alias("slot")
    bucket_totals = rental.groupBy("customer_id", bucket).agg(
        F.min("rental_date").alias("start"),
        F.max("rental_date").alias("end"),
        F.count("*").alias("rentals"),
    )
    return bucket_totals.drop("slot")


def _diff_visits(existing_visits: DataFrame, merged_visits: DataFrame) -> DataFrame:
    """Return new and updated visits, plus tombstones for the visits merged into them.

    A tombstone retains its visit's end time, so any lookup that matches the visit also matches
    the tombstone.
    """
    previous = existing_visits.withColumnsRenamed(
        {"end": "end_before", "rentals": "rentals_before"}
    )
    changed = merged_visits.join(previous, ["customer_id", "start"], "full").filter(
        "NOT (rentals <=> rentals_before)"
    )
    return changed.selectExpr(
        "customer_id",
        "start AS visit_start",
        "coalesce(end, end_before) AS visit_end",
        "rentals",
        "date(start) AS first_day",
        "date(coalesce(end, end_before)) AS last_day",
        f"rentals IS NULL AS {DELETED_COLUMN}",
    )
