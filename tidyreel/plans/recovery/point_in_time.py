"""Point-in-time recovery: replay the change log onto a snapshot up to just before an incident."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import (
    EPOCH,
    exact_seconds_between,
    truncate_to_minute,
    timestamp_ntz_lit,
    full_seconds_between,
)
from tidyreel.operators.intervals import merge_nearby
from tidyreel.operators.slicing import UNSLICED
from tidyreel.plans.integrity.changelog import is_delete, get_customers_as_of
from tidyreel.schemas import RENTAL_CUSTOMER
from tidyreel.sources.scratch import materialize
from tidyreel.sources.warehouse import Warehouse

# A mass delete exceeds both this customer count and this multiple of the baseline change rate.
MASS_DELETE_CUSTOMERS = 5
MASS_DELETE_RATE_FACTOR = 10

# The gap that ends a burst is the baseline interval between changes, clamped to this range (seconds).
SHORTEST_PAUSE, LONGEST_PAUSE = 2, 30


def find_mass_deletes(changes: DataFrame) -> DataFrame:
    """Return ``(first_delete, last_delete, deleted_customers, recover_to)`` for each mass delete.

    The baseline rate counts only non-delete changes, so a burst of deletes cannot inflate it.
    ``recover_to`` is one microsecond before the first delete.
    """
    baseline_rate = _non_delete_changes_per_second(changes)
    deletes = changes.filter(is_delete())
    burst_deletes = _join_periods(
        deletes, _find_delete_bursts(deletes, baseline_rate), "inner"
    )
    burst_counts = burst_deletes.groupBy("first_delete", "last_delete").agg(
        F.count_distinct("customer_id").alias("deleted_customers")
    )
    seconds = F.greatest(
        exact_seconds_between(F.col("first_delete"), F.col("last_delete")), F.lit(1)
    )
    threshold = F.greatest(
        seconds * (baseline_rate * MASS_DELETE_RATE_FACTOR),
        F.lit(MASS_DELETE_CUSTOMERS),
    )
    mass_deletes = burst_counts.filter(F.col("deleted_customers") > threshold)
    return mass_deletes.withColumn(
        "recover_to", F.expr("first_delete - INTERVAL 1 MICROSECOND")
    )


def exclude_mass_deletes(changes: DataFrame) -> DataFrame:
    """Return the change log without the deletes in the bursts detected by `find_mass_deletes`.

    Replaying the result undoes the mass deletes and preserves later changes, which would be lost
    by recovering to an earlier time.
    """
    return _join_periods(changes, find_mass_deletes(changes), "left_anti")


def recover_customers(
    snapshot: DataFrame,
    changes: DataFrame,
    target_time: datetime,
    destination: Warehouse,
) -> DataFrame:
    """Publish the customer table as of ``target_time`` to ``destination`` and return it.

    The snapshot and change log are not modified, so recovery can be rerun with another target time.
    """
    with destination.publish() as draft:
        draft.marks["recovered_to"] = target_time.isoformat()
        return draft.replace(
            RENTAL_CUSTOMER.name, get_customers_as_of(snapshot, changes, target_time)
        )


def _non_delete_changes_per_second(changes: DataFrame) -> float:
    non_delete_count = F.count_distinct(F.when(~is_delete(), F.col("change_id")))
    time_span = exact_seconds_between(F.min("changed_at"), F.max("changed_at"))
    count, seconds = changes.agg(non_delete_count, time_span).first()
    return count / max(float(seconds or 0), 1)


def _find_delete_bursts(deletes: DataFrame, baseline_rate: float) -> DataFrame:
    """Merge the two-second sliding windows whose delete rate exceeds ``baseline_rate``.

    The windows overlap, so a burst's first few deletes share a window with the many that follow.
    There is at most one window per second of event time, regardless of the log's size.
    """
    epoch_second = full_seconds_between(timestamp_ntz_lit(EPOCH), F.col("changed_at"))
    windowed = deletes.withColumn(
        "stretch", F.explode(F.array(epoch_second - 1, epoch_second))
    )
    window_stats = windowed.groupBy("op", "stretch").agg(
        F.min("changed_at").alias("start"),
        F.max("changed_at").alias("end"),
        F.count_distinct("change_id").alias("deletes"),
    )
    gap_seconds = max(SHORTEST_PAUSE, round(1 / max(baseline_rate, 1 / LONGEST_PAUSE)))
    burst_windows = window_stats.filter(F.col("deletes") > 2 * baseline_rate)
    bursts = merge_nearby(
        burst_windows, "op", F.expr(f"INTERVAL {gap_seconds} SECONDS"), UNSLICED
    )
    return bursts.selectExpr("start AS first_delete", "end AS last_delete")


def _join_periods(changes: DataFrame, periods: DataFrame, how: str) -> DataFrame:
    """Range-join deletes to the periods containing them, using one-minute bins as the join key."""
    first_minute = truncate_to_minute("first_delete")
    max_offset = F.floor(
        full_seconds_between(first_minute, F.col("last_delete")) / 60
    ).cast("int")
    exploded = periods.withColumn("step", F.explode(F.sequence(F.lit(0), max_offset)))
    # Materialize the bins so Spark knows their size and can broadcast them without shuffling the log.
    bins = materialize(
        exploded.withColumn("minute", first_minute + F.make_dt_interval(mins="step"))
    )
    is_delete_in_period = (
        F.expr("changed_at BETWEEN first_delete AND last_delete") & is_delete()
    )
    return changes.join(
        bins,
        (truncate_to_minute("changed_at") == F.col("minute")) & is_delete_in_period,
        how,
    )
