"""Operators on intervals, defined by ``start`` and ``end`` columns and grouped by one key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.ordered import max_before, running_sum, scan_groups
from tidyreel.operators.slicing import Slicing, slice_hot_groups
from tidyreel.sources.scratch import materialize

# The range join for overlaps uses bins of 2**5 consecutive ranks.
_RUN_BITS = 5


def trim_overlaps(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Trim half-open intervals so that they cover the same points without overlapping."""
    non_empty = intervals.filter("start < end")
    with_max_end = scan_groups(
        non_empty, [key], ["start", id_col], reached=max_before("end")
    )
    trimmed = with_max_end.withColumn("start", F.greatest("start", "reached")).drop(
        "reached"
    )
    return trimmed.filter("start < end")


def merge_nearby(
    intervals: DataFrame,
    key: str,
    max_gap: Column,
    slicing: Slicing | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Merge intervals at most ``max_gap`` apart, computing ``aggregates`` per merged interval.

    See `scan_groups` for ``slicing``.
    """
    order = ["start", "end"]
    slicing = slicing or slice_hot_groups(intervals, [key], order)
    with_max_end = scan_groups(
        intervals, [key], order, slicing, reached=max_before("end")
    )
    starts_island = F.when(F.col("start") <= F.col("reached") + max_gap, 0).otherwise(1)
    flagged = with_max_end.withColumn("opens", starts_island)
    islands = scan_groups(
        flagged, [key], [*order, -F.col("opens")], slicing, run=running_sum("opens")
    )
    merged = islands.groupBy(key, "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    return merged.drop("run")


def find_overlapping_pairs(intervals: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return ``(key, id_a, id_b, start, end)`` for the intersection of every overlapping pair.

    Intervals are half-open, and a null ``end`` is unbounded. With a key's intervals ranked by start,
    the later intervals that overlap a given one form a contiguous range of ranks, up to the last
    that starts before it ends. The cost therefore scales with rows and overlaps, not with all pairs.
    """
    non_empty = intervals.filter("end IS NULL OR end > start").select(
        key, id_col, "start", "end"
    )
    events = non_empty.withColumn("opens", F.explode(F.array(F.lit(1), F.lit(0))))
    events = events.withColumn("at", F.expr("if(opens = 1, start, end)"))
    order = [F.isnull("at"), "at", "opens", id_col]
    open_delta = F.col("opens") * 2 - 1
    running_counts = scan_groups(
        events, [key], order, started=running_sum("opens"), open=running_sum(open_delta)
    )
    ranked = running_counts.groupBy(*non_empty.columns).agg(
        F.min("started").alias("rank"),
        F.max("started").alias("last_partner"),
        F.expr("bool_or(opens = 1 AND open > 1) AS has_earlier_partner"),
    )
    overlapping = materialize(
        ranked.filter("has_earlier_partner OR last_partner > rank")
    )

    bins = F.sequence(
        F.shiftright(F.col("rank") + 1, _RUN_BITS),
        F.shiftright("last_partner", _RUN_BITS),
    )
    earlier = (
        overlapping.filter("last_partner > rank")
        .withColumn("run", F.explode(bins))
        .alias("a")
    )
    later = overlapping.withColumn("run", F.shiftright("rank", _RUN_BITS)).alias("b")
    # Force a sort-merge join: Spark's size estimate ignores the explode and could cause a broadcast.
    pairs = earlier.join(later.hint("merge"), [key, "run"])
    return pairs.filter("b.rank > a.rank AND b.rank <= a.last_partner").selectExpr(
        key,
        f"least(a.{id_col}, b.{id_col}) AS id_a",
        f"greatest(a.{id_col}, b.{id_col}) AS id_b",
        "b.start AS start",
        "least(a.end, b.end) AS end",
    )
