"""Approximate data profiling that shuffles fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.operators.metrics import compute_metrics

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The size of the frequent-items sketch, and its error bound as a fraction of the row count.
_MAX_TRACKED_ITEMS = 4096
_COUNT_ERROR = 0.001

# Per-partition sketches are merged in two stages: first into this many buckets, then into one.
_MERGE_BUCKETS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a mergeable HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _REGISTER_BITS
    )


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, filled_count, distinct_estimate)``; ``filled_count`` is exact."""

    def summarize_column(name: str) -> Column:
        return F.struct(
            F.count(name).alias("filled"), distinct_sketch(name).alias("sketch")
        )

    partial_aggs = df.groupBy(_merge_bucket()).agg(
        *[summarize_column(name).alias(name) for name in columns]
    )
    profiles = {
        name: F.struct(
            F.zeroifnull(F.sum(f"{name}.filled")).alias("filled_count"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")).alias(
                "distinct_estimate"
            ),
        )
        for name in columns
    }
    return compute_metrics(partial_aggs, profiles, "column_name", "profile").select(
        "column_name", "profile.*"
    )


def approx_frequent(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return ``(column_name, value, count_estimate)`` for each column's frequent values.

    Every value that occurs in more than a ``min_support`` fraction of the rows is returned.
    Values slightly below that threshold may appear as false positives.
    """
    if min_support <= 2 * _COUNT_ERROR:
        raise ValueError(
            f"a share of {min_support} is within the sketch's error; count exactly instead"
        )
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(name), F.lit(_MAX_TRACKED_ITEMS)
        ).alias(name)
        for name in columns
    ]
    partial_aggs = df.groupBy(_merge_bucket()).agg(
        F.count("*").alias("_rows"), *sketches
    )
    merged = (
        partial_aggs.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("rows"),
            F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias(
                "sketch"
            ),
        )
    )
    items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_ITEMS})"))
    return (
        merged.select("column_name", "rows", items)
        .filter(
            F.isnotnull("item")
            & (F.col("count") > F.col("rows") * (min_support - _COUNT_ERROR))
        )
        .selectExpr("column_name", "item AS value", "count AS count_estimate")
    )


def approx_rolling_distinct(
    df: DataFrame, key: str, day: str, value: str, days: int
) -> DataFrame:
    """Return ``(key, day, row_count, distinct_estimate)`` over a trailing window of ``days`` days.

    The window includes the current day. Rows are pre-aggregated to one sketch per key and day, so
    its size is bounded by the number of days.
    """
    daily_sketches = df.groupBy(key, day).agg(
        F.count("*").alias("rows"), distinct_sketch(value).alias("sketch")
    )
    window = Window.partitionBy(key).orderBy(F.unix_date(day)).rangeBetween(1 - days, 0)
    return daily_sketches.select(
        key,
        day,
        F.sum("rows").over(window).alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "distinct_estimate"
        ),
    )


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS
