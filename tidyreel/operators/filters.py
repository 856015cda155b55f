"""Filters that avoid recomputing expensive columns and prune scans that need only a few keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampNTZType

# A scan filter lists at most this many ranges, each within one block of 2**14 ids or one day.
_MAX_RANGES = 128
_BLOCK_BITS = 14


def filter_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``where``, without recomputing the columns that ``condition`` references.

    Spark pushes a filter below a projection by inlining the projection's expressions. A generator
    that yields zero or one row gives the same result, but is not pushed down.
    """
    filter_generator = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("_kept", filter_generator).drop("_kept")


def build_key_pruning_filter(batch_df: DataFrame) -> Column:
    """Build a Parquet pushdown predicate matching every value in the batch's first column."""
    key_field = batch_df.schema[0]
    zone = F.col(key_field.name)
    if isinstance(key_field.dataType, IntegralType):
        zone = F.shiftright(zone, _BLOCK_BITS)
    elif isinstance(key_field.dataType, TimestampNTZType):
        zone = zone.cast("date")
    return build_overlap_filter(
        batch_df.select(zone, key_field.name, key_field.name),
        key_field.name,
        key_field.name,
    )


def build_overlap_filter(ranges_df: DataFrame, start_col: str, end_col: str) -> Column:
    """Build a Parquet pushdown predicate matching all rows that overlap a ``(zone, low, high)``.

    The ranges in each zone are merged into one. With too many zones there is little to prune, so
    only the overall lower bound is applied.
    """
    by_zone = ranges_df.toDF("zone", "low", "high").dropna().groupBy("zone")
    bounds_df = by_zone.agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    ).orderBy("low")
    zone_bounds = bounds_df.selectExpr("string(low)", "string(high)").take(_MAX_RANGES)
    data_type = bounds_df.schema["low"].dataType
    if len(zone_bounds) == _MAX_RANGES:
        return F.col(end_col) >= F.lit(zone_bounds[0].low).cast(data_type)
    predicates = [
        (F.col(end_col) >= F.lit(low).cast(data_type))
        & (F.col(start_col) <= F.lit(high).cast(data_type))
        for low, high in zone_bounds
    ]
    return _balanced_or(predicates) if predicates else F.lit(False)


def _balanced_or(predicates: list[Column]) -> Column:
    mid = len(predicates) // 2
    return (
        _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
        if mid
        else predicates[0]
    )
