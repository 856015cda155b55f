"""Ranking, removing and counting duplicate rows by key. Null keys compare equal throughout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.ordered import row_number, scan_groups
from tidyreel.operators.slicing import Slicing


def rank_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add a 1-based row number ``rn`` per key, sorted by ``order_by`` descending, nulls last."""
    return scan_groups(df, keys, order_by, slicing, rn=row_number(backward=True))


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate to the row `rank_duplicates` ranks first, adding any per-key ``aggregates``.

    Partial aggregation leaves one row per key and task before the shuffle, so skewed keys are safe.
    """
    value_cols = [column for column in df.columns if column not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    return latest_df.select(
        *[column if column in keys else f"_latest.{column}" for column in df.columns],
        *aggregates,
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_col: str = "duplicate_count"
) -> DataFrame:
    """Return each key that occurs more than once, with its row count."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def count_excess_duplicates(keys: Sequence[str]) -> Column:
    """Return an aggregate counting the rows that deduplicating on ``keys`` would remove."""
    return F.count("*") - F.count_distinct(F.struct(*keys))
