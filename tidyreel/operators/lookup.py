"""Many-to-one joins.

None of them forces a broadcast. Spark broadcasts a side only when its size is below the session's
threshold; otherwise it shuffles both sides and splits skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with possibly skewed keys to an aggregate with one row per key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Without the rebalance, an aggregate on the join key would run in the join's stage and prevent it.
    """
    return df.join(
        aggregates.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def standardize_lookup(
    df: DataFrame, lookup: DataFrame, join_key: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Left join the ``lookup`` columns named in ``defaults``, adding a ``matched`` flag.

    Unmatched rows get the default values. ``join_key`` must be unique in ``lookup``.
    """
    flagged_lookup = lookup.select(join_key, *defaults, F.lit(True).alias("matched"))
    fill_values = {**defaults, "matched": False}
    return df.join(flagged_lookup, join_key, "left").withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )
