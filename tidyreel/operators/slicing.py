"""Skew handling: detect groups too large for one task and range-partition them into slices.

Sampling only determines the slice boundaries, which do not affect results. Once they are fixed,
a row's slice depends only on its own values, so the assignment is stable across task retries.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, as_column, let
from tidyreel.functions.text import to_json

HOT_GROUP_SETTING = "spark.tidyreel.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 50_000

# Expected sample size for a group at the threshold; estimates its size to within about 7%.
_SAMPLES_PER_HOT_GROUP = 200

_CUTS_PER_PARTITION = 4
_SAMPLES_PER_CUT = 8


@dataclass(frozen=True, eq=False)
class Slicing:
    """Expressions that slice the hot groups of any DataFrame with the same key and order columns.

    Attributes:
        is_hot: Whether a row belongs to a hot group.
        number: The row's slice number, non-decreasing in sort order, or null outside hot groups.
    """

    is_hot: Column | None = None
    number: Column | None = None


# For groups that are known to be small.
UNSLICED = Slicing()

# A row-wise transform that adds expensive key or order columns. Applied only to sampled rows.
Derivation = Callable[[DataFrame], DataFrame]


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the number of rows above which a group is too large for one task."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], derive: Derivation | None = None
) -> dict[int, float]:
    """Return the key hashes and estimated row counts of the groups too large for one task.

    The number of groups is capped at the shuffle partition count, since any further group is
    smaller than an average partition.
    """
    threshold = get_hot_group_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
    sample_counts = (
        _sample(df, fraction, derive).groupBy(F.expr(_group_hash(keys))).count()
    )
    hot_groups = sample_counts.filter(F.col("count") > threshold * fraction).orderBy(
        F.desc("count")
    )
    return {
        group_hash: count / fraction
        for group_hash, count in hot_groups.take(get_shuffle_partitions(df))
    }


def slice_hot_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    derive: Derivation | None = None,
) -> Slicing:
    """Choose boundaries that split hot groups evenly by ``order``, a few per shuffle partition.

    This samples the key columns of ``df``, and then the order columns if any group is hot.
    """
    group_sizes = find_hot_groups(df, keys, derive)
    if not group_sizes:
        return UNSLICED

    sort_columns = [F.expr(_group_hash(keys)), *map(as_column, order)]
    sort_key = F.struct(
        *[column.alias(f"part{index}") for index, column in enumerate(sort_columns)]
    )
    num_boundaries = _CUTS_PER_PARTITION * get_shuffle_partitions(df)
    target_sample_size = num_boundaries * _SAMPLES_PER_CUT
    fraction = min(1.0, target_sample_size / sum(group_sizes.values()))
    hot_rows = _sample(df, fraction, derive).filter(_group_hash_in(keys, group_sizes))
    sorted_keys = hot_rows.select(sort_key.alias("position")).orderBy("position")
    sample = sorted_keys.select("position.part0", to_json(F.col("position"))).take(
        2 * target_sample_size
    )
    if not sample:
        return UNSLICED

    # Passing one JSON string to the JVM is much faster than passing thousands of literals.
    boundary_hashes, boundary_jsons = zip(
        *sample[:: ceil(len(sample) / num_boundaries)]
    )
    boundaries_schema = (
        f"array<{sorted_keys.schema['position'].dataType.simpleString()}>"
    )
    boundaries = F.from_json(F.lit(f"[{','.join(boundary_jsons)}]"), boundaries_schema)
    is_hot = _group_hash_in(keys, set(boundary_hashes))
    slice_number = let(
        sort_key, lambda key: search_sorted(key, boundaries, len(boundary_jsons))
    )
    return Slicing(is_hot, F.when(is_hot, slice_number))


def _sample(df: DataFrame, fraction: float, derive: Derivation | None) -> DataFrame:
    sample = df.sample(fraction, seed=0)
    return derive(sample) if derive else sample


def search_sorted(value: Column, sorted_array: Column, size: int) -> Column:
    """Count the elements <= ``value`` in an ascending array of length ``size`` by binary search."""

    def advance(offset: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, offset + step - 1) <= value, offset + step
        ).otherwise(offset)

    steps = [2**power for power in range(size.bit_length(), -1, -1)]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _group_hash(keys: Sequence[str]) -> str:
    columns = ", ".join(f"`{key}`" for key in keys) or "null"
    return f"xxhash64({columns})"


def _group_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"{_group_hash(keys)} IN ({hash_literals})")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
