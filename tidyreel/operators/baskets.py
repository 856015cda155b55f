"""Market basket analysis: item pairs that co-occur in at least two baskets.

Pairs are enumerated only for small baskets. A large basket would generate a quadratic number of
pairs, nearly all occurring just once, so it is only checked for membership of candidate pairs.
Pairs that occur in no small basket come from the intersection of two large baskets, where every
pair qualifies.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.lookup import join_aggregates
from tidyreel.sources.scratch import materialize

SMALL_BASKET_SIZE = 32

# Salting spreads the pairs in the intersection of two large baskets over this many tasks.
_NUM_TILES = 64


def compute_item_cooccurrence(
    df: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    small_basket_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return ``(item_a, item_b, baskets, confidence, lift)``, with ``item_a < item_b``.

    ``confidence`` is the fraction of baskets containing ``item_a`` that also contain ``item_b``.
    ``lift`` is the ratio of observed co-occurrence to that expected for independent items.
    """
    items_df = materialize(
        df.select(*basket_cols, item_col)
        .distinct()
        .select(F.struct(*basket_cols).alias("basket"), F.col(item_col).alias("item"))
    )
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    # Safe to collect: n rows have fewer than sqrt(2n) distinct basket sizes.
    size_histogram = dict(sizes_df.groupBy("size").count().collect())
    threshold = _find_size_threshold(size_histogram, small_basket_size)

    if any(size > threshold for size in size_histogram):
        large_baskets_df = materialize(
            sizes_df.filter(F.col("size") > threshold).select("basket")
        )
        pairs_df = _count_pairs_with_large_baskets(items_df, large_baskets_df)
    else:
        pairs_df = _count_small_basket_pairs(items_df)

    pairs_df = pairs_df.filter("baskets >= 2")
    item_counts_df = items_df.groupBy("item").count()
    for side in ("a", "b"):
        pairs_df = join_aggregates(
            pairs_df,
            item_counts_df.toDF(f"item_{side}", f"with_{side}"),
            f"item_{side}",
        )
    confidence = F.col("baskets") / F.col("with_a")
    lift = confidence * sum(size_histogram.values()) / F.col("with_b")
    return pairs_df.select(
        "item_a",
        "item_b",
        "baskets",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def _find_size_threshold(size_histogram: dict[int, int], lowest: int) -> int:
    """Return the smallest ``t >= lowest`` such that at most ``t`` baskets exceed size ``t``.

    This bounds both the number of items per small basket and the number of large baskets per item.
    """
    num_larger = 0
    for size in sorted(size_histogram, reverse=True):
        if num_larger + size_histogram[size] >= size:
            return max(lowest, size, num_larger)
        num_larger += size_histogram[size]
    return max(lowest, num_larger)


def _generate_group_pairs(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return member pairs as ``(group_col, first, second)``. The caller must bound group sizes."""
    grouped_df = df.groupBy(group_col).agg(
        F.sort_array(F.collect_list(member_col)).alias("members")
    )
    exploded_df = grouped_df.selectExpr(
        group_col, "members", "posexplode(members) AS (index, first)"
    )
    return exploded_df.selectExpr(
        group_col,
        "first",
        "explode(slice(members, index + 2, size(members))) AS second",
    )


def _count_small_basket_pairs(items_df: DataFrame) -> DataFrame:
    pairs_df = _generate_group_pairs(items_df, "basket", "item")
    return (
        pairs_df.groupBy("first", "second").count().toDF("item_a", "item_b", "baskets")
    )


def _count_pairs_with_large_baskets(
    items_df: DataFrame, large_baskets_df: DataFrame
) -> DataFrame:
    large_basket_items_df = items_df.join(large_baskets_df, "basket", "left_semi")
    overlaps_df = _generate_group_pairs(large_basket_items_df, "item", "basket")
    salted_df = overlaps_df.selectExpr(
        "first", "second", "item AS item_a", f"pmod(hash(item), {_NUM_TILES}) AS tile"
    )
    replicated_df = overlaps_df.selectExpr(
        "first",
        "second",
        "item AS item_b",
        f"explode(sequence(0, {_NUM_TILES - 1})) AS tile",
    )
    overlap_pairs_df = (
        salted_df.join(replicated_df.hint("merge"), ["first", "second", "tile"])
        .filter("item_a < item_b")
        .selectExpr("item_a", "item_b", "0L AS baskets")
    )

    small_basket_pairs_df = _count_small_basket_pairs(
        items_df.join(large_baskets_df, "basket", "left_anti")
    )
    pairs_df = (
        small_basket_pairs_df.union(overlap_pairs_df)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("n"))
    )
    item_baskets_df = large_basket_items_df.groupBy("item").agg(
        F.collect_list("basket")
    )
    for side in ("a", "b"):
        pairs_df = join_aggregates(
            pairs_df, item_baskets_df.toDF(f"item_{side}", side), f"item_{side}", "left"
        )
    return pairs_df.selectExpr(
        "item_a",
        "item_b",
        "n + coalesce(array_size(array_intersect(a, b)), 0) AS baskets",
    )
