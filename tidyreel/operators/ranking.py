"""Top-N per group and fixed-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName
from tidyreel.operators.ordered import row_number, scan_groups


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return each group's first ``n`` rows in ascending ``order``, ranked from 1 in ``place``."""
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Below this threshold, Spark applies the group limit within each task before the shuffle.
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked = scan_groups(df, keys, order, place=row_number())
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, n: int, seed: int = 0
) -> DataFrame:
    """Sample ``n`` rows uniformly from each group.

    The sample depends only on the ids and the seed, not on row order or partitioning.
    """
    return top_per_group(df, keys, [F.xxhash64(id_col, F.lit(seed)), id_col], n).drop(
        "place"
    )
