"""Gapless surrogate keys without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.ordered import row_number, running_sum, scan_groups
from tidyreel.operators.slicing import UNSLICED
from tidyreel.sources.scratch import materialize

_BLOCK_BITS = 14


def assign_surrogate_keys(
    df: DataFrame,
    id_col: str,
    order: Sequence[str],
    start: int = 1,
    wanted: str = "true",
) -> DataFrame:
    """Prepend a column of sequential ids, counting from ``start`` in ascending ``order``.

    The ``order`` columns must be non-null and form a unique key, and the last must be an integer.
    Its high bits split the rows into blocks of at most 16,384. Each block is numbered independently
    and offset by the preceding row count, so ids are stable across partitioning and task retries.

    Rows that fail the SQL predicate ``wanted`` get a null id and do not advance the sequence.

    ``df`` is read twice; materialize it first if it is expensive to compute.
    """
    *leading_cols, last_col = order
    block_keys = [*leading_cols, "_block"]
    blocked = df.withColumn("_block", F.shiftright(last_col, _BLOCK_BITS))

    block_sizes = materialize(
        blocked.groupBy(*block_keys).agg(F.count_if(F.expr(wanted)).alias("_size"))
    )
    offsets = scan_groups(block_sizes, [], block_keys, _through=running_sum("_size"))
    running_count = running_sum(F.expr(f"if({wanted}, 1L, 0L)"))
    numbered = scan_groups(
        blocked, block_keys, [last_col], UNSLICED, _number=running_count
    )
    surrogate_key = F.expr(
        f"if({wanted}, _through - _size + _number + {start - 1}, null)"
    )
    return numbered.join(offsets, block_keys).select(
        surrogate_key.alias(id_col), *df.columns
    )


def extract_dimension(
    df: DataFrame, id_col: str, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Number the distinct values of ``columns`` from 1, adding ``row_count`` and ``aggregates``."""
    dimension = materialize(
        df.groupBy(*columns).agg(F.count("*").alias("row_count"), *aggregates)
    )
    return scan_groups(dimension, [], columns, **{id_col: row_number()})


def next_key(column: Column | str) -> Column:
    """Return an aggregate for the next id: the maximum plus one, or 1 if there are no ids."""
    return F.coalesce(F.max(column), F.lit(0)).cast("long") + 1
