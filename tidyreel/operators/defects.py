"""Key-based defect injection for testing data quality rules at full scale.

Injection is deterministic, so the number of rows that each rule should flag is known in advance.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Defect(NamedTuple):
    """A ``value`` to inject into rows where ``(key + offset) % every == 0``."""

    every: int
    value: Column | str | None
    offset: int = 0


def inject_defects(
    df: DataFrame, key_col: str, defects_by_column: Mapping[str, Sequence[Defect]]
) -> DataFrame:
    """Overwrite each listed column with the first of its defects that matches the row's key."""

    def apply_defects(column: str, defects: Sequence[Defect]) -> Column:
        result = F.col(column)
        for every, value, offset in reversed(defects):
            result = F.when(F.pmod(key_col, every) == -offset % every, value).otherwise(
                result
            )
        return result

    return df.withColumns(
        {
            name: apply_defects(name, defects)
            for name, defects in defects_by_column.items()
        }
    )


def inject_duplicates(
    df: DataFrame,
    key_col: str,
    every: int,
    source_offset: int,
    overrides: Mapping[str, Column],
) -> DataFrame:
    """Overwrite each row whose unique key is divisible by ``every`` with a copy of another row.

    The source row is the one at ``key - source_offset``. The copy keeps the target's key, has the
    column ``overrides`` applied, and records the source key in ``copied_from``. Rows without a
    source row are unchanged. Only the affected rows are shuffled.
    """
    value_cols = [column for column in df.columns if column != key_col]
    is_target = F.pmod(key_col, every) == 0
    sources_df = df.filter(
        F.pmod(key_col, every) == -source_offset % every
    ).withColumns(dict(overrides))
    copies_df = sources_df.select(
        F.try_add(key_col, F.lit(source_offset)).alias(key_col),
        F.col(key_col).alias("copied_from"),
        F.struct(*value_cols).alias("_copy"),
    )
    targets_df = (
        df.filter(is_target)
        .join(copies_df, key_col, "left")
        .withColumn("_copy", F.coalesce("_copy", F.struct(*value_cols)))
        .select(key_col, "copied_from", "_copy.*")
    )
    return targets_df.unionByName(df.filter(~is_target), allowMissingColumns=True)
