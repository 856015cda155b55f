"""Skew-tolerant window functions over groups of any size.

Spark processes each window partition in a single task, and adaptive query execution cannot split
it. A hot key with a third of all rows, such as a walk-in account or a placeholder email, would stall
the job. `scan_groups` evaluates the window on each slice of a hot group, then adjusts each slice
with one value carried over from the others. Hot and ordinary groups share a single shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName
from tidyreel.operators.slicing import UNSLICED, Slicing, slice_hot_groups


@dataclass(frozen=True)
class Scan:
    """A window function and the rules for merging its partial results across a group's slices.

    Attributes:
        over: Applies the function over an ordered window of rows.
        summary: The per-slice aggregate that the other slices depend on.
        carry: Computes a slice's carry value from the summaries and the ordered window of slices.
        merge: Combines a slice's partial result with its carry value, which may be null.
        backward: Whether the scan runs from a group's last row to its first.
    """

    over: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[str, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    backward: bool = False

    def window(self, keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
        """Return a window partitioned by ``keys`` and ordered in this scan's direction."""
        return Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.backward else F.asc, order)
        )


def row_number(backward: bool = False) -> Scan:
    """Number the rows of each group from 1, starting at the last row if ``backward``."""

    def over(window: WindowSpec) -> Column:
        return F.row_number().over(window).cast("long")

    return Scan(over, F.count("*"), _sum_before, _add_carry, backward)


def running_sum(value: ColumnOrName) -> Scan:
    """Sum ``value``, which must be non-null, over the current and all preceding rows."""
    return Scan(
        lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.sum(value),
        _sum_before,
        _add_carry,
    )


def max_before(value: ColumnOrName) -> Scan:
    """Compute the running maximum of ``value``, excluding the current row."""
    return Scan(
        lambda window: _max_before(value, window), F.max(value), _max_before, F.greatest
    )


def lag(value: ColumnOrName) -> Scan:
    """Get the previous row's ``value``, which must be non-null. A group's first row gets null."""
    return Scan(
        lambda window: F.lag(value).over(window),
        F.max_by(value, "_position"),
        lambda summary, slice_window: F.lag(summary).over(slice_window),
        F.coalesce,
    )


def lead(value: ColumnOrName) -> Scan:
    """Get the next row's ``value``, which must be non-null. A group's last row gets null."""
    return Scan(
        lambda window: F.lead(value).over(window),
        F.min_by(value, "_position"),
        lambda summary, slice_window: F.lead(summary).over(slice_window),
        F.coalesce,
    )


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    slicing: Slicing | None = None,
    **scans: Scan,
) -> DataFrame:
    """Add one column per scan, computed over a window partitioned by ``keys``.

    Null keys compare equal. ``order`` is ascending with nulls first, and should have no ties. Hot
    groups are detected by sampling ``df``; if it is expensive to compute, pass the ``slicing`` of
    the materialized table that it derives from.
    """
    slicing = slicing or slice_hot_groups(df, keys, order)
    if slicing is UNSLICED:
        return _apply_scans(df, keys, order, scans)

    slice_keys = [*keys, "_slice"]
    sliced = df.withColumn("_slice", slicing.number)
    summaries = (
        sliced.filter(slicing.is_hot)
        .withColumn("_position", F.struct(*order))
        .groupBy(*slice_keys)
        .agg(*[scan.summary.alias(name) for name, scan in scans.items()])
    )
    carry_values = summaries.select(
        *[F.col(column).alias(f"_to_{column}") for column in slice_keys],
        *[
            scan.carry(name, scan.window(keys, ["_slice"])).alias(f"_into_{name}")
            for name, scan in scans.items()
        ],
    )

    partial = _apply_scans(sliced, slice_keys, order, scans)
    merged_cols = {
        name: scan.merge(F.col(name), F.col(f"_into_{name}")).cast(
            partial.schema[name].dataType
        )
        for name, scan in scans.items()
    }
    join_condition = [
        F.col(column).eqNullSafe(F.col(f"_to_{column}")) for column in slice_keys
    ]
    # Safe to broadcast: there is one row per slice and only a few slices per shuffle partition.
    result = partial.join(
        F.broadcast(carry_values), join_condition, "left"
    ).withColumns(merged_cols)
    return result.select(*df.columns, *scans)


def _apply_scans(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    scans: Mapping[str, Scan],
) -> DataFrame:
    return df.withColumns(
        {name: scan.over(scan.window(keys, order)) for name, scan in scans.items()}
    )


def _sum_before(value: ColumnOrName, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _max_before(value: ColumnOrName, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add_carry(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own)
