"""Exact monetary totals, percentages and bucketing."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, first_matching_label

MONEY_TYPE = "decimal(18,2)"


def to_money(amount: ColumnOrName, money_type: str = MONEY_TYPE) -> Column:
    """Cast an amount to ``money_type``, replacing null with 0.00."""
    return F.coalesce(amount, F.lit(0)).cast(money_type)


def money_sum(amount: ColumnOrName, money_type: str = MONEY_TYPE) -> Column:
    """Sum amounts exactly, returning 0.00 for empty or all-null input."""
    return to_money(F.sum(amount), money_type)


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0.

    Integer arithmetic makes the half-up rounding exact at any table size.
    """
    basis_points = F.call_function(
        "div", count * 20_000 + total, F.nullifzero(total) * 2
    )
    return (basis_points.cast("decimal(7,0)") / 100).cast("decimal(5,2)")


def bucket_label(value: Column, lower_bounds: Mapping[str, int]) -> Column:
    """Return the label of the highest lower bound at or below ``value``, or null if none exists."""
    labels_desc = sorted(lower_bounds, key=lower_bounds.get, reverse=True)
    return first_matching_label(
        {label: value >= lower_bounds[label] for label in labels_desc}
    )
