"""Validity periods (SCD Type 2) from a sequence of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.ordered import lead, lag, scan_groups
from tidyreel.operators.slicing import Slicing, slice_hot_groups


def build_validity_periods(
    states: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    slicing: Slicing | None = None,
) -> DataFrame:
    """Return each maximal period in which a key is present and ``tracked_cols`` are unchanged.

    ``states`` contains the keys, the tracked columns, ``present`` and ``valid_from``, which is
    unique per key and null for the initial state. Periods are half-open, ``[valid_from, valid_to)``,
    and ``valid_to`` is null for the current period. See `scan_groups` for ``slicing``.
    """
    state = F.struct(
        "present", F.when(F.col("present"), F.struct(*tracked_cols)).alias("values")
    )
    order = ["valid_from"]
    slicing = slicing or slice_hot_groups(states, keys, order)
    with_previous = scan_groups(states, keys, order, slicing, earlier=lag(state))
    changes = with_previous.filter(~state.eqNullSafe(F.col("earlier"))).drop("earlier")
    periods = scan_groups(changes, keys, order, slicing, valid_to=lead("valid_from"))
    return periods.filter("present").select(
        *keys, "valid_from", "valid_to", *tracked_cols
    )
