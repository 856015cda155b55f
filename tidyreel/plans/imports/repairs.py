"""Measure which simple repairs would fix invalid values, to show which rules are worth relaxing.

This is a dry run. The import itself never applies these repairs or guesses the intended value.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.plans.imports.cleansing import FIELD_RULES


class Repair(NamedTuple):
    """A regex replacement applied to the raw value of ``field``, or of ``source`` if set."""

    field: str
    name: str
    pattern: str = ""
    replacement: str = ""
    source: str | None = None


REPAIRS = (
    Repair("email", "stray white space", r"\s+"),
    Repair("email", "at spelled out", r" at |\[at\]", "@"),
    Repair("email", "swapped with phone", source="phone"),
    Repair("phone", "00 for plus", "^00", "+"),
    Repair("phone", "bracketed zero", r"\(0\)"),
    Repair("phone", "extension", r"ext\. *[0-9]+"),
    Repair("phone", "swapped with email", source="email"),
    Repair("age", "stray white space", r"\s+"),
    Repair("age", "plus sign or zero fraction", r"^\+|\.0+\z"),
    Repair("order_date", "month before day", r"^(\d\d)/(\d\d)/", "$2/$1/"),
    Repair("order_date", "time of day", r" \d\d:[\d:]+\z"),
    Repair("product_id", "letter prefix", "^[A-Z]+-"),
    Repair("unit_price", "decimal comma", r",(\d\d?)\z", ".$1"),
    Repair("unit_price", "currency sign", r"\p{Sc}"),
)


def repairable_values(orders: DataFrame) -> DataFrame:
    """Return ``(field_name, repair, rescued_count, example)`` for each of the `REPAIRS`.

    ``orders`` are cleaned rows. They are scanned once, and only their invalid values are repaired.
    """

    def get_repairable_value(repair: Repair) -> Column:
        raw = F.col(f"{repair.source or repair.field}_raw")
        repaired = F.regexp_replace(raw, repair.pattern, repair.replacement)
        is_valid_after_repair = FIELD_RULES[repair.field](repaired).isNotNull()
        return F.when(F.isnull(repair.field) & is_valid_after_repair, raw)

    repairable = orders.select(
        [
            get_repairable_value(repair).alias(f"_{i}")
            for i, repair in enumerate(REPAIRS)
        ]
    )
    totals = [
        F.struct(
            F.lit(repair.field).alias("field_name"),
            F.lit(repair.name).alias("repair"),
            F.count(column).alias("rescued_count"),
            F.min(column).alias("example"),
        )
        for repair, column in zip(REPAIRS, repairable.columns)
    ]
    return repairable.agg(F.array(totals).alias("totals")).select(F.inline("totals"))
