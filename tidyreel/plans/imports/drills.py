"""Inject known defects into customer data to test the import rules at full scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.text import trim_and_lower, lower_case
from tidyreel.operators.defects import Defect, inject_defects, inject_duplicates
from tidyreel.schemas import RAW_COLUMNS

EXPORTED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "age",
    "city",
    "country_code",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
)

# Every 250th row becomes a copy of the row 124 ids before it.
DUPLICATE_EVERY = 250
DUPLICATE_OFFSET = 124


def defect_schedule() -> dict[str, list[Defect]]:
    """Return the defects for each field. Some can be cleaned; the rest must cause a rejection."""

    def build_name_defects(column: str, offset: int) -> list[Defect]:
        padded_upper = _pad(F.upper(column), 2, 2)
        return [
            Defect(17, padded_upper, offset),
            Defect(23, lower_case(column), offset),
        ]

    def format_phone(template: str) -> Column:
        return F.regexp_replace("phone", "^(...)(...)(....)$", template)

    def format_date(template: str) -> Column:
        return F.regexp_replace("order_date", "^(....)-(..)-(..)$", template)

    return {
        "first_name": build_name_defects("first_name", 0),
        "last_name": build_name_defects("last_name", 5),
        "email": [
            Defect(31, None),
            Defect(37, F.regexp_replace("email", "@", "[at]")),
            Defect(41, F.upper("email")),
            Defect(53, F.regexp_replace("email", "@.*", "@")),
        ],
        "phone": [
            Defect(29, None),
            Defect(43, "abc-phone"),
            Defect(5, format_phone("+90 $1 $2 $3")),
            Defect(7, format_phone("0$1-$2-$3")),
            Defect(11, format_phone("($1) $2-$3")),
        ],
        "age": [Defect(67, "-4"), Defect(71, "156"), Defect(83, "yas")],
        "city": [
            Defect(19, None),
            Defect(13, F.upper("city")),
            Defect(17, _pad(lower_case("city"), 2, 1)),
        ],
        "country_code": [Defect(9, "Turkey")],
        "order_date": [
            Defect(47, format_date("$3/$2/$1")),
            Defect(59, format_date("$3.$2.$1")),
            Defect(89, "2026/31/05"),
        ],
        "quantity": [Defect(97, "0")],
        "unit_price": [Defect(79, "-12.00")],
    }


def corrupt_customers(customers: DataFrame, key: str) -> DataFrame:
    """Convert clean customers to raw input strings and inject the defects in `defect_schedule`."""
    as_strings = customers.selectExpr(
        key, *[f"string({name}) AS {name}" for name in EXPORTED_FIELDS]
    )
    with_national_phones = as_strings.withColumn("phone", F.expr("right(phone, 10)"))
    return inject_defects(with_national_phones, key, defect_schedule())


def inject_staging_duplicates(staging: DataFrame) -> DataFrame:
    """Overwrite some staged rows with duplicates of others, varying name case and whitespace."""
    name_variants = {
        "first_name_raw": _pad(F.upper(F.trim("first_name_raw")), 1, 1),
        "last_name_raw": trim_and_lower("last_name_raw"),
    }
    raw_rows = staging.select("staging_id", *RAW_COLUMNS)
    return inject_duplicates(
        raw_rows, "staging_id", DUPLICATE_EVERY, DUPLICATE_OFFSET, name_variants
    )


def _pad(text: Column, leading: int, trailing: int) -> Column:
    return F.concat(F.lit(" " * leading), text, F.lit(" " * trailing))
