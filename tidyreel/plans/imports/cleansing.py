"""Business rules for parsing, cleaning and validating staged orders.

A value that fails its rule becomes null. No rows are dropped here.
"""

from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.functions.contacts import clean_email, clean_name, clean_phone, full_name
from tidyreel.functions.logic import all_not_null, first_matching_label
from tidyreel.functions.numbers import bucket_label
from tidyreel.functions.parsing import parse_date, parse_int, parse_money
from tidyreel.functions.text import blank_to_null, fill_default, lower_case
from tidyreel.operators.lookup import standardize_lookup
from tidyreel.operators.writes import add_generated_columns
from tidyreel.schemas import FINAL_CUSTOMERS
from tidyreel.sources.literals import create_literal_table

MAX_AGE = 120
DATE_LAYOUTS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy")

# The parser for each field's raw string.
FIELD_RULES = {
    "first_name": blank_to_null,
    "last_name": blank_to_null,
    "email": clean_email,
    "phone": clean_phone,
    "age": partial(parse_int, highest=MAX_AGE),
    "order_date": partial(parse_date, layouts=DATE_LAYOUTS),
    "product_id": parse_int,
    "quantity": partial(parse_int, lowest=1),
    "unit_price": parse_money,
}

# Each bucket's label and lower bound. Ages under 18 fall in the youngest age group.
AGE_GROUPS = {"18-24": 0, "25-34": 25, "35-49": 35, "50+": 50}
SEGMENTS = {"Yeni": 0, "Standart": 250, "Premium": 1000}

# Defaults for a city that is missing or not in the lookup ("Bilinmiyor" means "unknown").
UNKNOWN_CITY = "Bilinmiyor"
DEFAULT_COUNTRY = "TR"

# The cities used when no lookup table is provided.
BUILT_IN_CITIES = (
    "Adana",
    "Ankara",
    "Antalya",
    "Bursa",
    "Eskisehir",
    "Istanbul",
    "Izmir",
    "Konya",
)

# The stored reject reasons, in evaluation order, mapped to the required fields each one checks.
INVALID_REASONS = {
    "Eksik ad veya soyad": ("first_name", "last_name"),
    "Gecersiz veya eksik e-posta": ("email",),
    "Gecersiz veya eksik telefon": ("phone",),
    "Gecersiz yas": ("age",),
    "Gecersiz tarih": ("order_date",),
    "Gecersiz urun": ("product_id",),
    "Gecersiz miktar": ("quantity",),
    "Gecersiz fiyat": ("unit_price",),
}
DUPLICATE_REASON = "Duplicate kayit"

REQUIRED_FIELDS = tuple(
    field for fields in INVALID_REASONS.values() for field in fields
)

# The contact key identifies a customer; deduplication keeps the latest order for each key.
CONTACT_KEY = ("email", "phone")
RECENCY_ORDER = ("order_date", "staging_id")


def clean_orders(staging: DataFrame) -> DataFrame:
    """Add the cleaned, typed and derived fields to a batch or streaming DataFrame of staged rows.

    The ``invalid`` column holds the `invalid_reason`. It does not depend on name normalization, so
    count-only reports avoid that cost.
    """
    typed = staging.withColumns(_typed_fields()).withColumns(_derived_fields())
    return add_generated_columns(
        typed.withColumn("full_name", full_name()), FINAL_CUSTOMERS
    )


def built_in_city_lookup(spark: SparkSession) -> DataFrame:
    """Return a lookup table of the built-in cities, keyed by lowercase name."""
    rows = [
        (city.lower(), city, DEFAULT_COUNTRY)
        for city in (*BUILT_IN_CITIES, UNKNOWN_CITY)
    ]
    return create_literal_table(
        spark, rows, "city_alias string, city_name string, country_code string"
    )


def city_alias() -> Column:
    """Return a staged row's normalized join key for the city lookup."""
    return lower_case(fill_default("city_raw", UNKNOWN_CITY))


def standardize_cities(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``city_alias``, ``city``, ``country_code`` and ``matched``; the raw country is unused."""
    return standardize_lookup(
        staging.withColumn("city_alias", city_alias()),
        cities.withColumnRenamed("city_name", "city"),
        "city_alias",
        {"city": UNKNOWN_CITY, "country_code": DEFAULT_COUNTRY},
    )


def is_valid() -> Column:
    """Return whether a cleaned order has all its required fields."""
    return F.isnull("invalid")


@cache
def invalid_reason() -> Column:
    """Return the reason for a cleaned order's first validation failure, or null if it is valid."""
    return first_matching_label(
        {label: ~all_not_null(fields) for label, fields in INVALID_REASONS.items()}
    )


def reject_reason(is_duplicate: Column) -> Column:
    """Return a cleaned order's reject reason, or null. Only valid orders count as duplicates."""
    return F.coalesce("invalid", F.when(is_duplicate, DUPLICATE_REASON))


# Cached because building these expressions takes hundreds of JVM calls.
@cache
def _typed_fields() -> dict[str, Column]:
    return {field: parser(f"{field}_raw") for field, parser in FIELD_RULES.items()}


@cache
def _derived_fields() -> dict[str, Column]:
    return {
        "invalid": invalid_reason(),
        "first_name": clean_name("first_name_raw"),
        "last_name": clean_name("last_name_raw"),
        "age_group": bucket_label(F.col("age"), AGE_GROUPS),
        "customer_segment": bucket_label(
            F.col("quantity") * F.col("unit_price"), SEGMENTS
        ),
    }
