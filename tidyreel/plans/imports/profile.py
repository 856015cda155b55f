"""Data quality profiling of staging rows before cleansing.

These checks report on the raw text and never reject rows. They deliberately differ from the
cleansing rules: dates are checked by format only, phone prefixes are not normalized, and numbers
are not trimmed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyreel.functions.contacts import EMAIL_PATTERN
from tidyreel.functions.text import (
    extract_digits,
    trim_and_lower,
    matches,
    null_unless_matches,
)
from tidyreel.operators.dedup import find_duplicate_keys
from tidyreel.operators.fuzzy import fuzzy_join
from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.metrics import compute_metrics, order_report
from tidyreel.operators.profiling import blank_count
from tidyreel.operators.reconcile import content_checksum
from tidyreel.plans.imports.cleansing import MAX_AGE, UNKNOWN_CITY, city_alias
from tidyreel.schemas import ORDER_FIELDS, RAW_COLUMNS
from tidyreel.sources.scratch import materialize

EXPECTED_FIELDS = ("first_name", "last_name", "email", "phone", "city", "order_date")
FORMATTED_FIELDS = (
    "phone",
    "age",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
)

# Patterns for plausible phone digits and date formats.
_PHONE_DIGITS = "(90)?0?[0-9]{10}"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}"


def select_raw_fields(staging: DataFrame) -> DataFrame:
    """Select the raw columns and rename them to the field names used in profiling reports."""
    return staging.select(*RAW_COLUMNS).toDF(*ORDER_FIELDS)


def format_failures() -> dict[str, Column]:
    """Return aggregates over `select_raw_fields` that count missing or malformed values."""
    well_formed = {
        "email": matches(trim_and_lower("email"), EMAIL_PATTERN),
        "phone": matches(extract_digits("phone"), _PHONE_DIGITS),
        "order_date": matches(F.trim("order_date"), _DATE_PATTERN),
    }
    return {
        field: F.count("*") - F.count_if(is_valid)
        for field, is_valid in well_formed.items()
    }


def range_failures() -> dict[str, Column]:
    """Return aggregates over `select_raw_fields` that count non-numeric or out-of-range values.

    Nulls are not counted. Signs are checked by regex, so the check is exact for numbers of any
    length. The aggregates are null for empty input.
    """
    in_range = {
        "age": null_unless_matches("age", "-?[0-9]+")
        .try_cast("int")
        .between(0, MAX_AGE),
        "unit_price": matches("unit_price", r"[0-9]+(\.[0-9]+)?|-0+(\.0+)?"),
        "quantity": matches("quantity", "0*[1-9][0-9]*"),
    }
    return {
        field: F.sum(F.when(F.isnull(field) | is_valid, 0).otherwise(1))
        for field, is_valid in in_range.items()
    }


def profile_staging(staging: DataFrame) -> DataFrame:
    """Return ``(check_name, column_name, failed_count)`` for all checks in a single scan."""
    checks = {
        "blank": {field: blank_count(field) for field in EXPECTED_FIELDS},
        "format": format_failures(),
        "range": range_failures(),
    }
    counts = {
        f"{check} {field}": count
        for check, field_counts in checks.items()
        for field, count in field_counts.items()
    }
    report = compute_metrics(
        select_raw_fields(staging), counts, "label", "failed_count"
    ).selectExpr(
        "split_part(label, ' ', 1) AS check_name",
        "split_part(label, ' ', 2) AS column_name",
        "failed_count",
    )
    return order_report(report, "check_name", "column_name")


def profile_duplicates(staging: DataFrame) -> DataFrame:
    """Return duplicate pairs of normalized email and phone digits where neither is empty."""
    contacts = staging.select(
        trim_and_lower("email_raw").alias("email_norm"),
        extract_digits("phone_raw").alias("phone_digits"),
    )
    return find_duplicate_keys(
        contacts.filter("email_norm != '' AND phone_digits != ''"), contacts.columns
    )


def top_duplicates(staging: DataFrame, size: int = 10) -> DataFrame:
    """Return the most frequent pairs from `profile_duplicates`, with their rank in ``place``."""
    sort_keys = [F.desc("duplicate_count"), "email_norm", "phone_digits"]
    top = profile_duplicates(staging).orderBy(*sort_keys).limit(size)
    return top.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def find_duplicate_loads(staging: DataFrame) -> DataFrame:
    """Return the loads that staged the same records as an earlier load, regardless of file name.

    A load is identified by ``source_file`` and ``loaded_at``. Only one checksum per load is
    shuffled.
    """
    content_key = ["row_count", "checksum"]
    loads = materialize(
        staging.groupBy("source_file", "loaded_at").agg(
            F.min("staging_id").alias("first_id"),
            F.count("*").alias("row_count"),
            content_checksum(RAW_COLUMNS).alias("checksum"),
        )
    )
    originals = loads.groupBy(*content_key).agg(
        F.min(F.struct("first_id", "source_file", "loaded_at")).alias("original")
    )
    duplicates = join_aggregates(loads, originals, content_key).filter(
        "first_id != original.first_id"
    )
    return duplicates.selectExpr(
        "source_file",
        "loaded_at",
        "row_count",
        "original.source_file AS original_file",
        "original.loaded_at AS originally_loaded_at",
    )


def suggest_city_aliases(staging: DataFrame, cities: DataFrame) -> DataFrame:
    """Return unmatched city spellings, with the closest alias within edit distance 2, if any."""
    alias_counts = staging.groupBy(city_alias().alias("city_alias")).agg(
        F.count("*").alias("row_count")
    )
    named_cities = alias_counts.filter(F.col("city_alias") != UNKNOWN_CITY.lower())
    unmatched = named_cities.join(cities, "city_alias", "left_anti")

    lookup = cities.selectExpr(
        "city_alias AS suggested_alias", "city_name AS suggested_city"
    )
    best_matches = (
        fuzzy_join(unmatched, "city_alias", lookup, "suggested_alias")
        .groupBy("city_alias", "row_count")
        .agg(
            F.min(F.struct("distance", "suggested_alias", "suggested_city")).alias(
                "best"
            )
        )
    )
    return unmatched.join(best_matches, ["city_alias", "row_count"], "left").select(
        "city_alias",
        "row_count",
        "best.suggested_alias",
        "best.suggested_city",
        "best.distance",
    )
