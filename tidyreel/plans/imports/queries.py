"""Entry points that run the import reports and jobs on a directory of Parquet tables.

Jobs publish to a scratch warehouse and return the stored result. To persist their tables, call the
job directly with an output directory.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators import profiling, sketches
from tidyreel.operators.metrics import order_report
from tidyreel.plans.dates import RUN_TIME
from tidyreel.plans.imports import (
    accounts,
    cleansing,
    drills,
    etl,
    identity,
    incremental,
    profile,
    quality,
    repairs,
    replay,
    routing,
)
from tidyreel.schemas import ORDER_FIELDS
from tidyreel.sources.tables import read_table, read_tables
from tidyreel.sources.warehouse import create_scratch_warehouse

LOAD_CUTOFFS = (datetime(2026, 5, 1), datetime(2026, 6, 1))


def _read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_customers")


def _read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_city_lookup")


def _read_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.select_raw_fields(_read_staging(spark, data_dir))


def _load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.clean_orders(_read_staging(spark, data_dir))


def _load_orders_with_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleansing.standardize_cities(
        _load_clean_orders(spark, data_dir), _read_cities(spark, data_dir)
    )


def staging_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows."""
    return _read_staging(spark, data_dir).agg(F.count("*").alias("staging_row_count"))


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, malformed and out-of-range raw values per check and column."""
    return profile.profile_staging(_read_staging(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null or blank values in each expected order field."""
    counts = profiling.profile_nulls(
        _read_raw_fields(spark, data_dir), profile.EXPECTED_FIELDS
    )
    return counts.orderBy("column_name")


def profile_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the counts of missing or malformed emails, phones and dates."""
    failures = profile.format_failures()
    return _read_raw_fields(spark, data_dir).agg(
        failures["email"].alias("invalid_email_count"),
        failures["phone"].alias("invalid_phone_count"),
        failures["order_date"].alias("inconsistent_date_count"),
    )


def profile_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the counts of non-numeric or out-of-range ages, prices and quantities."""
    failures = profile.range_failures()
    return _read_raw_fields(spark, data_dir).agg(
        failures["age"].alias("invalid_age_count"),
        failures["unit_price"].alias("invalid_price_count"),
        failures["quantity"].alias("invalid_quantity_count"),
    )


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate email and phone pairs in the raw data."""
    return profile.profile_duplicates(_read_staging(spark, data_dir))


def top_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most duplicated email and phone pairs in the raw data."""
    return profile.top_duplicates(_read_staging(spark, data_dir))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate file loads, detected by content rather than file name."""
    return profile.find_duplicate_loads(_read_staging(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's null count, distinct count, lengths and most frequent value."""
    return profiling.profile_columns(_read_raw_fields(spark, data_dir), ORDER_FIELDS)


def profile_value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the format patterns found in raw phones, dates and numbers."""
    return profiling.profile_value_shapes(
        _read_raw_fields(spark, data_dir), profile.FORMATTED_FIELDS
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return sketches.approx_distinct(_read_raw_fields(spark, data_dir), ORDER_FIELDS)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: raw values that make up more than 1% of their column."""
    frequent = sketches.approx_frequent(_read_raw_fields(spark, data_dir), ORDER_FIELDS)
    return frequent.withColumnRenamed("value", "raw_value")


def suggest_city_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city spellings missing from the lookup, each with the closest known alias."""
    return profile.suggest_city_aliases(
        _read_staging(spark, data_dir), _read_cities(spark, data_dir)
    )


def clean_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's normalized names, email and phone. Invalid values become null."""
    return _load_clean_orders(spark, data_dir).select(
        "staging_id", "first_name", "last_name", "full_name", "email", "phone"
    )


def type_order_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's typed age, date, product, quantity, price and derived columns."""
    return _load_clean_orders(spark, data_dir).select(
        "staging_id",
        "age",
        "age_group",
        "order_date",
        "product_id",
        "quantity",
        "unit_price",
        "customer_segment",
        "total_amount",
    )


def standardize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's standardized city and country, and whether it matched the lookup."""
    enriched = cleansing.standardize_cities(
        _read_staging(spark, data_dir), _read_cities(spark, data_dir)
    )
    return enriched.select(
        "staging_id", "city_alias", "city", "country_code", "matched"
    )


def clean_customer_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed candidates, ranked within each email and phone pair."""
    candidates = routing.build_candidate_table(
        _read_staging(spark, data_dir), _read_cities(spark, data_dir)
    )
    with create_scratch_warehouse(spark).publish() as txn:
        return txn.replace(etl.CANDIDATES, candidates)


def final_customers(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the candidate, accepted and rejected tables, and return the accepted customers."""
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publish() as txn:
        etl.route_staged_rows(
            txn, _read_staging(spark, data_dir), _read_cities(spark, data_dir), run_time
        )
    return warehouse.read(etl.CUSTOMERS)


def rejected_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish every invalid or duplicate staged row, with its reason and the raw row as JSON."""
    rejections = routing.get_staged_rejections(_read_staging(spark, data_dir))
    with create_scratch_warehouse(spark).publish() as txn:
        return txn.replace(
            etl.REJECTED, routing.build_rejected_table(rejections, run_time)
        )


def replay_rejected_records(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Correct and replay the quarantined rows, and return the orders whose outcome changed."""
    staging = _read_staging(spark, data_dir)
    cities = _read_cities(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    with warehouse.publish() as txn:
        etl.route_staged_rows(txn, staging, cities, run_time)
    return replay.replay_rejected(warehouse, staging, cities, run_time)


def customer_etl_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[datetime] = LOAD_CUTOFFS
) -> DataFrame:
    """Merge the staged rows in incremental batches, and return each row's final outcome."""
    warehouse = create_scratch_warehouse(spark)
    incremental.backfill(
        warehouse,
        _read_staging(spark, data_dir),
        _read_cities(spark, data_dir),
        cutoffs,
    )
    return incremental.read_order_outcomes(warehouse)


def candidate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, valid and duplicate candidates."""
    return quality.candidate_summary(_load_clean_orders(spark, data_dir))


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the staged, accepted and rejected row counts."""
    return quality.load_summary(_load_clean_orders(spark, data_dir))


def acceptance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and percentages of staged, accepted and rejected rows."""
    return quality.acceptance_ratios(load_summary(spark, data_dir))


def clean_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of staged rows that are accepted."""
    return quality.clean_rate(load_summary(spark, data_dir))


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected rows by reason."""
    return quality.reject_breakdown(_load_clean_orders(spark, data_dir))


def quality_log(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish the quality metrics from before and after cleansing."""
    metrics = quality.quality_log(_load_clean_orders(spark, data_dir), run_time)
    with create_scratch_warehouse(spark).publish() as txn:
        stored_metrics = txn.replace(etl.QUALITY_LOG, metrics)
    return order_report(stored_metrics, "metric_name", "stage")


def fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of the main fields for candidates and customers."""
    return quality.fill_rates(_load_orders_with_cities(spark, data_dir))


def rule_failures_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag suspect source files by their failure rate per field."""
    return quality.rule_failures_by_file(_load_clean_orders(spark, data_dir))


def repairable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invalid values a simple repair would fix, such as replacing a decimal comma."""
    return repairs.repairable_values(_load_clean_orders(spark, data_dir))


def sample_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 100 rejected rows per reason."""
    return quality.sample_rejects(_read_staging(spark, data_dir))


def segment_order_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the accepted customers by every combination of city, age group and segment."""
    return quality.segment_order_cube(_load_orders_with_cities(spark, data_dir))


def open_customer_accounts(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish new rental accounts for accepted customers without an existing account."""
    existing = read_table(spark, data_dir, "rental_customer")
    orders = _load_clean_orders(spark, data_dir)
    return accounts.create_accounts(
        create_scratch_warehouse(spark), orders, existing, run_time
    )


def link_imports_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental accounts, rentals and spending of each accepted customer."""
    tables = read_tables(spark, data_dir, "rental_customer", "rental", "payment")
    return accounts.link_to_accounts(_load_clean_orders(spark, data_dir), **tables)


def near_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate emails among rows with the same customer name."""
    return identity.find_near_duplicate_emails(_load_clean_orders(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staged rows that are linked by shared emails or phones."""
    return identity.build_identity_clusters(_load_clean_orders(spark, data_dir))


def golden_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rows of each identity cluster into one golden record."""
    return identity.build_golden_records(_load_orders_with_cities(spark, data_dir))


def probabilistic_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each staged row to the row most likely to be the same person, using learned weights."""
    return identity.find_probable_matches(_load_clean_orders(spark, data_dir))


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the accepted customers back to raw text and inject defects deterministically."""
    orders = _load_orders_with_cities(spark, data_dir)
    customers = routing.get_accepted_orders(
        orders, "staging_id", *drills.EXPORTED_FIELDS
    )
    corrupted = drills.corrupt_customers(customers, "staging_id")
    return corrupted.withColumnRenamed("staging_id", "source_staging_id")


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject near-duplicates into the staged rows deterministically."""
    return drills.inject_staging_duplicates(_read_staging(spark, data_dir))
