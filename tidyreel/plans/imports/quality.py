"""Import data quality reports. ``orders`` are staged rows after `cleansing.clean_orders`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.functions.contacts import EMAIL_PATTERN
from tidyreel.functions.numbers import money_sum, percent
from tidyreel.functions.text import matches
from tidyreel.operators.dedup import count_excess_duplicates, keep_latest
from tidyreel.operators.metrics import compute_metrics, order_report
from tidyreel.operators.ranking import sample_per_group
from tidyreel.plans.imports.cleansing import (
    CONTACT_KEY,
    DUPLICATE_REASON,
    INVALID_REASONS,
    RECENCY_ORDER,
    REQUIRED_FIELDS,
    is_valid,
)
from tidyreel.plans.imports.routing import (
    get_accepted_orders,
    get_latest_orders,
    get_staged_rejections,
)
from tidyreel.sources.scratch import materialize

RUN_NAME = "customer_etl_run"
FILL_RATE_FIELDS = ("full_name", "email", "phone", "age", "city", "order_date")

# A file is suspect when a field fails in at least this many rows and its failure rate exceeds this
# multiple of the overall rate.
SUSPECT_MIN_FAILURES = 5
SUSPECT_RATE_FACTOR = 3


def candidate_summary(orders: DataFrame) -> DataFrame:
    """Count total, valid and duplicate candidates. An invalid row can also be a duplicate."""
    return orders.agg(
        F.count("*").alias("candidate_count"),
        F.count_if(is_valid()).alias("valid_candidate_count"),
        count_excess_duplicates(CONTACT_KEY).alias("duplicate_candidate_count"),
    )


def load_summary(orders: DataFrame) -> DataFrame:
    """Return one row with ``staging_count``, ``final_count`` and ``rejected_count``."""
    totals = get_latest_orders(orders, staged=F.count("*")).selectExpr(
        "coalesce(sum(staged), 0) AS staging_count", "count_if(valid) AS final_count"
    )
    return totals.withColumn(
        "rejected_count", F.col("staging_count") - F.col("final_count")
    )


def acceptance_ratios(summary: DataFrame) -> DataFrame:
    """Unpivot a `load_summary` to one row per category, with its percentage of the staged rows."""
    counts = [
        F.col(f"{name}_count").alias(name) for name in ("staging", "final", "rejected")
    ]
    return summary.unpivot("staging_count", counts, "category", "row_count").select(
        "category",
        "row_count",
        percent(F.col("row_count"), F.col("staging_count")).alias("ratio_percent"),
    )


def clean_rate(summary: DataFrame) -> DataFrame:
    """Return the count and percentage of accepted rows from a `load_summary`."""
    return summary.select(
        F.col("final_count").alias("final_clean_rows"),
        percent(F.col("final_count"), F.col("staging_count")).alias(
            "clean_data_percent"
        ),
    )


def reject_breakdown(orders: DataFrame) -> DataFrame:
    """Count rejected rows by reason, most frequent first, without building the rejected table."""
    projected = orders.select(*CONTACT_KEY, *RECENCY_ORDER, "invalid")
    reason_aggs = {
        reason: F.count_if(F.col("invalid") == reason) for reason in INVALID_REASONS
    }
    contacts = keep_latest(
        projected,
        CONTACT_KEY,
        RECENCY_ORDER,
        valid=F.count_if(is_valid()),
        **reason_aggs,
    )
    totals = {reason: F.sum(reason) for reason in INVALID_REASONS}
    totals[DUPLICATE_REASON] = F.sum("valid") - F.count_if(is_valid())
    counts = compute_metrics(contacts, totals, "reject_reason", "rejected_count")
    nonzero_counts = counts.filter("rejected_count > 0")
    return order_report(nonzero_counts, F.desc("rejected_count"), "reject_reason")


def quality_log(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Count rows, invalid emails and duplicates before cleansing and among the accepted orders.

    Both stages share one per-contact aggregation, so the orders are scanned once.
    """
    contacts = get_latest_orders(orders, staged=F.count("*"))
    return _aggregate_quality_log(
        contacts.withColumn("surplus", F.col("staged") - 1), run_time
    )


def build_quality_log_from_tables(
    candidates: DataFrame, customers: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute the same metrics as `quality_log` from an import's stored tables."""
    before = candidates.selectExpr(
        *CONTACT_KEY, "1 AS staged", "int(rn > 1) AS surplus", "false valid"
    )
    return _aggregate_quality_log(
        before.union(customers.selectExpr(*CONTACT_KEY, "0", "0", "true")), run_time
    )


def fill_rates(orders: DataFrame) -> DataFrame:
    """Compute the non-null rate of the main fields. ``orders`` must also include ``city``."""
    non_null_counts = {f"with_{field}": F.count(field) for field in FILL_RATE_FIELDS}
    contacts = get_latest_orders(
        orders, *FILL_RATE_FIELDS, staged=F.count("*"), **non_null_counts
    )

    def build_rate(stage: str, field: str, count: Column, total: Column) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(field).alias("column_name"),
            F.zeroifnull(count).alias("filled_count"),
            percent(count, total).alias("fill_rate"),
        )

    rates, valid = [], F.col("valid")
    for field in FILL_RATE_FIELDS:
        rates.append(
            build_rate("candidates", field, F.sum(f"with_{field}"), F.sum("staged"))
        )
        rates.append(
            build_rate(
                "final",
                field,
                F.count_if(valid & F.isnotnull(field)),
                F.count_if(valid),
            )
        )
    report = contacts.agg(F.array(rates).alias("rates")).select(F.inline("rates"))
    return order_report(report, "stage", "column_name")


def rule_failures_by_file(orders: DataFrame) -> DataFrame:
    """Return each file's failure rate per field, and flag rates far above the overall rate."""
    file_counts = orders.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        *[F.count_if(F.isnull(field)).alias(field) for field in REQUIRED_FIELDS],
    )
    failures = file_counts.unpivot(
        ["source_file", "row_count"], None, "field_name", "failed_count"
    )
    field_totals = failures.groupBy("field_name").agg(
        F.sum("row_count").cast("decimal(18,0)").alias("all_rows"),
        F.sum("failed_count").cast("decimal(18,0)").alias("all_failed"),
    )
    failed_count = F.col("failed_count")
    row_count = F.col("row_count")
    is_outlier = failed_count * F.col(
        "all_rows"
    ) > row_count * SUSPECT_RATE_FACTOR * F.col("all_failed")
    # The totals are safe to broadcast: they have only one row per required field.
    return failures.join(F.broadcast(field_totals), "field_name").select(
        "source_file",
        "field_name",
        "row_count",
        "failed_count",
        percent(failed_count, row_count).alias("failed_percent"),
        ((failed_count >= SUSPECT_MIN_FAILURES) & is_outlier).alias("suspect"),
    )


def sample_rejects(staging: DataFrame, size: int = 100) -> DataFrame:
    """Return a deterministic sample of ``size`` rejected rows per reason for manual review."""
    rejections = materialize(
        get_staged_rejections(staging).select("staging_id", "reject_reason")
    )
    counts = rejections.groupBy("reject_reason").agg(F.count("*").alias("reason_count"))
    sample = sample_per_group(rejections, ["reject_reason"], "staging_id", size)
    return sample.join(counts, "reject_reason").select(
        "staging_id", "reject_reason", "reason_count"
    )


def segment_order_cube(orders: DataFrame) -> DataFrame:
    """Aggregate the accepted customers by every combination of city, age group and segment."""
    dimensions = ["city", "age_group", "customer_segment"]
    customers = get_accepted_orders(orders, *dimensions, "age", "total_amount")
    # Pre-aggregate at the finest grain, because the cube expands each input row into eight.
    base_totals = customers.groupBy(*dimensions).agg(
        F.count("*").alias("rows"),
        F.sum("total_amount").alias("sales"),
        F.sum("age").alias("ages"),
    )
    return base_totals.cube(*dimensions).agg(
        F.sum("rows").alias("customers"),
        money_sum("sales", "decimal(24,2)").alias("total_amount"),
        (F.sum("ages") / F.sum("rows")).alias("mean_age"),
    )


def _aggregate_quality_log(df: DataFrame, run_time: datetime) -> DataFrame:
    """Aggregate the quality metrics for before and after cleansing.

    Each input row contributes ``staged`` orders, ``surplus`` duplicates and, if ``valid``, one
    customer.
    """
    valid, staged = F.col("valid"), F.col("staged")
    is_invalid_email = ~matches("email", EMAIL_PATTERN).eqNullSafe(True)
    accepted_contact_count = F.count_distinct(F.when(valid, F.struct(*CONTACT_KEY)))
    metrics = {
        "before row_count": F.sum(staged),
        "before invalid_email_count": F.sum(F.when(is_invalid_email, staged)),
        "before duplicate_count": F.sum("surplus"),
        "after row_count": F.count_if(valid),
        "after invalid_email_count": F.count_if(valid & is_invalid_email),
        "after duplicate_count": F.count_if(valid) - accepted_contact_count,
        "after rejected_count": F.sum(staged) - F.count_if(valid),
    }
    report = compute_metrics(df, metrics, "label", "value").select(
        F.lit(RUN_NAME).alias("run_name"),
        F.substring_index("label", " ", 1).alias("stage"),
        F.substring_index("label", " ", -1).alias("metric_name"),
        F.zeroifnull("value").cast("decimal(18,4)").alias("metric_value"),
        F.lit("count").alias("metric_unit"),
        timestamp_ntz_lit(run_time).alias("measured_at"),
    )
    return order_report(report, "metric_name", "stage")
