"""The end-to-end customer import, from CSV files to published tables.

Each step writes to a draft release, so a run is published atomically. A run that is interrupted
or fails validation leaves the existing tables unchanged.
"""

import logging
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators.constraints import write_validated
from tidyreel.operators.keys import assign_surrogate_keys
from tidyreel.operators.metrics import write_with_metrics
from tidyreel.operators.writes import apply_defaults
from tidyreel.plans.imports import quality, routing
from tidyreel.plans.imports.cleansing import built_in_city_lookup
from tidyreel.plans.imports.profile import profile_staging
from tidyreel.schemas import (
    CITY_LOOKUP,
    FINAL_CUSTOMERS,
    RAW_COLUMNS,
    STAGING_CUSTOMERS,
)
from tidyreel.session import run_concurrently
from tidyreel.sources.csv import (
    merge_multiline_records,
    validate_csv_lines,
    with_csv_fields,
)
from tidyreel.sources.lines import read_lines
from tidyreel.sources.scratch import scratch_scope
from tidyreel.sources.warehouse import Draft, Warehouse

STAGING = STAGING_CUSTOMERS.name
CITIES = CITY_LOOKUP.name
MALFORMED = "malformed_lines"
PROFILE = "staging_profile"
CANDIDATES = "clean_customer_candidates"
CUSTOMERS = FINAL_CUSTOMERS.name
REJECTED = "rejected_records"
QUALITY_LOG = "quality_log"

_STAGED_ROWS = "staged_rows"
_LINE_KEY = ("file_id", "line_no")

log = logging.getLogger(__name__)


class LoadCounts(NamedTuple):
    """The staged, accepted and rejected row counts of an import."""

    staged: int
    accepted: int
    rejected: int


def stage_lines(
    draft: Draft,
    lines: DataFrame,
    run_time: datetime,
    *,
    append: bool,
    record_lines: int = 1
) -> int:
    """Stage numbered CSV lines, quarantine malformed ones, and return the total staging row count.

    Ids follow file and line order, and continue from the existing ids when appending. Each staged
    row also keeps its ``file_id`` and ``line_no``. A record may span up to ``record_lines`` lines
    if the line breaks are inside quotes.
    """
    if record_lines > 1:
        lines = merge_multiline_records(lines, RAW_COLUMNS, record_lines)
    existing_count = draft.marks.get(_STAGED_ROWS, 0) if append else 0
    validated = validate_csv_lines(lines, len(RAW_COLUMNS))
    with_ids = assign_surrogate_keys(
        validated, "staging_id", _LINE_KEY, existing_count + 1, wanted="is_record"
    )
    is_record = F.col("is_record")
    parsed = apply_defaults(
        with_csv_fields(with_ids, RAW_COLUMNS), STAGING_CUSTOMERS, run_time
    )
    parsed = parsed.withColumns(
        {
            "source_file": F.col("file_name"),
            "line_text": F.when(~is_record, F.col("line_text")),
        }
    )

    init_table = draft.declare if append else draft.reset
    init_table(STAGING, parsed.select(*STAGING_CUSTOMERS.names, *_LINE_KEY).schema)
    init_table(MALFORMED, lines.schema)
    write = partial(draft.route, table=F.when(is_record, STAGING).otherwise(MALFORMED))
    new_count = write_with_metrics(write, parsed, staged=F.count_if(is_record))[
        "staged"
    ]
    draft.marks[_STAGED_ROWS] = existing_count + new_count
    log.info(
        "staged %d rows; the staging table holds %d",
        new_count,
        existing_count + new_count,
    )
    return existing_count + new_count


def route_staged_rows(
    draft: Draft, staging: DataFrame, cities: DataFrame, run_time: datetime
) -> LoadCounts:
    """Rebuild the candidate, customer and rejected tables from ``staging``.

    Raises `ConstraintError` if the customer rows violate a table constraint.
    """
    candidates = routing.classify_candidates(staging, cities)
    candidates = draft.replace(CANDIDATES, candidates, hidden=routing.REJECTION_COLUMNS)

    def write_accepted() -> int:
        customers = routing.build_customer_table(candidates, run_time)
        return write_validated(
            partial(draft.replace, CUSTOMERS), customers, FINAL_CUSTOMERS
        )

    def write_rejected() -> int:
        rejected = routing.build_rejected_table(
            routing.get_candidate_rejections(candidates), run_time
        )
        return write_with_metrics(
            partial(draft.replace, REJECTED), rejected, n=F.count("*")
        )["n"]

    accepted_count, rejected_count = run_concurrently(
        draft.spark, {CUSTOMERS: write_accepted, REJECTED: write_rejected}
    ).values()
    counts = LoadCounts(accepted_count + rejected_count, accepted_count, rejected_count)
    log.info("of %d staged rows, %d were accepted and %d rejected", *counts)
    return counts


def transform_staging(
    draft: Draft, cities: DataFrame, run_time: datetime
) -> LoadCounts:
    """Rebuild the profile, the routed tables and the quality log from the stored staging table.

    The city lookup used for the run is stored alongside them.
    """
    staging = draft.read(STAGING)
    steps = {
        CITIES: lambda: draft.replace(CITIES, cities),
        PROFILE: lambda: draft.replace(PROFILE, profile_staging(staging)),
        CUSTOMERS: lambda: route_staged_rows(draft, staging, cities, run_time),
    }
    counts = run_concurrently(draft.spark, steps)[CUSTOMERS]
    metrics = quality.build_quality_log_from_tables(
        draft.read(CANDIDATES), draft.read(CUSTOMERS), run_time
    )
    draft.replace(QUALITY_LOG, metrics)
    return counts


def load_customer_csv(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    line_sep: str | None = None,
    record_lines: int = 1,
) -> int:
    """Append a folder of CSV files to the staging table and return its total row count."""
    with scratch_scope(spark), Warehouse(spark, output_folder).publish() as draft:
        lines = read_lines(spark, input_folder, line_sep)
        return stage_lines(
            draft, lines, run_time, append=True, record_lines=record_lines
        )


def run_customer_etl(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    cities: DataFrame | None = None,
    line_sep: str | None = None,
    record_lines: int = 1,
) -> LoadCounts:
    """Import a folder of CSV files, replacing all tables of the warehouse at ``output_folder``.

    Every non-header line is classified as malformed, rejected or accepted. The staged rows, their
    profile, the candidates and the quality log are published as well.
    """
    if cities is None:
        cities = built_in_city_lookup(spark)
    with scratch_scope(spark), Warehouse(spark, output_folder).publish() as draft:
        lines = read_lines(spark, input_folder, line_sep)
        stage_lines(draft, lines, run_time, append=False, record_lines=record_lines)
        return transform_staging(draft, cities, run_time)
