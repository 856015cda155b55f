"""Exactly-once ingestion of customer CSV files from an input directory into staging."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidyreel.plans.imports.etl import MALFORMED, STAGING, stage_lines
from tidyreel.schemas import RAW_COLUMNS, STAGING_CUSTOMERS
from tidyreel.session import run_concurrently
from tidyreel.sources.lines import LINE_COLUMNS, number_lines, scan_text
from tidyreel.sources.warehouse import Draft, Warehouse
from tidyreel.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    create_table_if_missing,
    create_stream_reader,
    publish_batches,
)

FILE_HEADERS = "file_headers"


def ingest_csv(
    input_dir: str,
    warehouse: Warehouse,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int | None = None,
    line_sep: str | None = None,
    record_lines: int = 1,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Append records from new files to the staging table and quarantine malformed lines.

    Each file's header is also stored to record that the file was ingested.
    """
    create_table_if_missing(
        warehouse,
        STAGING,
        f"{STAGING_CUSTOMERS.columns}, file_id string, line_no bigint",
    )
    create_table_if_missing(warehouse, MALFORMED, LINE_COLUMNS)
    create_table_if_missing(warehouse, FILE_HEADERS, LINE_COLUMNS)

    def process_batch(batch: DataFrame, draft: Draft) -> None:
        lines = number_lines(batch)
        write_tasks = {
            STAGING: lambda: stage_lines(
                draft, lines, clock(), append=True, record_lines=record_lines
            ),
            FILE_HEADERS: lambda: draft.append(
                FILE_HEADERS, lines.filter("line_no = 1")
            ),
        }
        run_concurrently(draft.spark, write_tasks)

    text_stream = scan_text(
        create_stream_reader(warehouse.spark, files_per_batch), input_dir, line_sep
    )
    return publish_batches(text_stream, warehouse, STAGING, process_batch, trigger)


def build_ingestion_report(warehouse: Warehouse) -> DataFrame:
    """Count the staged rows, malformed lines and null fields of every ingested file."""
    release = warehouse.current()
    null_field_count = sum(F.isnull(column).cast("int") for column in RAW_COLUMNS)
    staged_by_file = release.read(STAGING).groupBy("file_id")
    malformed_by_file = release.read(MALFORMED).groupBy("file_id")
    count_columns = ["staged_rows", "malformed_lines", "null_fields"]
    return (
        release.read(FILE_HEADERS)
        .join(
            staged_by_file.agg(
                F.count("*").alias("staged_rows"),
                F.sum(null_field_count).alias("null_fields"),
            ),
            "file_id",
            "left",
        )
        .join(
            malformed_by_file.agg(F.count("*").alias("malformed_lines")),
            "file_id",
            "left",
        )
        .select("file_id", "file_name", *count_columns)
        .fillna(0, count_columns)
    )
