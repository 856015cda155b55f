"""Helpers for building small tables and comparing results."""

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tidyreel.operators.slicing import HOT_GROUP_SETTING
from tidyreel.schemas import ORDER_FIELDS
from tidyreel.session import build_session
from tidyreel.sources.literals import create_literal_table
from tidyreel.tablespec import TableSpec

NOW = datetime(2026, 7, 1)

SPLIT_SMALL_GROUPS_CONF = {
    HOT_GROUP_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A synthetic order that passes all validation rules.
VALID_ORDER = "ada,lune,ada@mail.test,5550000001,30,izmir,TR,2026-01-05,7,2,10.00"


def data_folder(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def local_session() -> SparkSession:
    """Build a small local session in a daylight saving time zone to expose UTC assumptions."""
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Allow one retry per task, since tasks can fail and be retried on a cluster.
    return build_session("local[*,2]", conf)


def session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a new session in the same application with the given config overrides."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def make_table(spark: SparkSession, spec: TableSpec, *rows: Mapping) -> DataFrame:
    """Build a DataFrame with all columns of ``spec``, filling omitted values with null."""
    values = [[row.get(name) for name in spec.names] for row in rows]
    return create_literal_table(spark, values, spec.schema.toNullable().toDDL())


def order(staging_id: int, **overrides: str | None) -> dict:
    """Build a staging row from valid defaults and the given raw field overrides."""
    values = dict(zip(ORDER_FIELDS, VALID_ORDER.split(","))) | overrides
    return {
        "staging_id": staging_id,
        **{f"{name}_raw": value for name, value in values.items()},
    }


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a table's rows as tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def with_approx_floats(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row
        )

    expected_rows = sorted(map(tuple, expected), key=sort_key)
    assert sorted(collect_rows(actual), key=sort_key) == [
        with_approx_floats(row) for row in expected_rows
    ]


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a DataFrame matches the column names, types and rows of a reference SQL query."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert [_normalize_type_name(data_type) for data_type in actual.schema.types] == [
        _normalize_type_name(data_type) for data_type in expected.schema.types
    ]
    assert_rows(actual, collect_rows(expected))


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
