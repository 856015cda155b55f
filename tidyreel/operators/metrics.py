"""Helpers for combining labelled results into long-format reports."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns are set to null."""
    result, *others = dfs
    for df in others:
        result = result.unionByName(df, allowMissingColumns=fill_missing)
    return result


def stack_metrics(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with each DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def compute_metrics(
    df: DataFrame, metrics: Mapping[str, Column], label_col: str, value_col: str
) -> DataFrame:
    """Compute several aggregates in one scan and return one ``(label_col, value_col)`` row for each.

    Every metric gets a row, even if ``df`` is empty.
    """
    wide = df.agg(*[metric.alias(name) for name, metric in metrics.items()])
    return wide.unpivot([], None, label_col, value_col)


def write_with_metrics(
    write: Callable[[DataFrame], object], df: DataFrame, **metrics: Column
) -> dict[str, Any]:
    """Write ``df`` and return the metrics observed during the write, without another scan."""
    observation = Observation()
    write(
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return observation.get


def order_report(report: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a report that has a fixed number of rows, such as one per metric, without a shuffle."""
    return report.coalesce(1).orderBy(*order)
