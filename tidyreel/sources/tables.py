"""Read input tables from a data folder.

A data folder is either a published warehouse or a plain folder that stores each table as
``<name>.parquet`` (a single file or a folder of files). Schemas are fixed and never inferred.
"""

from pyspark.sql import DataFrame, SparkSession

from tidyreel.schemas import INPUT_TABLES
from tidyreel.sources.folders import Folder
from tidyreel.sources.warehouse import Warehouse


def table_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of all tables that `read_tables` can read from a data folder."""
    release = Warehouse(spark, folder).current()
    if release.number:
        return release.table_names()
    entries = Folder(spark, folder).names()
    return [name for name in INPUT_TABLES if f"{name}.parquet" in entries]


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables by name. Warehouse tables are all read from the same release."""
    release = Warehouse(spark, folder).current()
    if release.number:
        return {name: release.read(name) for name in names}
    return {
        name: spark.read.schema(INPUT_TABLES[name].schema).parquet(
            f"{folder}/{name}.parquet"
        )
        for name in names
    }


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a single table by name."""
    return read_tables(spark, folder, name)[name]
