"""Read text files into DataFrames of numbered lines, the input to the CSV and dump parsers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidyreel.operators.metrics import union_all
from tidyreel.sources.scratch import materialize

LINE_COLUMNS = (
    "file_id string, folder string, file_name string, line_no bigint, line_text string"
)

_SPLIT_KEY = ["file_id", "split_start"]
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def scan_text(
    reader: DataFrameReader | DataStreamReader,
    folder: str | Sequence[str],
    line_sep: str | None = None,
) -> DataFrame:
    """Read all UTF-8 files under ``folder`` as batch or streaming input for `number_lines`.

    If ``line_sep`` is not set, LF, CR and CRLF are all treated as line separators.
    """
    text_df = reader.text(folder, lineSep=line_sep, recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(text_df: DataFrame) -> DataFrame:
    """Convert the output of `scan_text` to numbered lines with the `LINE_COLUMNS` schema.

    ``file_id`` is the file's path, ``folder`` is the name of its parent folder, and ``line_no``
    starts at 1.
    """
    return number_scans({"text": text_df})["text"]


def number_scans(
    scans: Mapping[str, DataFrame], end_marker: str | None = None
) -> dict[str, DataFrame]:
    """Number the lines of several scans, dropping each file's ``end_marker`` and all later lines.

    Large files are read as parallel splits. A first pass over all scans counts the lines in each
    split and locates the markers. The returned DataFrames reread the files and offset each split by
    the line count of earlier splits, which avoids copying or sorting the text. A line that was not
    seen in the first pass raises an error.
    """
    spark = next(iter(scans.values())).sparkSession
    # Pin the splits, which otherwise depend on the executor count and could change between passes.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)

    position = F.monotonically_increasing_id()
    indexed_scans = {
        name: df.withColumn("position", position) for name, df in scans.items()
    }
    marker_position = F.when(F.col("line_text") == end_marker, F.col("position"))
    split_bounds = (
        union_all(indexed_scans.values())
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.min(marker_position).alias("end"),
        )
    )
    running_window = Window.partitionBy("file_id").orderBy("split_start")
    offset = F.sum(F.col("last") - F.col("first") + 1).over(running_window) - F.col(
        "last"
    )
    metadata_columns = {
        "end_no": F.min(F.col("end") + F.col("shift")).over(running_window),
        "folder": _path_part(-2),
        "file_name": _path_part(-1),
    }
    splits = materialize(
        split_bounds.withColumn("shift", offset).withColumns(metadata_columns)
    )

    line_no_expr = """if(position BETWEEN first AND last, position + shift,
        raise_error(file_id || ' changed while it was read')) AS line_no"""
    return {
        name: df.join(splits, _SPLIT_KEY, "left")
        .filter("end_no IS NULL OR position + shift < end_no")
        .selectExpr("file_id", "folder", "file_name", line_no_expr, "line_text")
        for name, df in indexed_scans.items()
    }


def read_lines(
    spark: SparkSession, folder: str, line_sep: str | None = None
) -> DataFrame:
    """Return the numbered lines of all files under ``folder``."""
    return number_lines(scan_text(spark.read, folder, line_sep))


def _path_part(index: int) -> Column:
    part = F.substring_index(F.substring_index("file_id", "/", index), "/", 1)
    # Paths are percent-encoded but "+" is literal, so escape it to avoid decoding it as a space.
    return F.url_decode(F.replace(part, F.lit("+"), F.lit("%2B")))
