"""Read corpus tables and join documents with per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.operators.metrics import union_all

CORPUS_TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}

# With a few numeric columns, this many rows take tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def read_corpus(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the table stored in ``<folder>/<table_name>.parquet``."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def corpus_version(spark: SparkSession, folder: str, *table_names: str) -> int:
    """Return a hash that changes when a table's non-empty files are added, removed or rewritten."""
    file_hash = F.expr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) file"
    )
    file_hashes = union_all(
        read_corpus(spark, folder, name).select(file_hash) for name in table_names
    )
    return file_hashes.distinct().agg(F.zeroifnull(F.bit_xor("file"))).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small, materialised numeric table to avoid shuffling the texts.

    Larger tables fall back to a shuffle join, with the same result.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_key() -> list[Column]:
    """Return ``doc_id`` and ``text_hash``, a document key that tolerates null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def join_on_text_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents with results on `text_key`, aliasing the sides as ``docs`` and ``found``."""
    join_condition = F.expr(
        "docs.doc_id <=> found.doc_id AND xxhash64(docs.text) = found.text_hash"
    )
    return docs.alias("docs").join(results.alias("found"), join_condition, how)
