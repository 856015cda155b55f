"""Helpers for reading Parquet file streams and publishing each micro-batch exactly once."""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tidyreel.sources.scratch import scratch_scope
from tidyreel.sources.warehouse import DELETED_COLUMN, Draft, Warehouse

# Keyword arguments for ``DataStreamWriter.trigger``, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# By default, Spark ignores incoming files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader, optionally limited to ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories using the given schema."""
    reader = create_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(folder, recursiveFileLookup=True)


def publish_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, Draft], object],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that publishes each micro-batch as one warehouse release.

    The batch ID is committed with the tables. If the query stops between publishing and
    checkpointing, Spark replays the batch and the replay is skipped. The checkpoint is stored
    in the warehouse under ``stream_name`` so that it stays with the data.
    """
    last_batch_key = f"last batch of {stream_name}"

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.current().marks.get(last_batch_key, -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(warehouse.spark), warehouse.publish() as draft:
            process_batch(batch, draft)
            draft.marks[last_batch_key] = batch_id

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_checkpoints/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(publish_batch)
        .start()
    )


def upsert_streaming_aggregate(
    aggregate: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a keyed table, writing only the keys that change.

    There is no watermark, so late rows are never dropped and the state holds one row per key.
    """
    create_table_if_missing(
        warehouse, table, aggregate.drop(DELETED_COLUMN).schema, keys
    )
    return publish_batches(
        aggregate,
        warehouse,
        table,
        lambda batch, draft: draft.upsert(table, batch),
        trigger,
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def create_table_if_missing(
    warehouse: Warehouse, table: str, schema: StructType | str, keys: Sequence[str] = ()
) -> None:
    """Publish an empty table if it does not exist, so it can be read before any data arrives."""
    if table not in warehouse.current().table_names():
        with warehouse.publish() as draft:
            draft.declare(table, schema, keys)


def seed_table(
    warehouse: Warehouse, table: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Publish a keyed table with ``df`` as its initial data, unless the table already exists."""
    if table not in warehouse.current().table_names():
        with warehouse.publish() as draft:
            draft.declare(table, df.schema, keys)
            draft.upsert(table, df.repartitionByRange(*keys))
