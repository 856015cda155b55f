"""Run vectorised Python functions on size-limited Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidyreel.functions.logic import ColumnOrName
from tidyreel.llm.ragged import bounded_ranges, lengths_to_bounds
from tidyreel.session import configure_worker_pythonpath

# Bytes of text that a task processes at once. A longer text gets its own slice.
SLICE_BYTES = 2 << 20

# Size limit for Arrow batches sent to Python, unless set in the session. Spark defaults to 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

_ROWS_PER_BATCH = 256

Batches = Iterator[pa.RecordBatch]

_worker_caches: list = []


def kept_while_used(load: Callable) -> Callable:
    """Cache the latest result of ``load`` on the worker until a task finishes without using it."""
    _worker_caches.append(lru_cache(maxsize=1)(load))
    return _worker_caches[-1]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""
    _configure_session(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_cleanup(func(batches)), schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows with ``func``, which takes a row's values and returns output tuples."""
    row_type = to_arrow_type(StructType.fromDDL(schema))

    def process_rows(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                input_rows = zip(
                    *batch.slice(offset, _ROWS_PER_BATCH).to_pydict().values()
                )
                output_rows = [row for values in input_rows for row in func(*values)]
                yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return map_batches(df, process_rows, schema)


def map_text(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply a vectorised function returning one value per text. Nulls are passed as empty text."""

    def process_slices(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = (
            texts[rows] for texts in arrays for rows in _text_ranges(texts, SLICE_BYTES)
        )
        return _with_memory_cleanup(func(texts.fill_null("")) for texts in slices)

    _configure_session(SparkSession.active())
    return F.arrow_udf(process_slices, result_type)(text)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text"
    )


def document_slices(
    batches: Batches, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Split `select_id_and_text` batches into ``(ids, texts)`` slices of about ``slice_bytes``."""
    for batch in batches:
        for rows in _text_ranges(batch["text"], slice_bytes):
            yield batch["doc_id"][rows], batch["text"][rows]


def _configure_session(spark: SparkSession) -> None:
    configure_worker_pythonpath(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _with_memory_cleanup(results: Iterable) -> Iterator:
    """Yield the results, then release memory the worker would otherwise retain across tasks."""
    # Sharing one allocator lets Arrow and NumPy reuse each other's freed memory.
    pa.set_memory_pool(pa.system_memory_pool())
    cache_stats = {cache: cache.cache_info() for cache in _worker_caches}
    has_results = False
    for result in results:
        has_results = True
        yield result
    for cache, initial_stats in cache_stats.items():
        if has_results and cache.cache_info() == initial_stats:
            cache.cache_clear()
    pa.system_memory_pool().release_unused()


def _text_ranges(texts: pa.Array, slice_bytes: int) -> Iterator[slice]:
    return bounded_ranges(
        lengths_to_bounds(pc.binary_length(texts).fill_null(0).to_numpy()), slice_bytes
    )
