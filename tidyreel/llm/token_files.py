"""Store a corpus as flat token id files that a training job can memory-map.

A dataset is a folder of shards in ascending ``doc_id`` order. All numbers are little-endian:

- ``<shard>.tokens``: token ids as uint16, or uint32 for a larger vocabulary.
- ``<shard>.offsets``: uint64 offsets into the tokens; document i spans ``offsets[i:i + 2]``.
- ``<shard>.docs``: the int64 ``doc_id`` of each document.
- ``manifest``: a Parquet table of the shards. ``base`` is the token count of all preceding shards.

Each task attempt writes to a unique name and the manifest is written last, so files from a lost
executor or an aborted run are never read. File I/O goes through Arrow and supports shared mounts,
HDFS, S3 and GCS.
"""

from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidyreel.llm.batches import (
    Batches,
    document_slices,
    select_id_and_text,
    map_batches,
)
from tidyreel.llm.ragged import bounded_ranges, to_binary
from tidyreel.llm.tokenizing import ID_TYPE, load_encoder, smallest_id_dtype
from tidyreel.sources.folders import Folder
from tidyreel.sources.scratch import materialize, scratch_scope

_OFFSET_TYPE = np.dtype("<u8")
_DOC_TYPE = np.dtype("<i8")
_MANIFEST_SCHEMA = (
    "shard string, id_type string, n_docs long, null_ids long, n_tokens long"
)
_IDS_PER_BATCH = 2 << 20


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write a new dataset with one shard per partition.

    Null or empty text encodes to just ``end_id``, and text is never truncated. Null ids sort first,
    and rows with duplicate ids are all written, ordered by text. Empty input produces an empty
    manifest. Raises ``FileExistsError`` if the folder already contains a dataset.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.holds("manifest"):
        raise FileExistsError(f"{folder} already holds token files")

    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    write_shard = partial(
        _write_shard, folder=target.address, tokenizer=tokenizer, end_id=end_id
    )
    # An unpartitioned window is safe here because there is only one row per task.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with scratch_scope(spark):
        shards = materialize(map_batches(sorted_docs, write_shard, _MANIFEST_SCHEMA))
        manifest = shards.withColumn(
            "base", F.zeroifnull(F.sum("n_tokens").over(preceding_shards))
        )
        manifest.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in a dataset.

    ``start`` is the document's global token offset. ``ids`` contains packed uint32 token ids.
    """
    if not Folder(spark, f"{folder}/manifest").holds("_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no complete set of token files")
    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )
    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        partial(_read_shards, folder=Folder(spark, folder).address),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(batches: Batches, folder: str, tokenizer: str, end_id: int) -> Batches:
    slices = document_slices(batches)
    if (first_slice := next(slices, None)) is None:
        return
    encoder = load_encoder(tokenizer)
    id_type = smallest_id_dtype(max(encoder.largest_id, end_id))
    shard = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}"
    filesystem, root = _resolve_filesystem(folder)
    filesystem.create_dir(root)

    totals = {"n_docs": 0, "null_ids": 0, "n_tokens": 0}
    with (
        filesystem.open_output_stream(f"{root}/{shard}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{root}/{shard}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{root}/{shard}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_TYPE))
        for doc_ids, texts in chain([first_slice], slices):
            token_ids, bounds = encoder.encode(texts, end_id)
            tokens_file.write(token_ids.astype(id_type))
            offsets_file.write((bounds[1:] + totals["n_tokens"]).astype(_OFFSET_TYPE))
            docs_file.write(doc_ids.fill_null(0).to_numpy().astype(_DOC_TYPE))
            totals["n_docs"] += len(doc_ids)
            totals["null_ids"] += doc_ids.null_count
            totals["n_tokens"] += len(token_ids)
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "id_type": id_type.str, **totals}]
    )


def _read_shards(manifest: Batches, folder: str) -> Batches:
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with (
            _open(folder, f"{shard['shard']}.tokens") as tokens_file,
            _open(folder, f"{shard['shard']}.offsets") as offsets_file,
            _open(folder, f"{shard['shard']}.docs") as docs_file,
        ):
            bounds = _read_array_range(
                offsets_file, _OFFSET_TYPE, 0, shard["n_docs"] + 1
            ).view("<i8")
            for row_range in bounded_ranges(bounds, _IDS_PER_BATCH):
                offsets = bounds[row_range.start : row_range.stop + 1]
                token_ids = _read_array_range(
                    tokens_file, np.dtype(shard["id_type"]), offsets[0], offsets[-1]
                )
                is_null = np.arange(row_range.start, row_range.stop) < shard["null_ids"]
                doc_ids = _read_array_range(
                    docs_file, _DOC_TYPE, row_range.start, row_range.stop
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, mask=is_null),
                        "start": offsets[:-1] + shard["base"],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary(
                            token_ids.astype(ID_TYPE), offsets - offsets[0]
                        ),
                    }
                )


def _read_array_range(
    file: pa.NativeFile, dtype: np.dtype, start: int, stop: int
) -> np.ndarray:
    """Read elements ``start:stop`` from a binary array file, raising if the file is truncated."""
    file.seek(start * dtype.itemsize)
    return np.frombuffer(
        file.read_buffer((stop - start) * dtype.itemsize), dtype, stop - start
    )


def _open(folder: str, name: str) -> pa.NativeFile:
    """Memory-map a locally mounted file, or open a remote file for range reads."""
    filesystem, root = _resolve_filesystem(folder)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return (pa.memory_map if is_local else filesystem.open_input_file)(f"{root}/{name}")


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
