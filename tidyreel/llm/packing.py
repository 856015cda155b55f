"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g unused tokens. Each piece is placed to
minimize the sum of N(g) squared (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006). This keeps many different gap sizes available, so later pieces tend to find an exact fit.
The algorithm assumes an unbounded stream, so a pool's final pieces open a new sequence only as a
last resort.
"""

from collections import defaultdict, deque
from functools import partial
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidyreel.llm.batches import (
    Batches,
    document_slices,
    select_id_and_text,
    map_batches,
)
from tidyreel.llm.ragged import ragged_indices, to_binary
from tidyreel.llm.tokenizing import load_encoder

# Each pool is a partition, packed independently. At this size, waste in its last sequences is negligible.
DOCUMENTS_PER_POOL = 10_000

_PLACEMENT_SCHEMA = "sequence_id long, offset long"
_LOOKAHEAD_BATCHES = 2


class SumOfSquaresPacker:
    """Bin packer that tracks the open sequences of one pool. Ties go to the smallest gap."""

    _LAST_RESORT, _ABSENT = 1 << 29, 1 << 30

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._tokens, self._all_tokens = 0, inf
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when N(g) is decremented or incremented, indexed by gap size g.
        self._on_leaving = np.full(capacity + 1, self._ABSENT, np.int32)
        self._on_entering = np.ones(capacity + 1, np.int32)
        self._on_leaving[capacity] = self._on_entering[0] = 0

    def announce_end(self, remaining_tokens: int) -> None:
        """Set the remaining token count, so new sequences are avoided once existing ones have room."""
        self._all_tokens = self._tokens + remaining_tokens

    def place(self, length: int) -> tuple[int, int]:
        """Place one piece and return its sequence index and its offset within that sequence."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._opened * self._capacity >= self._all_tokens:
            self._on_leaving[self._capacity] = self._LAST_RESORT
        self._tokens += length
        remaining_gap = int(
            (self._on_leaving[length:] + self._on_entering[:-length]).argmin()
        )
        gap = remaining_gap + length
        if gap == self._capacity:
            sequence_index, self._opened = self._opened, self._opened + 1
        else:
            sequence_index = self._with_gap[gap].pop()
            self._recount(gap)
        if remaining_gap:
            self._with_gap[remaining_gap].append(sequence_index)
            self._recount(remaining_gap)
        return sequence_index, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._on_leaving[gap] = 1 - 2 * count if count else self._ABSENT
        self._on_entering[gap] = 1 + 2 * count


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Split documents with `split_into_pieces` and assign them to sequences with `pack_pieces`."""
    return pack_pieces(
        split_into_pieces(docs, tokenizer, end_id, capacity),
        capacity,
        estimate_pool_count(docs),
    )


def estimate_pool_count(docs: DataFrame) -> int:
    """Return the number of pools to use, based on the document count."""
    return max(1, ceil(docs.count() / DOCUMENTS_PER_POOL))


def split_into_pieces(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Encode each text, append ``end_id``, and split only those longer than ``capacity``.

    Returns ``(doc_id, piece, start, length, ids)``, with ``ids`` as unsigned 32-bit integers. A
    null or empty text yields one piece containing only ``end_id``. Rows with a null or duplicate id
    are processed normally, and empty input yields no pieces.
    """
    split_fn = partial(
        _tokenize_and_split, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(docs), split_fn, schema)


def pack_pieces(pieces: DataFrame, capacity: int, n_pools: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Pieces are hash-partitioned into ``n_pools`` pools, so no source or group of duplicates causes
    skew. Each pool streams through a task, ordered by descending length and then id, and only its
    open gaps stay in memory. Placement is deterministic across task retries. Other columns are
    preserved, except an existing ``sequence_id`` or ``offset``, which is replaced.
    """
    placement_schema = StructType.fromDDL(_PLACEMENT_SCHEMA)
    partitioned = pieces.drop(*placement_schema.names).repartition(
        n_pools, "doc_id", "piece", "length"
    )
    rows = partitioned.select(F.struct("*").alias("row"))
    # The full row is a tie-breaker, compared only when different documents share an id.
    sort_keys = [
        F.desc("row.length"),
        "row.doc_id",
        "row.piece",
        F.col("row").cast("string"),
    ]
    schema = StructType([*rows.schema.toNullable(), *placement_schema])
    packed = map_batches(
        rows.sortWithinPartitions(*sort_keys), partial(_pack_pool, capacity), schema
    )
    return packed.select("row.*", *placement_schema.names)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` for training.

    The offsets mark boundaries that attention must not cross. No sequence has more pieces than tokens.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: str, end_id: int, capacity: int
) -> Batches:
    for doc_ids, texts in document_slices(batches):
        token_ids, bounds = load_encoder(tokenizer).encode(texts, end_id)
        doc_indices, piece_indices = ragged_indices(-(-np.diff(bounds) // capacity))
        piece_bounds = np.append(
            bounds[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids": to_binary(token_ids, piece_bounds),
            }
        )


def _pack_pool(capacity: int, batches: Batches) -> Batches:
    packer = SumOfSquaresPacker(capacity)
    base_sequence_id = TaskContext.get().partitionId() << 32

    def pack_batch(rows: pa.Array, lengths: list[int]) -> pa.RecordBatch:
        sequence_indices, offsets = (
            np.array([*map(packer.place, lengths)], np.int64).reshape(-1, 2).T
        )
        return pa.record_batch(
            {
                "row": rows,
                "sequence_id": base_sequence_id + sequence_indices,
                "offset": offsets,
            }
        )

    lookahead: deque = deque()
    for batch in batches:
        lookahead.append((batch["row"], batch["row"].field("length").to_pylist()))
        if len(lookahead) > _LOOKAHEAD_BATCHES:
            yield pack_batch(*lookahead.popleft())
    packer.announce_end(sum(sum(lengths) for _, lengths in lookahead))
    yield from (pack_batch(*buffered_batch) for buffered_batch in lookahead)
