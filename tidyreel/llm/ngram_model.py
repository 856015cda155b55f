"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Every n-gram in the training texts is counted, without pruning. Tasks compute partial counts and
shuffle them in packed form to shards partitioned by hash range. Each shard builds a filter sized
for its contents, so the model grows with the corpus at a constant error rate.

A word's probability starts from its add-one unigram estimate. It is then interpolated with the
relative frequency for each longer context h, with more weight given to frequent contexts:

    p = p + TRUST * (count(h, word) - count(h) * p) / (count(h) + PRIOR_COUNT)

All these counts come from filter probes. An n-gram's count is capped at those of its prefix and
suffix, which removes many false positives. Words are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.llm import bloom
from tidyreel.llm.batches import (
    Batches,
    document_slices,
    select_id_and_text,
    map_batches,
)
from tidyreel.llm.ragged import from_binary, run_starts, to_binary, to_lists
from tidyreel.llm.words import extend, word_hashes
from tidyreel.operators.slicing import get_shuffle_partitions
from tidyreel.sources.scratch import materialize

NGRAM_ORDER = 2
TRUST, PRIOR_COUNT = 0.6, 100

# Larger models are not broadcast. Lookups are shuffled to the shards instead, with identical scores.
MAX_BROADCAST_BYTES = 256 << 20

_TEXT_BYTES_PER_SHARD = 16 << 20
_COUNTING_SLICE_BYTES = 8 << 20
_SHARDS_PER_BROADCAST = 8

_SHARD_SCHEMA = (
    "shard long, filter binary, words binary, counts binary, "
    "n_bytes long, tokens long, vocabulary long, probed_tokens double"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Maps sorted, distinct keys to their Bloom filter levels and, for unigrams, their exact counts.
_LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class ModelStats(NamedTuple):
    """Model size statistics. ``probed_tokens`` sums the word counts estimated by the filters."""

    order: int
    n_shards: int
    n_bytes: int
    tokens: int
    vocabulary: int
    probed_tokens: float


@dataclass(frozen=True)
class NgramModel:
    """A materialized table of Bloom filters, with exact word counts for the unigram baseline."""

    shards: DataFrame
    totals: ModelStats

    @classmethod
    def fit(cls, docs: DataFrame, order: int = NGRAM_ORDER) -> "NgramModel":
        """Count the n-grams of all texts, appending one end token to each, including null texts."""
        texts = select_id_and_text(docs)
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n_shards = max(
            get_shuffle_partitions(docs), ceil(order * n_bytes / _TEXT_BYTES_PER_SHARD)
        )
        partial_counts = map_batches(
            texts,
            partial(_count, order=order, n_shards=n_shards),
            "shard long, keys binary, counts binary, are_words boolean",
        )
        partitioned = partial_counts.repartitionById(
            n_shards, F.col("shard").cast("int")
        )
        shards = materialize(map_batches(partitioned, _build_shard, _SHARD_SCHEMA))
        sums = shards.agg(
            *[F.zeroifnull(F.sum(name)) for name in ModelStats._fields[2:]]
        ).first()
        return cls(shards, ModelStats(order, n_shards, *sums))

    def score(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for every row.

        ``score`` is the log10 probability of the whole text and its end token, and ``base_score``
        is the same under an exact add-one unigram model. ``n_known`` counts the tokens seen in
        training. A null or empty text contains only the end token. Rows with a null or duplicate id
        are scored normally. A model trained on no documents scores every text 0.
        """
        texts = select_id_and_text(docs)
        if self.totals.n_bytes > broadcast_bytes:
            return self._score_at_shards(texts)
        rows = self.shards.select("shard", *_Shard._fields).toLocalIterator(
            prefetchPartitions=True
        )
        shards = ((shard_id, _Shard.of(*buffers)) for shard_id, *buffers in rows)
        broadcasts = []
        while shard_batch := dict(islice(shards, _SHARDS_PER_BROADCAST)):
            broadcasts.append(docs.sparkSession.sparkContext.broadcast(shard_batch))
        return map_batches(
            texts,
            partial(_score_with_broadcast, self.totals, broadcasts),
            _SCORE_SCHEMA,
        )

    def _score_at_shards(self, texts: DataFrame) -> DataFrame:
        """Score by shuffling each slice's distinct keys to their shards and joining the results back.

        Keys are deduplicated per slice, so frequent words do not create hot shards.
        """
        totals = self.totals
        packed = map_batches(
            texts, _pack_slices, "doc_ids array<long>, texts array<string>"
        )
        slices = materialize(
            packed.withColumn("slice", F.monotonically_increasing_id())
        )
        requests = map_batches(
            slices, partial(_ask, totals), "shard long, keys binary, slice long"
        )
        responses = (
            requests.groupBy("shard")
            .cogroup(self.shards.groupBy("shard"))
            .applyInArrow(
                _answer, "slice long, shard long, levels binary, counts binary"
            )
        )
        cogrouped = slices.groupBy("slice").cogroup(responses.groupBy("slice"))
        return cogrouped.applyInArrow(
            lambda left, right: _score_from_lookups(totals, left, right), _SCORE_SCHEMA
        )


class _Shard(NamedTuple):
    filter: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, *stored: bytes) -> "_Shard":
        bits, words, counts = (np.frombuffer(buffer, np.uint64) for buffer in stored)
        return cls(
            bits, words, counts.astype(np.min_scalar_type(counts.max(initial=0)))
        )

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(keys), np.uint64)
        if len(self.words):
            indices = np.searchsorted(self.words, keys) % len(self.words)
            counts[:] = self.counts[indices] * (self.words[indices] == keys)
        return bloom.probe_levels(self.filter, keys), counts


_EMPTY_SHARD = _Shard.of(bytes(8), b"", b"")


def _ngram_keys(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 1- to ``order``-gram hashes ending at each token, a validity mask and text bounds.

    Each text uses the previous text's end token as its start token; the first wraps to the last.
    """
    words, bounds = word_hashes(texts, ends=1)
    keys = np.tile(words, (order, 1))
    is_valid = np.ones((order, len(words)), bool)
    for context_len in range(1, order):
        keys[context_len] = extend(np.roll(keys[context_len - 1], 1), words)
    for context_len in range(2, order):
        is_valid[context_len] = np.roll(is_valid[context_len - 1], 1)
        is_valid[context_len, bounds[:-1]] = False
    return keys, is_valid, bounds


def _partition_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the shards these keys map to, and the bounds of each shard's keys."""
    shard_ids = ((sorted_keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)
    starts = run_starts(shard_ids)
    return shard_ids[starts], np.append(starts, len(shard_ids))


def _count(batches: Batches, order: int, n_shards: int) -> Batches:
    for _, texts in document_slices(batches, _COUNTING_SLICE_BYTES):
        keys, is_valid, _ = _ngram_keys(texts, order)
        for context_len in range(order):
            distinct_keys, counts = np.unique(
                keys[context_len, is_valid[context_len]], return_counts=True
            )
            shard_ids, bounds = _partition_by_shard(distinct_keys, n_shards)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "keys": to_binary(distinct_keys, bounds),
                    "counts": to_binary(counts.astype(np.uint32), bounds),
                    "are_words": np.full(len(shard_ids), context_len == 0),
                }
            )


def _build_shard(batches: Batches) -> Batches:
    if not (shard_batches := list(batches)):
        return
    partial_counts = pa.Table.from_batches(shard_batches)
    bits = bloom.build_filter(*_sum_counts_by_key(partial_counts))
    words, counts = _sum_counts_by_key(
        partial_counts.filter(partial_counts["are_words"])
    )
    serialized = {
        name: array.tobytes()
        for name, array in _Shard(bits, words, counts)._asdict().items()
    }
    totals = {
        "n_bytes": sum(map(len, serialized.values())),
        "tokens": int(counts.sum()),
        "vocabulary": len(words),
        "probed_tokens": bloom.expected_counts(bloom.probe_levels(bits, words)).sum(),
    }
    yield pa.RecordBatch.from_pylist(
        [{"shard": partial_counts["shard"][0].as_py(), **serialized, **totals}]
    )


def _sum_counts_by_key(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = _flatten_binary_column(table["keys"], np.uint64)
    counts = _flatten_binary_column(table["counts"], np.uint32)
    sort_indices = np.argsort(keys, kind="stable")
    starts = run_starts(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(
        counts[sort_indices], starts, dtype=np.uint64
    )


def _score(
    totals: ModelStats, doc_ids: pa.Array, texts: pa.Array, look_up: _LookupFn
) -> pa.RecordBatch:
    keys, is_valid, bounds = _ngram_keys(texts, totals.order)
    distinct_keys, key_indices = np.unique(keys, return_inverse=True)
    key_indices = key_indices.reshape(keys.shape)
    levels, exact_counts = look_up(distinct_keys)

    level = levels[key_indices[0]]
    probs = (bloom.expected_counts(level) + 1) / (
        totals.probed_tokens + totals.vocabulary + 1
    )
    for context_len in range(1, totals.order):
        context_level = np.roll(level, 1) * is_valid[context_len]
        level = np.minimum(
            levels[key_indices[context_len]], np.minimum(context_level, level)
        )
        context_counts = bloom.expected_counts(context_level)
        probs += (
            TRUST
            * (bloom.expected_counts(level) - context_counts * probs)
            / (context_counts + PRIOR_COUNT)
        )

    counts = exact_counts[key_indices[0]]
    starts = bounds[:-1]
    base_log_probs = np.log10((counts + 1) / (totals.tokens + totals.vocabulary + 1))
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(base_log_probs, starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }
    )


def _score_with_broadcast(
    totals: ModelStats, bundles: list[Broadcast], batches: Batches
) -> Batches:
    def look_up(keys: np.ndarray) -> Iterator[np.ndarray]:
        shards_by_id = {
            shard_id: shard
            for bundle in bundles
            for shard_id, shard in bundle.value.items()
        }
        shard_ids, bounds = _partition_by_shard(keys, totals.n_shards)
        requests = zip(shard_ids, np.split(keys, bounds[1:-1]))
        results = [
            shards_by_id.get(shard_id, _EMPTY_SHARD).look_up(shard_keys)
            for shard_id, shard_keys in requests
        ]
        return map(np.concatenate, zip(*results))

    for doc_ids, texts in document_slices(batches):
        yield _score(totals, doc_ids, texts, look_up)


def _pack_slices(batches: Batches) -> Batches:
    for doc_ids, texts in document_slices(batches):
        bounds = np.array([0, len(texts)])
        yield pa.record_batch(
            {"doc_ids": to_lists(doc_ids, bounds), "texts": to_lists(texts, bounds)}
        )


def _ask(totals: ModelStats, slices: Batches) -> Batches:
    for batch in slices:
        for slice_id, texts in zip(batch["slice"].to_pylist(), batch["texts"]):
            keys = np.sort(_ngram_keys(texts.values, totals.order)[0], axis=None)
            keys = keys[run_starts(keys)]
            shard_ids, bounds = _partition_by_shard(keys, totals.n_shards)
            columns = [
                shard_ids,
                to_binary(keys, bounds),
                np.full(len(shard_ids), slice_id),
            ]
            yield pa.record_batch(columns, ["shard", "keys", "slice"])


def _answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
    rows = stored.select(_Shard._fields).to_pylist()
    shard = _Shard.of(*rows[0].values()) if rows else _EMPTY_SHARD
    keys, bounds = from_binary(asked["keys"].combine_chunks(), np.uint64)
    levels, counts = (to_binary(values, bounds) for values in shard.look_up(keys))
    return pa.table(
        {
            "slice": asked["slice"],
            "shard": asked["shard"],
            "levels": levels,
            "counts": counts,
        }
    )


def _score_from_lookups(
    totals: ModelStats, doc_slice: pa.Table, responses: pa.Table
) -> pa.Table:
    responses = responses.sort_by("shard")
    results = _flatten_binary_column(
        responses["levels"], np.uint8
    ), _flatten_binary_column(responses["counts"], np.uint64)
    scores = _score(
        totals,
        doc_slice["doc_ids"][0].values,
        doc_slice["texts"][0].values,
        lambda _: results,
    )
    return pa.table(scores)


def _flatten_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return from_binary(column.combine_chunks(), dtype)[0]
