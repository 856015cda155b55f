"""Word shingle sets encoded as sorted 64-bit tokens, rarest first.

A token is a shingle hash with two frequency estimates in its high bits. The first measures how far
the shingle's counter exceeds the noise floor, so shared passages sort last. The second measures how
common its words are, which does the same for phrases shared by chance. Both come from a fixed-size
frequency sketch of the whole corpus, and they affect only performance, not results.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidyreel.functions.logic import ColumnOrName
from tidyreel.llm.batches import (
    Batches,
    document_slices,
    select_id_and_text,
    map_batches,
    map_text,
)
from tidyreel.llm.ragged import (
    lengths_to_bounds,
    from_binary,
    run_starts,
    ragged_indices,
    to_binary,
    to_lists,
)
from tidyreel.llm.words import extend, word_hashes

_SHINGLE_COUNTERS = 1 << 21
_WORD_COUNTERS = 1 << 20
_COUNTERS = _SHINGLE_COUNTERS + _WORD_COUNTERS
_COUNTERS_PER_ROW = 1 << 12

# Token bit field widths, most significant first, excluding the sign bit.
_LEVEL_BITS, _WORDS_BITS, _HASH_BITS = 4, 5, 54


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of ``width``-word shingles; a shorter text yields one shingle."""

    width: int
    levels: Broadcast

    @classmethod
    def fit(cls, docs: DataFrame, width: int) -> "Shingler":
        """Estimate word and shingle frequencies and broadcast a one-byte level per counter."""
        schema = "part long, counts binary"
        partial_counts = map_batches(
            select_id_and_text(docs), partial(_count, width=width), schema
        )
        totals = map_batches(
            partial_counts.repartition("part"), _merge_counters, schema
        ).toArrow()
        counts = _batches_to_counters(totals.to_batches(), np.float32).ravel()
        shingle_counts, word_counts = np.split(counts, [_SHINGLE_COUNTERS])

        noise_floor = np.median(shingle_counts)
        excess = np.maximum(
            shingle_counts - noise_floor - 4 * np.sqrt(noise_floor + 1), 0
        )
        shingle_levels = np.minimum(
            np.ceil(np.log2(1 + excess) / 2), (1 << _LEVEL_BITS) - 1
        )
        word_levels = np.log2(1 + word_counts / (np.median(word_counts) + 1))
        levels = np.concatenate([shingle_levels, word_levels]).astype(np.uint8)
        return cls(width, docs.sparkSession.sparkContext.broadcast(levels))

    def tokens(self, text: ColumnOrName) -> Column:
        """Return the sorted, distinct shingle tokens of a text."""
        return map_text(
            text, lambda texts: _to_list_array(self._sets(texts)), "array<long>"
        )

    def profile(self, text: ColumnOrName, prefix_size: Callable[[int], int]) -> Column:
        """Return the shingle set's size, digest and first ``prefix_size(size)`` tokens."""

        def build_profiles(texts: pa.Array) -> pa.Array:
            sets = self._sets(texts)
            sizes = [len(tokens) for tokens in sets]
            prefixes = [tokens[: prefix_size(len(tokens))] for tokens in sets]
            fields = [
                pa.array(sizes),
                pa.array(map(xxh3_128_digest, sets)),
                _to_list_array(prefixes),
            ]
            return pa.StructArray.from_arrays(fields, ["size", "digest", "prefix"])

        return map_text(
            text,
            build_profiles,
            "struct<size: long, digest: binary, prefix: array<long>>",
        )

    def _sets(self, texts: pa.Array) -> list[np.ndarray]:
        levels = self.levels.value
        words, hashes, starts, bounds = _compute_shingles(texts, self.width)
        word_levels = levels[_word_counter_index(words)].astype(np.uint16)
        level_sums = np.minimum(
            sum(_shifted_views(word_levels, self.width)), (1 << _WORDS_BITS) - 1
        )
        rank = (
            levels[_shingle_counter_index(hashes)].astype(np.uint64) << _WORDS_BITS
            | level_sums[starts]
        )
        tokens = (rank << _HASH_BITS | hashes >> 64 - _HASH_BITS).view(np.int64)
        return [
            row[run_starts(row)] for row in map(np.sort, np.split(tokens, bounds[1:-1]))
        ]


def frequency_level(token: ColumnOrName) -> Column:
    """Extract a token's frequency level; its count above the noise is less than ``4 ** level``."""
    return F.shiftright(token, _WORDS_BITS + _HASH_BITS)


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return padded word hashes, shingle hashes, shingle start indices and per-text bounds."""
    words, word_bounds = word_hashes(texts, ends=width)
    n_words = np.diff(word_bounds) - width
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    text_idx, positions = ragged_indices(n_shingles)
    starts = word_bounds[text_idx] + positions
    return (
        words,
        reduce(extend, _shifted_views(words, width))[starts],
        starts,
        lengths_to_bounds(n_shingles),
    )


def _shifted_views(values: np.ndarray, width: int) -> list[np.ndarray]:
    return [values[shift : len(values) - width + 1 + shift] for shift in range(width)]


def _shingle_counter_index(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & _SHINGLE_COUNTERS - 1


def _word_counter_index(hashes: np.ndarray) -> np.ndarray:
    return _SHINGLE_COUNTERS + (hashes.view(np.int64) & _WORD_COUNTERS - 1)


def _count(batches: Batches, width: int) -> Batches:
    counts = np.zeros(_COUNTERS, np.uint32)
    for _, texts in document_slices(batches):
        words, hashes, _, _ = _compute_shingles(texts, width)
        np.add.at(counts, _shingle_counter_index(hashes), np.uint32(1))
        np.add.at(counts, _word_counter_index(words), np.uint32(1))
    # Clip per-task counts to one byte, which is enough to separate frequent shingles from noise.
    yield _counters_to_batch(
        counts.clip(max=255).astype(np.uint8).reshape(-1, _COUNTERS_PER_ROW)
    )


def _merge_counters(batches: Batches) -> Batches:
    yield _counters_to_batch(_batches_to_counters(batches, np.uint8))


def _counters_to_batch(counters: np.ndarray) -> pa.RecordBatch:
    nonzero_parts = np.flatnonzero(counters.any(axis=1))
    bounds = np.arange(len(nonzero_parts) + 1) * _COUNTERS_PER_ROW
    counts = to_binary(counters[nonzero_parts].ravel(), bounds)
    return pa.record_batch({"part": nonzero_parts, "counts": counts})


def _batches_to_counters(batches: Batches, input_dtype: type) -> np.ndarray:
    counters = np.zeros((_COUNTERS // _COUNTERS_PER_ROW, _COUNTERS_PER_ROW), np.float32)
    for batch in batches:
        rows = from_binary(batch["counts"], input_dtype)[0].reshape(
            -1, _COUNTERS_PER_ROW
        )
        for part, counts in zip(batch["part"].to_numpy(), rows):
            counters[part] += counts
    return counters


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    return to_lists(np.concatenate(rows), lengths_to_bounds([len(row) for row in rows]))
