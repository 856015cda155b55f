"""Feature selection for the word and character n-gram embeddings of a text classifier.

Embedding every n-gram lets a network overfit a small training set, so only features significantly
more frequent in the positive class are selected, along with the most common words for context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidyreel.llm.ragged import from_binary, run_starts
from tidyreel.llm.words import hash_strings

NGRAM_BYTES = range(3, 8)
MAX_CUES, CONTEXT_WORDS = 20_000, 200

# Minimum log-likelihood ratio statistic and class frequency ratio for a significant feature.
_LEAST_SIGNIFICANCE, _LEAST_RATIO = 24, 5

_STRIPPED_PUNCTUATION = punctuation + "¡¿«»“”„‘’…"
_SIEVE_BITS = 20
_SIEVE_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class WordFeatures:
    """The selected word and n-gram features.

    Attributes:
        keys: Sorted feature keys.
        evidence: The log frequency ratio of each significant feature, or 0 for a context word.
    """

    keys: np.ndarray
    evidence: np.ndarray

    @classmethod
    def select(
        cls,
        vocab: pa.Array,
        word_ids: np.ndarray,
        bounds: np.ndarray,
        is_positive: np.ndarray,
    ) -> "WordFeatures":
        """Select features from labelled `split_words` output, counting each word once per text."""
        doc_freqs = np.zeros((2, len(vocab)))
        for doc_word_ids, label in zip(np.split(word_ids, bounds[1:-1]), is_positive):
            doc_freqs[int(label), doc_word_ids] += 1

        candidates = [
            _select_significant_features(keys, ids, doc_freqs)
            for ids, keys in _features_by_kind(vocab)
        ]
        keys, significance, ratio = map(np.concatenate, zip(*candidates))
        top_indices = np.argsort(-significance, kind="stable")[:MAX_CUES]
        common_word_ids = np.argsort(-doc_freqs.sum(axis=0), kind="stable")[
            :CONTEXT_WORDS
        ]
        _, context_keys = next(_features_by_kind(vocab.take(common_word_ids)))
        selected_keys, first_idx = np.unique(
            np.append(keys[top_indices], context_keys), return_index=True
        )
        return cls(
            selected_keys,
            np.append(np.log(ratio[top_indices]), np.zeros(len(context_keys)))[
                first_idx
            ],
        )

    def of(self, vocab: pa.Array, word_ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """Remap ``word_ids`` so that all words without features have id 0.

        Also returns, for every matched feature, the new id of its word and its index in ``keys``.
        """
        prefilter = np.zeros(1 << _SIEVE_BITS, bool)
        prefilter[_prefilter_slot(self.keys)] = True
        matches = []
        for feature_word_ids, keys in _features_by_kind(vocab):
            candidates = np.flatnonzero(prefilter[_prefilter_slot(keys)])
            indices = np.searchsorted(self.keys, keys[candidates]) % len(self.keys)
            matches.append(
                np.stack([feature_word_ids[candidates], indices])[
                    :, self.keys[indices] == keys[candidates]
                ]
            )

        feature_word_ids, indices = np.hstack(matches)
        matched_word_ids, feature_word_ids = np.unique(
            feature_word_ids, return_inverse=True
        )
        id_map = np.zeros(len(vocab), np.int32)
        id_map[matched_word_ids] = np.arange(1, len(matched_word_ids) + 1)
        return id_map[word_ids], feature_word_ids + 1, indices


def _select_significant_features(
    keys: np.ndarray, word_ids: np.ndarray, doc_freqs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the key, significance and frequency ratio of each feature meeting the thresholds."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    observed = np.stack(
        [np.add.reduceat(counts[word_ids[order]], starts) for counts in doc_freqs]
    )
    class_shares = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    ratio = np.divide(*((observed + 1) / class_shares)[::-1])
    candidates = np.flatnonzero((ratio >= _LEAST_RATIO) & (observed[1] > 1))

    observed = observed[:, candidates]
    observed_to_expected = np.maximum(observed, 1e-9) / (
        observed.sum(axis=0) * class_shares
    )
    significance = 2 * (observed * np.log(observed_to_expected)).sum(axis=0)
    is_selected = significance >= _LEAST_SIGNIFICANCE
    return (
        keys[order[starts[candidates[is_selected]]]],
        significance[is_selected],
        ratio[candidates[is_selected]],
    )


def _features_by_kind(vocab: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and feature keys: word hashes first, then packed byte n-grams by length."""
    normalized = pc.utf8_trim(pc.utf8_lower(vocab), _STRIPPED_PUNCTUATION).cast(
        pa.string()
    )
    yield np.arange(len(normalized)), hash_strings(normalized)
    data, bounds = from_binary(
        pc.binary_join_element_wise(" ", normalized, " ", ""), np.uint8
    )
    word_ids = np.repeat(np.arange(len(normalized), dtype=np.int32), np.diff(bounds))
    packed = data.astype(np.uint64)
    for length in range(2, NGRAM_BYTES.stop):
        packed = packed[:-1] << 8 | data[length - 1 :]
        if length in NGRAM_BYTES:
            within_word = word_ids[: len(packed)] == word_ids[length - 1 :]
            yield word_ids[length - 1 :][within_word], packed[within_word]


def _prefilter_slot(keys: np.ndarray) -> np.ndarray:
    return (keys * _SIEVE_FACTOR >> 64 - _SIEVE_BITS).view(np.int64)
