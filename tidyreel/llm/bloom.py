"""A log-frequency Bloom filter (Talbot and Osborne, "Smoothed Bloom Filter Language Models", 2007).

A count c is quantised to the level 1 + floor(log2 c), and its key is inserted once for every level
up to that. A lookup probes successive levels until the first miss, so it may overestimate but never
underestimates. Each insertion sets bits in a single 64-bit word, so a probe needs one memory read.
"""

import numpy as np

from tidyreel.llm.ragged import ragged_indices
from tidyreel.llm.words import mix_hash64

# Together these give a false positive rate of about 1% per probe.
BITS_PER_INSERTION = 12
_NUM_HASH_BITS = 5

_MAX_LEVEL = 63
_LEVEL_SALTS = mix_hash64(np.arange(1, _MAX_LEVEL + 1, dtype=np.uint64))

# Midpoint of each level's count range.
_LEVEL_COUNTS = np.append(0, (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2)


def quantise(counts: np.ndarray) -> np.ndarray:
    """Return the quantisation level of each count. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the estimated count for each level."""
    return _LEVEL_COUNTS[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys, as an array of 64-bit words."""
    key_indices, level_indices = ragged_indices(quantise(counts))
    bitset = np.zeros(len(key_indices) * BITS_PER_INSERTION // 64 + 1, np.uint64)
    np.bitwise_or.at(
        bitset,
        *_word_indices_and_masks(
            keys[key_indices] ^ _LEVEL_SALTS[level_indices], len(bitset)
        )
    )
    return bitset


def probe_levels(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key in the filter."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level, salt in enumerate(_LEVEL_SALTS, 1):
        word_indices, masks = _word_indices_and_masks(
            keys[active_indices] ^ salt, len(bitset)
        )
        active_indices = active_indices[bitset[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels


def _word_indices_and_masks(
    salted_keys: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Derive each key's word index from its high 32 hash bits and its bit mask from the low 32."""
    hashes = mix_hash64(salted_keys)
    masks = np.zeros_like(hashes)
    for bit in range(_NUM_HASH_BITS):
        masks |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), masks
