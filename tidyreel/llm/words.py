"""Word splitting on ASCII whitespace, with ASCII lowercasing and 64-bit word hashing."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tidyreel.llm.ragged import lengths_to_bounds

# Sentinel: the hash of the empty string, which never occurs as a word.
END_OF_TEXT = np.uint64(xxh3_64_intdigest(b""))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the vocabulary index of every word, and each text's bounds."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(word_lists.values).to_numpy() > 0
    dict_encoded = word_lists.values.dictionary_encode()
    bounds = lengths_to_bounds(is_word)[word_lists.offsets.to_numpy()]
    return dict_encoded.dictionary, dict_encoded.indices.to_numpy()[is_word], bounds


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return one hash per string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(strings))


def word_hashes(texts: pa.Array, ends: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and bounds, appending ``ends`` `END_OF_TEXT` markers to each text."""
    vocab, word_ids, bounds = split_words(texts)
    hashes = np.insert(
        hash_strings(vocab)[word_ids], np.repeat(bounds[1:], ends), END_OF_TEXT
    )
    return hashes, bounds + ends * np.arange(len(bounds))


def extend(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Compute n-gram hashes from the hashes of each (n-1)-gram prefix and its next word."""
    return mix_hash64(context) + word


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys with the bijective SplitMix64 finalizer."""
    mixed = keys ^ (keys >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed
