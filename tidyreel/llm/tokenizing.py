"""Tokenization with a pretrained tokenizer, encoding each distinct word once per worker.

Most tokenizers never merge the end of a word with the following space. A text can then be split
before such spaces and encoded by concatenating the token ids of its words. If a tokenizer also
separates letters from trailing punctuation, the text is split there too, so that "word," does not
need its own cache entry.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from tidyreel.llm.batches import kept_while_used
from tidyreel.llm.ragged import from_binary, to_binary

# Tables store a document's token ids as one binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 2_000

# The library's per-text overhead is about the cost of one word, so join words on a rare separator.
_WORDS_PER_TEXT, _SEPARATOR = 100, " ^"

# Word terminators. An apostrophe is often part of the word, depending on the letters that follow.
_PUNCTUATION_CHARS = punctuation.replace("'", "") + "\n"

# Whitespace characters, plus the SentencePiece space marker.
_WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["▁"]

# Encodes differently word by word if the tokenizer merges across spaces or marks the start of text.
_PROBE_TEXT = "It's one of the  tests , in New York :\n 1 234 \t( é ) . . .  "

# Returns additional byte offsets at which texts may be split.
SplitPointsFn = Callable[[np.ndarray], np.ndarray]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file, which must be the same on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Applies a word-to-bytes function to whole texts, caching the result for each word.

    The cache has a fixed size. One half of a word's 128-bit hash selects a slot, and the other half
    is a tag that detects collisions. The cache is cleared when its storage is full.
    """

    def __init__(
        self,
        answer: Callable[[list[str]], Iterable[bytes]],
        slots: int = 1 << 21,
        more_cuts: SplitPointsFn | None = None,
    ):
        self._answer, self._more_cuts = answer, more_cuts
        self._tags = np.zeros(slots, np.uint64)
        self._entries = np.zeros(slots, np.int32)
        self._stored = np.empty(8 * slots, np.uint8)
        self._bounds = np.zeros(slots, np.int32)
        # Entry 0 is reserved for empty slots.
        self._count = 1

    def __call__(
        self, texts: pa.Array, dtype: np.dtype
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the results for all words as a flat array, with the bounds of each text."""
        words, text_bounds = split_before_spaces(texts, self._more_cuts)
        dict_encoded = words.dictionary_encode()
        vocab = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(b"".join(map(xxh3_128_digest, vocab)), np.uint64)
        slots = hashes[::2] % len(self._tags)
        tags = hashes[1::2]
        entries = self._entries[slots] * (self._tags[slots] == tags)

        misses = np.flatnonzero(entries == 0)
        cached = to_binary(self._stored, self._bounds[: self._count + 1]).take(entries)
        results = pa.concat_arrays([cached, *self._ask(vocab[misses])])
        self._remember(slots[misses], tags[misses], results[len(cached) :])

        indices = np.arange(len(vocab))
        indices[misses] = np.arange(len(cached), len(results))
        flat, word_bounds = from_binary(
            results.take(indices[dict_encoded.indices.to_numpy()]), dtype
        )
        return flat, word_bounds[text_bounds]

    def _ask(self, words: np.ndarray) -> Iterable[pa.Array]:
        for start in range(0, len(words), _WORDS_PER_CALL):
            decoded = [
                word.decode(errors="replace")
                for word in words[start:][:_WORDS_PER_CALL]
            ]
            yield pa.array(self._answer(decoded), pa.binary())

    def _remember(self, slots: np.ndarray, tags: np.ndarray, results: pa.Array) -> None:
        data, bounds = from_binary(results, np.uint8)
        used_bytes = int(self._bounds[self._count])
        new_count = self._count + len(results)
        if new_count >= len(self._bounds) or used_bytes + len(data) > len(self._stored):
            self._entries[:], self._count = 0, 1
            return
        self._stored[used_bytes : used_bytes + len(data)] = data
        self._bounds[self._count : new_count + 1] = used_bytes + bounds
        unique_slots, first_idx = np.unique(slots, return_index=True)
        self._tags[unique_slots], self._entries[unique_slots] = (
            tags[first_idx],
            self._count + first_idx,
        )
        self._count = new_count


class Encoder:
    """Wraps a ``tokenizers`` tokenizer, without added special tokens, padding or truncation."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memo = WordCache(
            self._encode_words, more_cuts=_detect_punctuation_splits(self._tokenizer)
        )
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._dtype = smallest_id_dtype(self.largest_id)
        self._separator_ids = self._tokenizer.encode(
            _SEPARATOR, add_special_tokens=False
        ).ids
        self._by_word = self._stops_at_spaces()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text bounds, appending ``end_id`` to each text."""
        if self._by_word:
            ids, bounds = self._memo(texts, self._dtype)
        else:
            ids, bounds = from_binary(
                pa.array(self._encode_each(texts.to_pylist())), self._dtype
            )
        return np.insert(ids.astype(ID_TYPE), bounds[1:], end_id), bounds + np.arange(
            len(bounds)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, joining with separators only those that have a split point on both sides."""
        joinable = [
            word[0] == " " and not word[-1].isspace() and word[-1] != "▁"
            for word in words
        ]
        joined = self._encode_joined(
            [word for word, can_join in zip(words, joinable) if can_join]
        )
        separate = iter(
            self._encode_each(
                [word for word, can_join in zip(words, joinable) if not can_join]
            )
        )
        return [next(joined if can_join else separate) for can_join in joinable]

    def _encode_joined(self, words: list[str]) -> Iterator[bytes]:
        width = self._dtype.itemsize
        for start in range(0, len(words), _WORDS_PER_TEXT):
            batch = words[start : start + _WORDS_PER_TEXT]
            ends = []
            if len(self._separator_ids) == 1:
                [ids] = self._encode_each([_SEPARATOR.join(batch) + _SEPARATOR])
                is_separator = np.frombuffer(ids, self._dtype) == self._separator_ids[0]
                ends = (width * np.flatnonzero(is_separator)).tolist()
            # Word boundaries are ambiguous if a word itself contains the separator token.
            if len(ends) == len(batch):
                yield from (
                    ids[prev_end + width : end]
                    for prev_end, end in zip([-width, *ends], ends)
                )
            else:
                yield from self._encode_each(batch)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, self._dtype).tobytes() for encoding in encodings]

    def _stops_at_spaces(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(token.rstrip or " " in token.content for token in added_tokens):
            return False
        words = [
            word.decode()
            for word in split_before_spaces(pa.array([_PROBE_TEXT]))[0].to_pylist()
        ]
        cached_ids, _ = self._memo(pa.array([_PROBE_TEXT]), self._dtype)
        full_text_ids, *per_word_ids = self._encode_each([_PROBE_TEXT, *words])
        return full_text_ids == b"".join(per_word_ids) == cached_ids.tobytes()


@kept_while_used
def load_encoder(path: str) -> Encoder:
    """Return this process's encoder, whose word cache is reused across tasks."""
    # Spark gives each task one core, and every extra thread would hold its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


def smallest_id_dtype(max_id: int) -> np.dtype:
    """Return little-endian uint16 if it can hold ``max_id``, otherwise uint32."""
    return np.dtype("<u2") if max_id < 1 << 16 else ID_TYPE


def split_before_spaces(
    texts: pa.Array, extra_splits: SplitPointsFn | None = None
) -> tuple[pa.Array, np.ndarray]:
    """Split before each space not preceded by whitespace, and return the words and text bounds."""
    data, bounds = from_binary(texts, np.uint8)
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    is_split = np.zeros(len(data) + 1, bool)
    is_split[spaces] = ~_whitespace_suffix_table()[data[spaces - 2], data[spaces - 1]]
    is_split[bounds] = True
    if extra_splits:
        is_split[extra_splits(data)] = True
    split_points = np.flatnonzero(is_split)
    return to_binary(data, split_points), np.searchsorted(split_points, bounds)


def _detect_punctuation_splits(tokenizer: Tokenizer) -> SplitPointsFn | None:
    """Probe the pre-tokenizer for splits between letters and punctuation, which no token spans."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    if pre_tokenizer is None:
        return None
    if normalizer is not None and not _preserves_word_boundaries(
        json.loads(normalizer.__getstate__())
    ):
        return None
    normalize = str if normalizer is None else normalizer.normalize_str

    def pre_tokenize(text: str) -> list[str]:
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalize(text))]

    def splits_between(word: str, suffixes: Iterable[str]) -> bool:
        return all(
            pre_tokenize(word + suffix) == pre_tokenize(word) + pre_tokenize(suffix)
            for suffix in suffixes
        )

    added_text = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    candidates = [
        char
        for char in _PUNCTUATION_CHARS
        if char not in added_text + normalize(added_text)
    ]
    delimiters = [
        char
        for char in candidates
        if splits_between("a", [char, char + "b", char + "1", char + char])
    ]
    if not delimiters:
        return None
    # These letters take at most two bytes in UTF-8.
    letters = filter(str.isalpha, map(chr, range(0x800)))
    suffix_table = _byte_suffix_table(
        char
        for char in letters
        if splits_between(char, [delimiters[0], delimiters[-1]])
    )
    is_delimiter = bytes(chr(code) in delimiters for code in range(256))

    def find_split_points(data: np.ndarray) -> np.ndarray:
        offsets = (
            np.flatnonzero(
                np.frombuffer(data[2:].tobytes().translate(is_delimiter), bool)
            )
            + 2
        )
        return offsets[suffix_table[data[offsets - 2], data[offsets - 1]]]

    return find_split_points


def _preserves_word_boundaries(normalizer: dict) -> bool:
    """Return whether a normalizer is known not to rewrite across a letter-punctuation boundary."""
    if normalizer["type"] == "Sequence":
        return all(map(_preserves_word_boundaries, normalizer["normalizers"]))
    is_per_character = normalizer["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
    return is_per_character or normalizer.get("pattern") == {"Regex": r"\s+"}


@lru_cache(maxsize=1)
def _whitespace_suffix_table() -> np.ndarray:
    return _byte_suffix_table(_WHITESPACE_CHARS)


def _byte_suffix_table(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end one of ``characters`` in UTF-8 text."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in map(str.encode, characters):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
