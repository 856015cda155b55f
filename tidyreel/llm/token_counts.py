"""Compute the exact token count of every prefix of a text under a SentencePiece BPE model.

A token sequence is the BPE encoding of its text if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of all tokens ending at a
given position, exactly one is therefore compatible with the last token of the preceding prefix, and

    count[end] = count[end - len(token)] + 1.

Once the counts are stored, any token budget can be evaluated with column expressions alone.
"""

from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tidyreel.functions.logic import ColumnOrName
from tidyreel.llm.batches import kept_while_used, map_text
from tidyreel.llm.ragged import to_lists
from tidyreel.llm.tokenizing import WordCache

_SPACE_MARKER = "▁"

# An out-of-vocabulary private-use character, so the text after it is encoded independently.
_BOUNDARY_SENTINEL = "\U0010fffd"

# Placeholder for the previous token at the start of a word or after a byte-fallback character.
_NO_TOKEN = -1

# Produces mismatched counts if the model normalises text or is not BPE with byte fallback.
_PROBE_TEXT = (
    f"  The ﬁrst  ＡＢ\ttokenization's 1234 {_BOUNDARY_SENTINEL}\n unremarkably "
)

_PAIR_CACHE_SIZE = 1_000_000


def prefix_token_counts(text: ColumnOrName, model_path: str) -> Column:
    """Return an array whose element i is the token count of the first i characters, from i = 0.

    Each count matches encoding that prefix on its own, without BOS or EOS tokens. Null or empty
    text yields ``[0]``. Time and memory are linear in the text length. The result depends only on
    the text, so ids, duplicate rows and other columns do not affect it.
    """
    return map_text(
        text, lambda texts: _load_prefix_counter(model_path).count(texts), "array<int>"
    )


def total_tokens(counts: ColumnOrName) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1)


def longest_prefix_within(counts: ColumnOrName, budget: Column | int) -> Column:
    """Return the maximum characters that fit in ``budget`` tokens; 0 for a negative or null budget.

    Counts can decrease as a word grows, so a shorter prefix may still exceed the budget.
    """
    valid_lengths = F.transform(
        counts, lambda count, length: F.when(count <= budget, length)
    )
    return F.zeroifnull(F.array_max(valid_lengths))


def truncate_to_budget(
    text: ColumnOrName, counts: ColumnOrName, budget: Column | int
) -> Column:
    """Truncate text to its longest prefix of at most ``budget`` tokens, preserving nulls."""
    return F.left(text, longest_prefix_within(counts, budget))


class PrefixCounter:
    """Evaluates the prefix count recurrence once per distinct word, as tokens never span words."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        self._size = model.get_piece_size()
        self._tokens = ahocorasick.Automaton()
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        for token in range(self._size):
            if not any(check(token) for check in special_token_checks):
                piece = model.id_to_piece(token)
                if _SPACE_MARKER in piece.lstrip(_SPACE_MARKER):
                    raise ValueError(f"{path} has tokens that span several words")
                self._tokens.add_word(piece, (token, len(piece)))
        self._tokens.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._memo = WordCache(lambda words: list(map(self._steps, words)))

        expected = [
            len(model.encode(_PROBE_TEXT[:length]))
            for length in range(len(_PROBE_TEXT) + 1)
        ]
        if self.count(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that keeps text as is"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the list of prefix token counts for each text."""
        # The model prepends a space, whose entry is then reused for the empty prefix.
        deltas, bounds = self._memo(pc.binary_replace_slice(texts, 0, 0, " "), np.int8)
        counts = deltas.astype(np.int32)
        starts = bounds[:-1]
        counts[starts[1:]] -= np.add.reduceat(counts, starts, dtype=np.int32)[:-1]
        np.cumsum(counts, out=counts)
        counts[starts] = 0
        return to_lists(counts, bounds)

    def _steps(self, word: str) -> bytes:
        """Return the token count delta for each character of a word, as signed bytes."""
        counts = [0]
        last_tokens = [_NO_TOKEN]
        pair_cache = self._pairs
        vocab_size = self._size
        next_pos = 0
        for end_pos, (token, length) in self._tokens.iter(
            word.replace(" ", _SPACE_MARKER)
        ):
            if end_pos < next_pos:
                continue
            if end_pos > next_pos:
                _count_byte_fallback(word[next_pos:end_pos], counts, last_tokens)
                next_pos = end_pos
            is_valid = pair_cache.get(last_tokens[-length] * vocab_size + token)
            if is_valid or (
                is_valid is None and self._learn_pair(last_tokens[-length], token)
            ):
                counts.append(counts[-length] + 1)
                last_tokens.append(token)
                next_pos += 1
        _count_byte_fallback(word[next_pos:], counts, last_tokens)
        return np.fromiter(map(sub, counts[1:], counts), np.int8, len(word)).tobytes()

    def _learn_pair(self, prev_token: int, token: int) -> bool:
        """Check whether a token pair round-trips through BPE, and cache the result."""
        pair = [token] if prev_token == _NO_TOKEN else [prev_token, token]
        encoded = self._model.encode(
            _BOUNDARY_SENTINEL + "".join(map(self._model.id_to_piece, pair))
        )
        if len(self._pairs) >= _PAIR_CACHE_SIZE:
            self._pairs.clear()
        is_valid = self._pairs[prev_token * self._size + token] = (
            encoded[-len(pair) :] == pair
        )
        return is_valid


def _count_byte_fallback(
    characters: str, counts: list[int], last_tokens: list[int]
) -> None:
    """Append counts for out-of-vocabulary characters, at one token per UTF-8 byte."""
    for character in characters:
        counts.append(counts[-1] + len(character.encode()))
        last_tokens.append(_NO_TOKEN)


@kept_while_used
def _load_prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)
