"""Language identification with a bidirectional GRU over UTF-8 bytes.

The network predicts language probabilities for every byte, which are mean-pooled per document.
Each text is split into equal spans of at most `SPAN_BYTES`, the training sequence length, so the
spans of a very long text can be processed together in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName
from tidyreel.llm import gru
from tidyreel.llm.batches import map_text
from tidyreel.llm.ragged import from_binary, ragged_indices, to_lists
from tidyreel.llm.sampling import balanced_sample

UNDETERMINED = "und"
SPAN_BYTES = 64

# Training uses one excerpt from each of at most this many documents.
SAMPLE_ROWS, EXCERPT_CHARS = 6_000, 1_000

_LETTER = r"\p{L}"
_BYTE_FEATURES = 8
_TRAINING_LANES = 96
_LEARNING_RATE = 0.03


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network with a few thousand weights, serialized with each task."""

    languages: list[str]
    weights: gru.Weights

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        hidden_size: int = 8,
        steps: int = 250,
    ) -> "LanguageIdentifier":
        """Train on excerpts of at most ``sample_rows`` documents, balanced by their ``lang`` label.

        Rows with a null language or no letters are ignored. If none remain, every text is
        undetermined. Increase ``hidden_size`` and ``steps`` for more than a handful of languages.
        """
        n_offsets = F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(0)) + 1
        excerpt = F.substring(
            "text", (F.pmod(F.hash("text"), n_offsets) + 1), EXCERPT_CHARS
        )
        excerpts = docs.select(
            "doc_id", F.col("lang").alias("label"), excerpt.alias("excerpt")
        )
        sample = balanced_sample(excerpts, sample_rows).toArrow()
        sample = sample.filter(pc.match_substring_regex(sample["excerpt"], _LETTER))
        if not len(sample):
            return cls([], {})

        languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
        data, bounds = from_binary(sample["excerpt"].combine_chunks(), np.uint8)
        sizes = np.diff(bounds)
        rng = np.random.default_rng(0)
        sampling_probs = sizes / np.bincount(labels, sizes)[labels] / len(languages)
        weights = init_weights(rng, hidden_size, len(languages))

        def compute_minibatch_gradients() -> gru.Weights:
            batch_indices = rng.choice(len(sizes), _TRAINING_LANES, p=sampling_probs)
            # About one span in four is shorter than SPAN_BYTES, to simulate short texts.
            lengths = rng.integers(4, 4 * SPAN_BYTES, _TRAINING_LANES).clip(
                max=SPAN_BYTES
            )
            lengths = np.minimum(lengths, sizes[batch_indices])
            starts = bounds[batch_indices] + rng.integers(
                sizes[batch_indices] - lengths + 1
            )
            spans = gru.gather_padded_batch(data, starts, lengths)
            return compute_gradients(weights, spans, lengths, labels[batch_indices])

        gru.train(weights, compute_minibatch_gradients, steps, _LEARNING_RATE)
        return cls(languages.tolist(), weights)

    def identify(self, text: ColumnOrName) -> Column:
        """Return the most likely ``lang`` of a whole text, with its mean probability as ``score``.

        A null or empty text, or one without letters, is `UNDETERMINED` with score 0. Ties go to the
        first language by name. Ids, duplicate rows and other columns do not affect the result.
        """
        return map_text(text, self._identify, "struct<lang: string, score: double>")

    def is_known(self, text: ColumnOrName, min_score: float) -> Column:
        """Check whether a text scores at least ``min_score`` (must be positive) in any language.

        If the model has no trained languages to score, every text containing a letter passes.
        """
        if not self.languages:
            return F.regexp_like(F.coalesce(text, F.lit("")), F.lit(_LETTER))
        return self.identify(text)["score"] >= min_score

    def label_bytes(self, text: ColumnOrName) -> Column:
        """Return each byte's most likely language as an index into ``languages``."""
        if not self.languages:
            raise ValueError("no language was learned")
        return map_text(text, self._label_bytes, "array<smallint>")

    def _identify(self, texts: pa.Array) -> pa.Array:
        data, bounds = from_binary(texts, np.uint8)
        pooled_probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            for text_indices, _, _, probs in self._read(data, bounds):
                np.add.at(pooled_probs[:, 1:], text_indices, probs.sum(axis=0).T)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        pooled_probs *= (has_letter / np.maximum(np.diff(bounds), 1))[:, None]
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            pooled_probs.argmax(axis=1)
        )
        scores = pa.array(pooled_probs.max(axis=1).clip(max=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    def _label_bytes(self, texts: pa.Array) -> pa.Array:
        data, bounds = from_binary(texts, np.uint8)
        labels = np.zeros(len(data), np.int16)
        for _, starts, lengths, probs in self._read(data, bounds):
            timesteps, span_indices = np.nonzero(gru.sequence_mask(lengths))
            labels[starts[span_indices] + timesteps] = probs.argmax(axis=1)[
                timesteps, span_indices
            ]
        return to_lists(labels, bounds)

    def _read(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, starts, lengths and per-byte probabilities for each batch of spans."""
        sizes = np.diff(bounds)
        span_counts = -(-sizes // SPAN_BYTES)
        text_indices, span_indices = ragged_indices(span_counts)
        starts = (
            bounds[text_indices]
            + span_indices * sizes[text_indices] // span_counts[text_indices]
        )
        lengths = np.diff(starts, append=len(data))
        for batch_indices in gru.batch_by_length(lengths):
            spans = gru.gather_padded_batch(
                data, starts[batch_indices], lengths[batch_indices]
            )
            _, probs = forward(self.weights, spans, lengths[batch_indices])
            yield text_indices[batch_indices], starts[batch_indices], lengths[
                batch_indices
            ], probs


def init_weights(
    rng: np.random.Generator, hidden_size: int, n_languages: int
) -> gru.Weights:
    """Return randomly initialized network weights."""
    return {
        "bytes": rng.normal(0, 0.5, (256, _BYTE_FEATURES)).astype(np.float32),
        "gru": gru.init_gru_weights(rng, _BYTE_FEATURES, hidden_size),
        "output": rng.normal(0, 0.2, (n_languages, 2 * hidden_size)).astype(np.float32),
    }


def forward(
    weights: gru.Weights,
    spans: np.ndarray,
    lengths: np.ndarray,
    tape: list | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return hidden states and (time, languages, batch) probabilities, which are zero at padding."""
    states = gru.run_gru(
        weights["gru"], gru.embed(weights["bytes"], spans), lengths, tape
    )
    probs = gru.softmax(weights["output"] @ states, axis=1)
    probs *= gru.sequence_mask(lengths)[:, None]
    return states, probs


def compute_gradients(
    weights: gru.Weights, spans: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> gru.Weights:
    """Compute gradients of the mean cross-entropy over all bytes, given each span's language."""
    tape: list = []
    states, grad_logits = forward(weights, spans, lengths, tape)
    grad_logits[:, labels, np.arange(len(labels))] -= gru.sequence_mask(lengths)
    grad_logits /= int(lengths.sum())
    grad_states = weights["output"].T @ grad_logits
    grad_gru, grad_inputs = gru.backpropagate(
        weights["gru"], tape, lengths, grad_states
    )
    return {
        "bytes": gru.sum_by_key(spans, grad_inputs.swapaxes(0, 1), 256),
        "gru": grad_gru,
        "output": (grad_logits @ states.swapaxes(1, 2)).sum(axis=0),
    }
