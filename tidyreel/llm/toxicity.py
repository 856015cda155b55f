"""Toxicity scoring using a bidirectional GRU with attention pooling.

Each word is represented by the sum of its word and character n-gram embeddings, which handles
unseen inflections and attached punctuation. The network reads overlapping windows of words, pools
its hidden states with attention, and scores each window. A document's score is the maximum over its
windows, so abuse at the end of a long text counts as much as in a short one. That maximum grows
with the number of windows even for clean text, so the bias is calibrated on whole documents after
training.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName
from tidyreel.llm import gru
from tidyreel.llm.batches import map_text
from tidyreel.llm.ragged import run_starts, ragged_indices
from tidyreel.llm.sampling import balanced_sample
from tidyreel.llm.word_features import WordFeatures
from tidyreel.llm.words import split_words
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import materialize

WINDOW_WORDS, STRIDE_WORDS = 128, 96
TOXICITY_THRESHOLD = 0.5

# Maximum number of labelled documents, and of total characters, in the training sample.
SAMPLE_ROWS, SAMPLE_CHARS = 4_000, 16_000_000

_INPUTS = 8
_TRAINING_LANES = 64
_TOXIC_SHARE = 0.3
_LEARNING_RATE = 0.02

# A word sums dozens of embeddings, so each is scaled down, lowering its effective learning rate.
_EMBEDDING_SCALE = 0.05


class WindowBatch(NamedTuple):
    """A batch of windows.

    Attributes:
        words: Word ids, with shape (time, batch).
        lengths: The number of words in each window.
    """

    words: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ToxicityScorer:
    """A trained model of bounded size, serialized with each task."""

    features: WordFeatures | None
    weights: gru.Weights

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_chars: int = SAMPLE_CHARS,
        hidden_size: int = 8,
        steps: int = 160,
    ) -> "ToxicityScorer":
        """Train on ``(doc_id, toxic)`` labels, using a balanced sample of whole documents.

        Null labels, null ids and texts without words are ignored, and a document with conflicting
        labels is treated as toxic. If either class has no examples, every text scores 0.
        """
        texts, is_toxic = _training_sample(
            docs_df, labels_df, sample_rows, sample_chars
        )
        vocab, word_ids, bounds = split_words(texts)
        has_words = np.diff(bounds) > 0
        bounds, is_toxic = np.unique(bounds), is_toxic[has_words]
        if is_toxic.all() or not is_toxic.any():
            return cls(None, {})

        features = WordFeatures.select(vocab, word_ids, bounds, is_toxic)
        word_ids, feature_word_ids, feature_ids = features.of(vocab, word_ids)
        rng = np.random.default_rng(0)
        weights = new_weights(rng, features.evidence, hidden_size)
        word_scores = np.bincount(
            feature_word_ids, features.evidence[feature_ids], word_ids.max() + 1
        )[word_ids]
        anchors = _top_scoring_word_indices(word_scores, bounds)
        sample_probs = np.where(is_toxic, _TOXIC_SHARE, 1 - _TOXIC_SHARE)
        sample_probs /= np.bincount(is_toxic)[is_toxic.astype(int)]

        def compute_minibatch_gradients() -> gru.Weights:
            # Labels are per document, so sample windows around the word most likely to be toxic.
            doc_indices = rng.choice(len(sample_probs), _TRAINING_LANES, p=sample_probs)
            doc_starts = bounds[doc_indices]
            doc_ends = bounds[doc_indices + 1]
            lengths = rng.integers(1, 6 * WINDOW_WORDS, _TRAINING_LANES).clip(
                max=WINDOW_WORDS
            )
            lengths = np.minimum(lengths, doc_ends - doc_starts)
            starts = np.clip(
                anchors[doc_indices] - rng.integers(lengths),
                doc_starts,
                doc_ends - lengths,
            )
            windows = WindowBatch(
                gru.gather_padded_batch(word_ids, starts, lengths), lengths
            )
            return gradients(
                weights, feature_word_ids, feature_ids, windows, is_toxic[doc_indices]
            )

        gru.train(weights, compute_minibatch_gradients, steps, _LEARNING_RATE)
        doc_scores = max_window_scores(
            weights,
            word_vectors(weights, feature_word_ids, feature_ids),
            word_ids,
            bounds,
        )
        weights["bias"] -= find_best_threshold(_log_odds(doc_scores), is_toxic)
        return cls(features, weights)

    def score(self, text: ColumnOrName) -> Column:
        """Return the maximum toxicity score, from 0 to 1, over all windows of a text.

        A null or empty text scores 0. Ids, duplicate rows and other columns do not affect scores.
        """
        return map_text(text, self._score, "double")

    def _score(self, texts: pa.Array) -> pa.Array:
        if self.features is None:
            return pa.array(np.zeros(len(texts)))
        vocab, word_ids, bounds = split_words(texts)
        word_ids, feature_word_ids, feature_ids = self.features.of(vocab, word_ids)
        vectors = word_vectors(self.weights, feature_word_ids, feature_ids)
        return pa.array(max_window_scores(self.weights, vectors, word_ids, bounds))


def max_window_scores(
    weights: gru.Weights, vectors: np.ndarray, word_ids: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each document's maximum window score, or 0 if it has no words."""
    max_scores = np.zeros(len(bounds) - 1)
    doc_indices, starts, lengths = overlapping_windows(bounds)
    for batch_indices in gru.batch_by_length(lengths):
        batch = gru.gather_padded_batch(
            word_ids, starts[batch_indices], lengths[batch_indices]
        )
        *_, scores = forward(
            weights, vectors, WindowBatch(batch, lengths[batch_indices])
        )
        np.maximum.at(max_scores, doc_indices[batch_indices], scores)
    return max_scores


def find_best_threshold(log_odds: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the threshold with the fewest misclassifications; ties go to the one nearest 0."""
    values = np.unique(log_odds)
    thresholds = np.append(0, (values[:-1] + values[1:]) / 2)
    false_negatives = np.searchsorted(np.sort(log_odds[is_toxic]), thresholds)
    true_negatives = np.searchsorted(np.sort(log_odds[~is_toxic]), thresholds)
    return float(
        thresholds[
            np.lexsort((np.abs(thresholds), false_negatives - true_negatives))[0]
        ]
    )


def overlapping_windows(
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, start and length of every sliding window.

    The last window of each document is aligned with the end of the document.
    """
    doc_lengths = np.diff(bounds)
    max_offsets = np.maximum(doc_lengths - WINDOW_WORDS, 0)
    doc_indices, window_indices = ragged_indices(
        (doc_lengths > 0) - (-max_offsets // STRIDE_WORDS)
    )
    starts = bounds[doc_indices] + np.minimum(
        window_indices * STRIDE_WORDS, max_offsets[doc_indices]
    )
    return doc_indices, starts, np.minimum(doc_lengths, WINDOW_WORDS)[doc_indices]


def new_weights(
    rng: np.random.Generator, log_ratios: np.ndarray, hidden_size: int
) -> gru.Weights:
    """Initialize the network weights, seeding each embedding with its feature's log ratio."""
    embeddings = rng.normal(0, 0.1, (len(log_ratios), _INPUTS))
    embeddings[:, 0] = log_ratios
    return {
        "embeddings": embeddings.astype(np.float32),
        "gru": gru.init_gru_weights(rng, _INPUTS, hidden_size),
        "attention": np.zeros(2 * hidden_size, np.float32),
        "output": np.zeros(2 * hidden_size, np.float32),
        "bias": np.full(1, np.log(_TOXIC_SHARE / (1 - _TOXIC_SHARE)), np.float32),
    }


def word_vectors(
    weights: gru.Weights, feature_word_ids: np.ndarray, feature_ids: np.ndarray
) -> np.ndarray:
    """Return each word's input vector, the scaled sum of its feature embeddings."""
    embeddings = _EMBEDDING_SCALE * weights["embeddings"]
    return gru.sum_by_key(
        feature_word_ids, embeddings[feature_ids].T, feature_word_ids.max(initial=0) + 1
    )


def forward(
    weights: gru.Weights,
    vectors: np.ndarray,
    windows: WindowBatch,
    tape: list | None = None,
) -> tuple[np.ndarray, ...]:
    """Return the hidden states, attention weights, pooled state and score of each window."""
    states = gru.run_gru(
        weights["gru"], gru.embed(vectors, windows.words), windows.lengths, tape
    )
    attn_logits = np.where(
        gru.sequence_mask(windows.lengths), weights["attention"] @ states, -np.inf
    )
    attention = gru.softmax(attn_logits, axis=0)
    pooled = np.einsum("tl,tfl->fl", attention, states)
    logits = weights["output"] @ pooled + weights["bias"]
    return states, attention, pooled, (1 + np.tanh(logits / 2)) / 2


def gradients(
    weights: gru.Weights,
    feature_word_ids: np.ndarray,
    feature_ids: np.ndarray,
    windows: WindowBatch,
    is_toxic: np.ndarray,
) -> gru.Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
    tape: list = []
    vectors = word_vectors(weights, feature_word_ids, feature_ids)
    states, attention, pooled, scores = forward(weights, vectors, windows, tape)
    grad_logits = (scores - is_toxic) / len(is_toxic)
    weighted_grad = attention * grad_logits
    grad_attn_logits = weighted_grad * (weights["output"] @ (states - pooled))
    grad_states = weighted_grad[:, None] * weights["output"][:, None]
    grad_states += grad_attn_logits[:, None] * weights["attention"][:, None]
    grad_gru, grad_inputs = gru.backpropagate(
        weights["gru"], tape, windows.lengths, grad_states
    )
    grad_words = _EMBEDDING_SCALE * gru.sum_by_key(
        windows.words, grad_inputs.swapaxes(0, 1), len(vectors)
    )
    return {
        "embeddings": gru.sum_by_key(
            feature_ids, grad_words[feature_word_ids].T, len(weights["embeddings"])
        ),
        "gru": grad_gru,
        "attention": np.einsum("tl,tfl->f", grad_attn_logits, states),
        "output": pooled @ grad_logits,
        "bias": grad_logits.sum(keepdims=True),
    }


def _training_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int, char_budget: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a balanced sample's texts and labels, skipping texts that overrun ``char_budget``."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).alias("label")
    )
    matched_df = doc_labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sampled_df = F.broadcast(balanced_sample(matched_df, max_rows))
    candidates_df = materialize(
        docs_df.select("doc_id", "text").dropna().join(sampled_df, "doc_id").distinct()
    )

    lengths_df = candidates_df.select(
        F.xxhash64("doc_id", "text").alias("draw"), F.length("text")
    )
    selected_hashes = []
    for doc_hash, length in lengths_df.orderBy("draw").take(max_rows):
        if length <= char_budget:
            selected_hashes.append((doc_hash,))
            char_budget -= length
    hashes_df = F.broadcast(
        create_literal_table(docs_df.sparkSession, selected_hashes, "draw long")
    )
    selected_df = candidates_df.join(
        hashes_df, F.xxhash64("doc_id", "text") == F.col("draw")
    )
    sample = selected_df.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy().astype(bool)


def _log_odds(scores: np.ndarray) -> np.ndarray:
    """Convert scores to log-odds, adding an epsilon because float32 scores saturate at 0 or 1."""
    eps = np.finfo(np.float32).eps
    return np.log((scores + eps) / (1 - scores + eps))


def _top_scoring_word_indices(
    word_scores: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the index of the top-scoring word in each document's top-scoring window."""
    doc_indices, starts, lengths = overlapping_windows(bounds)
    prefix_sums = np.append(0, np.cumsum(word_scores))
    order = np.lexsort(
        (prefix_sums[starts] - prefix_sums[starts + lengths], doc_indices)
    )
    top_windows = order[run_starts(doc_indices)]
    scores = gru.gather_padded_batch(
        word_scores, starts[top_windows], lengths[top_windows]
    )
    return starts[top_windows] + np.where(
        gru.sequence_mask(lengths[top_windows]), scores, -np.inf
    ).argmax(axis=0)
