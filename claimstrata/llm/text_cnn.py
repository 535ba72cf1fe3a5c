"""A numpy convolutional text classifier over hashed word embeddings (based on Kim, 2014).

Each word vector is the sum of the embeddings of the word's hash and its stem hashes. Filters of
several widths are convolved over the whole text, followed by global max pooling and a logistic
output layer that produces the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from claimstrata.llm.tasks import iter_slices
from claimstrata.llm.training import Adam, Examples, Weights, minibatches, sigmoid
from claimstrata.llm.words import (
    Words,
    iter_blocks,
    sizes_to_offsets,
    distinct,
    find_indices,
    mix64,
    expand_runs,
)

STEM_BYTES = (4, 5, 6, 7)
BLOCK_WORDS = 2**15
# Prior: the expected fraction of features that are informative about the label.
MIN_INFORMATIVE_RATIO = 3e-4


@dataclass(frozen=True)
class CnnSettings:
    """Architecture and training hyperparameters."""

    buckets: int = 2**16
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    batch_size: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.05
    decay: float = 0.1
    seed: int = 0


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes (one column per word) and the word count of each text."""
    words = Words.normalised(texts)
    return np.stack([words.hashes(), *words.stem_hashes(STEM_BYTES)]), np.diff(
        words.bounds
    )


def _drop_near_duplicate_examples(examples: Examples) -> Examples:
    """Drop examples whose two smallest shingle hashes overlap with those of an earlier example."""
    seen, keep_mask = set(), []
    for words in map(Words.normalised, iter_slices(examples.texts)):
        for hashes in np.split(words.hashes(), words.bounds[1:-1]):
            bigrams = mix64(hashes[:-1]) + hashes[1:]
            min_hashes = distinct(mix64(mix64(bigrams[:-2]) + bigrams[2:]))[:2].tolist()
            keep_mask.append(seen.isdisjoint(min_hashes))
            seen.update(min_hashes)
    keep_indices = np.flatnonzero(keep_mask)
    return Examples(examples.texts.take(keep_indices), examples.labels[keep_indices])


def _count_document_frequencies(vocab: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Count the texts that contain each feature in ``vocab``."""
    counts = np.zeros(len(vocab), np.int64)
    for hashes, word_counts in map(_hash_features, iter_slices(texts)):
        feature_idx = find_indices(vocab, hashes.ravel()).reshape(hashes.shape)
        pairs = distinct(
            (expand_runs(word_counts)[0] << 32 | feature_idx)[feature_idx >= 0]
        )
        counts += np.bincount(pairs % 2**32, minlength=len(vocab))
    return counts


def select_informative_features(examples: Examples) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and weights of evidence of features that predict label 1, weakest first.

    Max pooling passes a gradient to one window per filter, so a randomly initialised network would
    overfit long texts before finding the few informative words. These weights provide a warm start:
    each is the feature's log odds ratio times the probability that it is not due to chance.
    Near-duplicates are dropped first; otherwise all their rare words would look informative.
    """
    examples = _drop_near_duplicate_examples(examples)
    negatives, positives = (
        examples.texts.filter(examples.labels == label) for label in (0, 1)
    )
    vocab = np.zeros(0, np.uint64)
    for chunk in iter_slices(positives):
        vocab = distinct(np.concatenate([vocab, _hash_features(chunk)[0].ravel()]))
    n_pos = _count_document_frequencies(vocab, positives)
    vocab, n_pos = vocab[n_pos > 1], n_pos[n_pos > 1]
    n_neg = _count_document_frequencies(vocab, negatives)

    # Null: texts with the feature are positive at the base rate. Alternative: a uniform rate prior.
    base_rate = (len(positives) + 1) / (len(examples.labels) + 2)
    log_factorial = np.append(
        0, np.log(np.arange(1, len(examples.labels) + 2)).cumsum()
    )
    log_lik_alt = (
        log_factorial[n_pos] + log_factorial[n_neg] - log_factorial[n_pos + n_neg + 1]
    )
    log_lik_null = n_pos * np.log(base_rate) + n_neg * np.log(1 - base_rate)
    log_odds_ratio = np.log((n_pos + 0.5) / (n_neg + 0.5) * (1 - base_rate) / base_rate)
    evidence = (
        sigmoid(log_lik_alt - log_lik_null + np.log(MIN_INFORMATIVE_RATIO))
        * log_odds_ratio
    )
    order = np.argsort(evidence, kind="stable")
    order = order[evidence[order] > 0.1]
    return vocab[order], evidence[order]


class TextCnn:
    """A text CNN with two embeddings per hash bucket: one shared, one reserved for its ``owner``.

    With max pooling, a single hash collision between a neutral word and an informative one could
    determine the prediction, so informative features get a dedicated row, matched on the full hash.
    At initialisation their evidence is distributed across the embedding dimensions and each filter
    responds to one dimension, so that the contributions of different words add up.
    """

    def __init__(
        self,
        settings: CnnSettings,
        informative_hashes: np.ndarray,
        evidence: np.ndarray,
    ):
        rng = np.random.default_rng(settings.seed)
        self.settings = settings
        self.reach = max(settings.widths)
        buckets = settings.buckets
        dimensions = settings.dimensions
        owned_buckets = (informative_hashes % buckets).astype(np.int64)
        self.owners = np.zeros(buckets, np.uint64)
        self.owners[owned_buckets] = informative_hashes
        self.padding = 2 * buckets
        self.embeddings = rng.normal(0, 0.01, (2 * buckets + 1, dimensions)).astype(
            np.float32
        )
        self.embeddings[buckets + owned_buckets, owned_buckets % dimensions] = (
            evidence / 4
        )
        self.embeddings[self.padding] = 0

        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.taps = np.arange(self.reach * dimensions) < dimensions * widths[:, None]
        filters = rng.normal(0, 0.1, self.taps.shape)
        filters[np.arange(len(widths)), np.arange(len(widths)) % dimensions] += 1
        self.weights: Weights = {
            "filters": (filters * self.taps).astype(np.float32),
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": np.full(len(widths), 4 * dimensions / len(widths), np.float32),
            "output_bias": np.full(1, -4, np.float32),
        }

    @classmethod
    def fit(cls, examples: Examples, settings: CnnSettings = CnnSettings()) -> TextCnn:
        """Train all layers by backpropagation with a cross-entropy loss."""
        model = cls(settings, *select_informative_features(examples))
        encoded_texts = [
            rows[:, start:end]
            for rows, offsets in map(model.embedding_rows, iter_slices(examples.texts))
            for start, end in pairwise(offsets)
        ]
        optimiser = Adam(model.weights, settings.rate, settings.decay)
        rng = np.random.default_rng(settings.seed)
        for batch in minibatches(
            rng, len(encoded_texts), settings.batch_size, settings.steps
        ):
            rows = np.concatenate([encoded_texts[i] for i in batch], axis=1)
            offsets = sizes_to_offsets([encoded_texts[i].shape[1] for i in batch])
            dense_grads, row_idx, row_grads = model.gradients(
                rows, offsets, examples.labels[batch]
            )
            optimiser.step(dense_grads)
            np.subtract.at(
                model.embeddings, row_idx, settings.embedding_rate * row_grads
            )
            model.embeddings[model.padding] = 0
        return model

    def embedding_rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return embedding indices per word and text offsets, padded so no window spans texts."""
        hashes, word_counts = _hash_features(texts)
        buckets = self.settings.buckets
        bucket_idx = (hashes - hashes // buckets * buckets).astype(np.int32)
        offsets = sizes_to_offsets(word_counts + self.reach)
        rows = np.full((len(hashes), offsets[-1]), self.padding, np.int32)
        text_idx, word_idx = expand_runs(word_counts)
        word_rows = bucket_idx + buckets * (self.owners.take(bucket_idx) == hashes)
        rows[:, offsets[text_idx] + self.reach - 1 + word_idx] = word_rows
        return rows, offsets

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the concatenated word vectors of the sliding window starting at each position."""
        dimensions = self.settings.dimensions
        padded = np.pad(
            rows, [(0, 0), (0, self.reach - 1)], constant_values=self.padding
        )
        vectors = sum(self.embeddings.take(row, axis=0) for row in padded)
        return sliding_window_view(vectors.ravel(), self.reach * dimensions)[
            ::dimensions
        ].copy()

    def _classify(self, max_activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_activations + self.weights["filter_bias"], 0)
        logits = (pooled * self.weights["output"]).sum(axis=1) + self.weights[
            "output_bias"
        ]
        return pooled, sigmoid(logits.astype(np.float64))

    def gradients(
        self, rows: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray, np.ndarray]:
        """Return dense gradients, embedding row indices and row gradients for the mean loss."""
        windows = self._windows(rows)
        activations = self.weights["filters"] @ windows.T
        max_idx = np.stack(
            [a + activations[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
        )
        pooled, scores = self._classify(
            activations[np.arange(len(activations)), max_idx]
        )
        logit_grads = ((scores - labels) / len(labels)).astype(pooled.dtype)
        activation_grads = logit_grads[:, None] * self.weights["output"] * (pooled > 0)
        dense_grads = {
            "filters": np.einsum("tf,tfw->fw", activation_grads, windows[max_idx])
            * self.taps,
            "filter_bias": activation_grads.sum(axis=0),
            "output": logit_grads @ pooled,
            "output_bias": logit_grads.sum(keepdims=True),
        }
        window_grads = activation_grads[:, :, None] * self.weights["filters"]
        positions = np.minimum(
            max_idx[:, :, None] + np.arange(self.reach), offsets[-1] - 1
        ).ravel()
        return dense_grads, rows[:, positions], window_grads.reshape(len(positions), -1)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text, max pooling over size-limited blocks."""
        rows, offsets = self.embedding_rows(texts)
        max_activations = np.full(
            (len(texts), len(self.taps)), -np.inf, self.embeddings.dtype
        )
        for block, text_idx, text_starts in iter_blocks(offsets, BLOCK_WORDS):
            windows = self._windows(rows[:, block.start : block.stop + self.reach])
            activations = self.weights["filters"] @ windows[:BLOCK_WORDS].T
            block_max = np.maximum.reduceat(activations, text_starts, axis=1)
            max_activations[text_idx] = np.maximum(
                max_activations[text_idx], block_max.T
            )
        return pa.array(self._classify(max_activations)[1])
