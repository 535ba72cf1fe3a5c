"""Multiple-instance learning with gated attention (after Ilse et al., 2018), in numpy.

A document is a bag of passages, and only the bag has a label. Every passage is encoded, a gated
attention layer assigns each one a weight, and the pooled encoding is classified.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimstrata.llm.tasks import iter_slices
from claimstrata.llm.training import Adam, Examples, Weights, minibatches, sigmoid
from claimstrata.llm.words import Words, sizes_to_offsets, mix64, expand_runs

BYTE_BUCKETS = 129
WORD_LENGTH_BUCKETS = 16
WORD_BUCKETS = 64
REPEAT_ORDERS = 3
NUM_FEATURES = BYTE_BUCKETS + WORD_LENGTH_BUCKETS + WORD_BUCKETS + REPEAT_ORDERS + 1
BLOCK_PASSAGES = 512


@dataclass(frozen=True)
class AttentionSettings:
    """Network architecture and training hyperparameters."""

    passage_words: int = 64
    encoding_size: int = 32
    attention_size: int = 16
    steps: int = 1_500
    batch_size: int = 32
    rate: float = 0.005
    decay: float = 0.05
    seed: int = 0


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets.

    Each text is split evenly into the fewest passages of at most ``passage_words`` words. A text
    without words produces one blank passage.
    """
    words = Words.verbatim(texts)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // passage_words), 1)
    text_idx, passage_idx = expand_runs(passage_counts)
    offsets = np.append(
        words.bounds[text_idx]
        + passage_idx * word_counts[text_idx] // passage_counts[text_idx],
        words.bounds[-1],
    )
    features = np.empty((len(text_idx), NUM_FEATURES), np.float32)
    for start in range(0, len(features), BLOCK_PASSAGES):
        passages = words.regrouped(offsets[start : start + BLOCK_PASSAGES + 1])
        features[start : start + BLOCK_PASSAGES] = _featurize_passages(
            passages, passage_words
        )
    return features, sizes_to_offsets(passage_counts)


def _featurize_passages(words: Words, passage_words: int) -> np.ndarray:
    """Compute byte, word-length and word-hash histograms, size and repetition rates per passage."""
    word_counts = np.diff(words.bounds)
    passage_idx = expand_runs(word_counts)[0]
    num_passages = len(word_counts)

    def compute_frequencies(
        row_idx: np.ndarray, buckets: np.ndarray, num_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_idx * num_buckets + buckets, minlength=num_passages * num_buckets
        ).reshape(num_passages, num_buckets)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    # Include the delimiter byte after each word so that line breaks are counted too.
    word_idx, offset = expand_runs(words.lengths + 1)
    byte_buckets = np.minimum(
        words.data[words.starts[word_idx] + offset], BYTE_BUCKETS - 1
    )
    hashes = words.hashes()
    columns = [
        compute_frequencies(passage_idx[word_idx], byte_buckets, BYTE_BUCKETS),
        compute_frequencies(
            passage_idx,
            np.minimum(words.lengths, WORD_LENGTH_BUCKETS) - 1,
            WORD_LENGTH_BUCKETS,
        ),
        compute_frequencies(
            passage_idx, (hashes % WORD_BUCKETS).astype(np.int64), WORD_BUCKETS
        ),
        word_counts / passage_words,
    ]
    grams = hashes
    for order in range(REPEAT_ORDERS):
        end_passage_idx = passage_idx[order:]
        keys = (end_passage_idx << 32 | (grams >> 32).astype(np.int64))[
            end_passage_idx == passage_idx[: len(end_passage_idx)]
        ]
        keys.sort()
        repeats = np.bincount(
            keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
        )
        columns.append(repeats / np.maximum(word_counts, 1))
        grams = mix64(grams[:-1]) + hashes[order + 1 :]
    return np.sqrt(np.column_stack(columns))


class _Activations(NamedTuple):
    """Layer activations: per passage up to and including ``attention``, then per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class AttentionNetwork:
    """A passage encoder, gated attention and a logistic layer. An untrained network outputs 0.5."""

    def __init__(self, settings: AttentionSettings):
        rng = np.random.default_rng(settings.seed)
        encoding_size = settings.encoding_size
        attention_size = settings.attention_size

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.settings = settings
        self.centre = np.zeros(NUM_FEATURES)
        self.weights: Weights = {
            "encoder": init_weights(NUM_FEATURES, encoding_size),
            "encoder_bias": np.zeros(encoding_size),
            "content": init_weights(encoding_size, attention_size),
            "gate": init_weights(encoding_size, attention_size),
            "attention": init_weights(attention_size),
            "output": np.zeros(encoding_size),
            "output_bias": np.zeros(1),
        }

    @classmethod
    def fit(
        cls, examples: Examples, settings: AttentionSettings = AttentionSettings()
    ) -> AttentionNetwork:
        """Train all layers jointly with cross-entropy loss on the document labels."""
        network = cls(settings)
        chunks = [
            extract_passage_features(texts, settings.passage_words)
            for texts in iter_slices(examples.texts)
        ]
        bags = [
            bag
            for features, offsets in chunks
            for bag in np.split(features, offsets[1:-1])
        ]
        network.centre += sum(bag.mean(axis=0) for bag in bags) / max(len(bags), 1)
        optimiser = Adam(network.weights, settings.rate, settings.decay)
        rng = np.random.default_rng(settings.seed)
        for batch in minibatches(rng, len(bags), settings.batch_size, settings.steps):
            features = np.concatenate([bags[i] for i in batch])
            offsets = sizes_to_offsets([len(bags[i]) for i in batch])
            optimiser.step(network.gradients(features, offsets, examples.labels[batch]))
        return network

    def forward(self, features: np.ndarray, offsets: np.ndarray) -> _Activations:
        """Run a forward pass on passage features, grouped into documents by ``offsets``."""
        weights = self.weights
        starts = offsets[:-1]
        bag_idx = expand_runs(np.diff(offsets))[0]
        encoded = np.tanh(
            (features - self.centre) @ weights["encoder"] + weights["encoder_bias"]
        )
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        energy = (content * gate) @ weights["attention"]
        attention = np.exp(energy - np.maximum.reduceat(energy, starts)[bag_idx])
        attention /= np.add.reduceat(attention, starts)[bag_idx]
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        scores = sigmoid(pooled @ weights["output"] + weights["output_bias"])
        return _Activations(encoded, content, gate, attention, pooled, scores)

    def gradients(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Return the gradient of the mean loss with respect to each weight array."""
        weights = self.weights
        bag_idx = expand_runs(np.diff(offsets))[0]
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, offsets
        )
        grad_logit = (scores - labels) / len(labels)
        grad_pooled = np.outer(grad_logit, weights["output"])[bag_idx]
        grad_energy = attention * ((encoded - pooled[bag_idx]) * grad_pooled).sum(
            axis=1
        )
        grad_product = np.outer(grad_energy, weights["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": (features - self.centre).T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_energy @ (content * gate),
            "output": grad_logit @ pooled,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``score`` and per-passage ``attention`` weights."""
        features, offsets = extract_passage_features(texts, self.settings.passage_words)
        result = self.forward(features, offsets)
        attention = pa.ListArray.from_arrays(
            offsets, result.attention.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [result.scores, attention], ["score", "attention"]
        )
