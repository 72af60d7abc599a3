"""A small convolutional classifier over hashed words (Kim, "Convolutional neural networks for sentence
classification", EMNLP 2014): embeddings, filters of several widths, global max pooling and a logistic output unit.
"""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ledgermill.llm.batches import lengths_to_offsets, concat_ranges, sorted_unique

HASH_BITS = 18
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Which of the MAX_FILTER_WIDTH window positions each filter covers.
FILTER_MASK = (
    np.arange(MAX_FILTER_WIDTH)[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
)[:, :, None]

BATCH_SIZE = 32
MIN_STEPS = 400
LAYER_RATE, EMBEDDING_RATE = 0.01, 0.3
# A word's first embedding value is initialized from its log odds ratio, smoothed with this many average pseudo-texts.
PRIOR_TEXTS = 6


def _embedding_indices(word_hashes: np.ndarray) -> np.ndarray:
    """Return the two embedding table row indices for each word hash."""
    return (np.stack([word_hashes, word_hashes >> 32]) & (2**HASH_BITS - 1)).astype(
        np.intp
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)


@dataclass
class TextCnn:
    """A text CNN that embeds each word as the elementwise minimum of two table rows.

    Taking the minimum makes a hash collision with a toxic word on one of the rows harmless.
    """

    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def _convolve(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the padded embeddings, each word's position in them, the feature maps and their per-text offsets."""
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(lengths + MAX_FILTER_WIDTH - 1)
        positions = concat_ranges(window_offsets[:-1] + MAX_FILTER_WIDTH - 1, lengths)
        embeddings = np.zeros(
            (window_offsets[-1] + MAX_FILTER_WIDTH - 1, EMBEDDING_DIM), np.float32
        )
        embeddings[positions] = np.minimum(
            *self.table.take(_embedding_indices(word_hashes), axis=0)
        )
        windows = np.concatenate(
            [embeddings[i : i + window_offsets[-1]] for i in range(MAX_FILTER_WIDTH)],
            axis=1,
        )
        return (
            embeddings,
            positions,
            np.concatenate(self.filters, axis=1) @ windows.T,
            window_offsets,
        )

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_biases, 0)

    def scores(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each text, given the output of `hash_words`."""
        _, _, feature_maps, window_offsets = self._convolve(word_hashes, offsets)
        features = self._features(
            np.maximum.reduceat(feature_maps, window_offsets[:-1], axis=1).T
        )
        return _sigmoid(
            (features * self.weights).sum(axis=1, dtype=np.float64) + self.bias
        )

    def layers(self) -> list[np.ndarray]:
        return [self.filters, self.filter_biases, self.weights, self.bias]

    def to_bytes(self) -> bytes:
        """Serialize the weights as a NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TextCnn":
        return cls(**np.load(io.BytesIO(data)))

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], tuple, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns a gradient for each of the `layers`, then the indices and values of the sparse embedding gradient.
        """
        word_hashes = np.concatenate(texts)
        embeddings, positions, feature_maps, offsets = self._convolve(
            word_hashes, lengths_to_offsets([len(text) for text in texts])
        )
        max_indices = np.stack(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        features = self._features(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )
        logit_grads = (_sigmoid(features @ self.weights + self.bias) - labels) / len(
            texts
        )
        pooled_grads = logit_grads[:, None] * self.weights * (features > 0)
        window_positions = max_indices + np.arange(MAX_FILTER_WIDTH)[:, None, None]
        filter_grads = (
            np.einsum("tf,stfd->sfd", pooled_grads, embeddings[window_positions])
            * FILTER_MASK
        )
        word_indices = np.full(len(embeddings), -1)
        word_indices[positions] = np.arange(len(word_hashes))
        is_word = word_indices[window_positions] >= 0
        rows_a, rows_b = _embedding_indices(
            word_hashes[word_indices[window_positions][is_word]]
        )
        min_rows = np.where(
            self.table[rows_a] <= self.table[rows_b], rows_a[:, None], rows_b[:, None]
        )
        embedding_grads = np.einsum("tf,sfd->stfd", pooled_grads, self.filters)[is_word]
        layer_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]
        return layer_grads, (min_rows, np.arange(EMBEDDING_DIM)), embedding_grads


def _init_model(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize the weights randomly, with a warm start from the words' log odds ratios.

    Without the warm start, max pooling is slow to find the discriminative words.
    """

    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    num_filters = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    table = sample_normal(0.02, 2**HASH_BITS, EMBEDDING_DIM)
    filters = (
        sample_normal(0.3, MAX_FILTER_WIDTH, num_filters, EMBEDDING_DIM) * FILTER_MASK
    )
    filters[:, :, 0] = 0
    filters[0, :2, 0] = 1
    weights = np.concatenate(
        [np.ones(2, np.float32), sample_normal(0.3, num_filters - 2)]
    )
    pos_words = [sorted_unique(text) for text, label in zip(texts, labels) if label]
    vocab, pos_counts = np.unique(
        np.concatenate([np.zeros(1, np.uint64), *pos_words]), return_counts=True
    )
    neg_counts = np.zeros(len(vocab))
    for text in (
        sorted_unique(text) for text, label in zip(texts, labels) if not label
    ):
        indices = np.searchsorted(vocab, text, "right") - 1
        neg_counts[indices[vocab[indices] == text]] += 1
    log_odds = np.log1p(pos_counts / (PRIOR_TEXTS * prior)) - np.log1p(
        neg_counts / (PRIOR_TEXTS * (1 - prior))
    )
    for rows in _embedding_indices(vocab):
        np.maximum.at(table[:, 0], rows, log_odds.astype(np.float32))
    bias = np.array([np.log(prior / (1 - prior))], np.float32)
    return TextCnn(table, filters, np.zeros(num_filters, np.float32), weights, bias)


def train(
    texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int, seed: int = 0
) -> TextCnn:
    """Train on texts of word hashes with binary labels, using Adam for the layers and SGD for the embeddings."""
    rng = np.random.default_rng(seed)
    model = _init_model(texts, labels, rng)
    if not len(texts):
        model.weights[:] = 0
        return model
    num_steps = max(MIN_STEPS, epochs * len(texts) // BATCH_SIZE)
    first_moments, second_moments = (
        [np.zeros(layer.shape) for layer in model.layers()] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = rng.choice(len(texts), min(BATCH_SIZE, len(texts)), replace=False)
        layer_grads, table_indices, embedding_grads = model.gradients(
            [texts[index] for index in batch], labels[batch]
        )
        lr_decay = min(1, 2 * (1 - step / num_steps))
        np.subtract.at(
            model.table,
            table_indices,
            (EMBEDDING_RATE * lr_decay * embedding_grads).astype(np.float32),
        )
        for layer, grad, m, v in zip(
            model.layers(), layer_grads, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            layer -= (
                LAYER_RATE
                * lr_decay
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.999**step)) + 1e-6)
            )
    return model
