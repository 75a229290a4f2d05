"""A NumPy convolutional text classifier over hashed word embeddings, based on Kim (EMNLP 2014)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyfit.llm.words import split_normalized_words

ROW_BITS = 19
STEM_BYTES = 5
N_HASHES = 3
WINDOWS_AT_ONCE = 2**14
BATCH_TEXTS = 32
LEARNING_RATE = 0.1


def embedding_rows(texts: pa.Array) -> list[np.ndarray]:
    """Return each text's embedding row indices: two for each word and one for its stem.

    Two words rarely collide on both rows, and the stem generalises to unseen forms. Row 0 is reserved for padding.
    """
    words = split_normalized_words(texts)
    hashes = np.column_stack([words.hashes(), words.stems(STEM_BYTES).hashes()]).view(
        np.uint32
    )[:, :N_HASHES]
    return np.split(np.maximum(hashes >> 32 - ROW_BITS, 1), words.offsets[1:-1])


@dataclass
class TextCnn:
    """A CNN with embeddings, filters of several widths, global max pooling and a linear output layer.

    ``filters[filter, offset, dimension]`` is zero beyond a filter's width. The last element of ``output`` is its bias.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 4,
        n_dimensions: int = 8,
        n_epochs: int = 4,
        seed: int = 0,
    ) -> "TextCnn":
        """Minimise the logistic loss with AdaGrad over mini-batches of ``embedding_rows``.

        Max pooling backpropagates to only one window per filter, so random initialisation is slow to find the
        predictive words in long texts. The first embedding dimension is therefore initialised to each row's
        noisy-OR probability of label 1, and every filter starts with a weight near 1 on that dimension.
        """
        rng = np.random.default_rng(seed)
        filter_widths = np.repeat(widths, filters_per_width)
        filter_mask = (np.arange(max(widths)) < filter_widths[:, None])[:, :, None]
        embeddings = np.zeros((2**ROW_BITS, n_dimensions), np.float32)
        embeddings[:, 0] = _estimate_noisy_or_probs(texts, labels)
        filters = rng.normal(0, 0.1, (len(filter_widths), max(widths), n_dimensions))
        filters[:, :, 0] += 1
        output = np.append(np.full(len(filter_widths), 8 / len(filter_widths)), -4)
        model = cls(
            embeddings,
            (filters * filter_mask).astype(np.float32),
            np.zeros(len(filter_widths)),
            output,
        )

        dense_params = [model.filters, model.biases, model.output]
        accumulators = [np.full(param.shape, 10.0) for param in dense_params]
        row_accumulators = np.ones(len(embeddings))
        for _ in range(n_epochs):
            order = rng.permutation(len(texts))
            for start in range(0, len(order), BATCH_TEXTS):
                batch = order[start : start + BATCH_TEXTS]
                windows = np.stack([model._strongest_windows(texts[i]) for i in batch])
                word_grad, filter_grad, *other_grads = model._gradients(
                    windows, labels[batch]
                )
                for param, accumulator, grad in zip(
                    dense_params,
                    accumulators,
                    [filter_grad * filter_mask, *other_grads],
                ):
                    accumulator += grad**2
                    param -= LEARNING_RATE * grad / np.sqrt(accumulator)
                rows, inverse = np.unique(windows, return_inverse=True)
                row_grad = np.zeros((len(rows), n_dimensions))
                np.add.at(row_grad, inverse, word_grad[:, :, :, None])
                row_accumulators[rows] += (row_grad**2).sum(axis=1)
                embeddings[rows] -= (
                    LEARNING_RATE * row_grad / np.sqrt(row_accumulators[rows, None])
                )
                embeddings[0] = 0
        return model

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        return np.array(
            [self._forward(self._strongest_windows(rows)[None])[2][0] for rows in texts]
        )

    def _strongest_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return the embedding rows of the window with the highest activation for each filter."""
        n_filters, width, _ = self.filters.shape
        padded = np.concatenate([rows, np.zeros((width, N_HASHES), rows.dtype)])
        running_max = np.full(n_filters, -np.inf)
        max_positions = np.zeros(n_filters, np.int64)
        for start in range(0, len(rows) + 1, WINDOWS_AT_ONCE):
            vectors = self.embeddings.take(
                padded[start : start + WINDOWS_AT_ONCE + width - 1].T, axis=0
            ).sum(axis=0)
            n_windows = len(vectors) - width + 1
            activations = sum(
                self.filters[:, offset] @ vectors[offset : offset + n_windows].T
                for offset in range(width)
            )
            chunk_max = activations.max(axis=1)
            max_positions = np.where(
                chunk_max > running_max,
                start + activations.argmax(axis=1),
                max_positions,
            )
            running_max = np.maximum(running_max, chunk_max)
        return padded[max_positions[:, None] + np.arange(width)]

    def _forward(
        self, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = self.embeddings[windows].sum(axis=3)
        pooled = np.maximum((vectors * self.filters).sum(axis=(2, 3)) + self.biases, 0)
        return vectors, pooled, pooled @ self.output[:-1] + self.output[-1]

    def _gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return gradients of the summed loss w.r.t. the windows' word vectors, filters, biases and output layer."""
        vectors, pooled, logits = self._forward(windows)
        errors = sigmoid(logits) - labels
        conv_grad = (errors[:, None] * self.output[:-1] * (pooled > 0))[
            :, :, None, None
        ]
        output_grad = np.append(errors @ pooled, errors.sum())
        return (
            conv_grad * self.filters,
            (conv_grad * vectors).sum(axis=0),
            conv_grad.sum(axis=(0, 2, 3)),
            output_grad,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def _estimate_noisy_or_probs(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    n_steps: int = 30,
    prior: float = 10.0,
) -> np.ndarray:
    """Estimate the probability that each embedding row alone causes label 1, under a noisy-OR model.

    Each EM step distributes responsibility for every positive text among its rows in proportion to their
    probabilities. This explains away words that merely co-occur with the predictive ones.
    """
    smoothed_counts = np.full(2**ROW_BITS, prior)
    responsibilities = np.zeros(2**ROW_BITS)
    positives = []
    for rows, label in zip(texts, labels):
        smoothed_counts[rows] += 1
        if label:
            responsibilities[rows] += 1
            positives.append(np.unique(rows))
    for _ in range(n_steps):
        probs = responsibilities / smoothed_counts
        responsibilities = np.zeros(2**ROW_BITS)
        for rows in positives:
            row_probs = probs[rows]
            np.add.at(responsibilities, rows, row_probs / (1 - np.prod(1 - row_probs)))
    return responsibilities / smoothed_counts
