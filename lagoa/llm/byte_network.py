"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. A convolution, global max pooling and a hidden layer
produce one logit per chunk, and the text's logit is the mean over its chunks. Averaging prevents a
single outlier line from dominating the score of a long document.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from lagoa.llm.arrays import segment_offsets, slice_by_bytes, segment_positions

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_BYTES = 4
NUM_FILTERS = 32
HIDDEN_UNITS = 16

# Short texts are padded with a byte that never occurs in UTF-8.
_PADDING_BYTE = 0xFF
# Sized so that a batch's feature maps fit in the CPU cache.
_CHUNKS_PER_BATCH = 16
_TEXTS_PER_STEP = 48
_CHUNKS_PER_TEXT = 2
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks and the chunk count per text. A text's last chunk is aligned to its end."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    last_starts = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    text_idx, chunk_idx = segment_positions(counts)
    starts = segment_offsets(sizes)[text_idx] + np.minimum(
        chunk_idx * CHUNK_STRIDE, last_starts[text_idx]
    )
    buffer = b"".join([*texts.cast(pa.binary()).to_pylist(), bytes(CHUNK_BYTES)])
    chunks = sliding_window_view(np.frombuffer(buffer, np.uint8), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= sizes[text_idx, None]] = _PADDING_BYTE
    return chunks, counts


class ByteNetwork(NamedTuple):
    """Network weights. `filters[i, b]` holds each filter's weight for byte b at kernel offset i."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
    ) -> "ByteNetwork":
        """Minimise log loss with AdamW on mini-batches of random chunks from random examples.

        If either class is missing, training is skipped and the network predicts the smoothed prior.
        """
        rng = np.random.default_rng(seed)
        # High-variance random filters peak near zero on varied text and lower on repetitive text,
        # a signal that takes few examples to learn. Padding weights are initialised at that peak
        # so that short texts are not mistaken for repetitive ones.
        filters = rng.normal(-0.3, 0.3, (FILTER_BYTES, 256, NUM_FILTERS))
        filters[:, _PADDING_BYTE] = 0.1
        initial_weights = (
            filters,
            rng.normal(0, NUM_FILTERS**-0.5, (NUM_FILTERS, HIDDEN_UNITS)),
            np.zeros(HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS),
            np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)]),
        )
        network = cls(*(weights.astype(np.float32) for weights in initial_weights))
        if labels.all() or not labels.any():
            return network
        chunks = np.concatenate(examples)
        offsets = segment_offsets([len(x) for x in examples])
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in network
        ]
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(labels), size=_TEXTS_PER_STEP)
            text_idx = np.repeat(batch_idx, _CHUNKS_PER_TEXT)
            batch_chunks = chunks[
                rng.integers(offsets[text_idx], offsets[text_idx + 1])
            ]
            lr = _LEARNING_RATE * (1 - (step - 1) / steps)
            gradients = network.gradients(batch_chunks, labels[batch_idx])
            for weights, gradient, (exp_avg, exp_avg_sq) in zip(
                network, gradients, moments
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
                denom = np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-4
                weights -= lr * (
                    exp_avg / (1 - 0.9**step) / denom + _WEIGHT_DECAY * weights
                )
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        logits = np.zeros(len(texts))
        for text_slice in slice_by_bytes(texts, 1 << 20):
            chunks, counts = chunk_texts(texts[text_slice])
            batches = np.split(
                chunks, range(_CHUNKS_PER_BATCH, len(chunks), _CHUNKS_PER_BATCH)
            )
            pooled = np.concatenate(
                [self._responses(batch).max(axis=0) for batch in batches]
            )
            chunk_logits = (
                self._activations(pooled.astype(float)) @ self.output + self.output_bias
            )
            logits[text_slice] = (
                np.add.reduceat(chunk_logits, segment_offsets(counts)[:-1]) / counts
            )
        # Round off floating-point noise, which depends on a text's position in its batch.
        return _sigmoid(logits.round(9))

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute mean log loss gradients. Each text needs the same number of consecutive chunks."""
        feature_maps = self._responses(chunks)
        pooled = feature_maps.max(axis=0)
        max_positions = (feature_maps == pooled).argmax(axis=0)
        activations = self._activations(pooled)
        chunk_logits = (activations @ self.output + self.output_bias).reshape(
            len(labels), -1
        )
        error = _sigmoid(chunk_logits.mean(axis=1)) - labels
        grad_logits = np.repeat(error, chunk_logits.shape[1]) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.output) * (1 - activations**2)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.zeros_like(self.filters)
        for offset, gradient in enumerate(grad_filters):
            input_bytes = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_idx = (input_bytes * NUM_FILTERS + np.arange(NUM_FILTERS)).ravel()
            gradient[:] = np.bincount(flat_idx, grad_pooled, gradient.size).reshape(
                gradient.shape
            )
        grad_output = (grad_logits @ activations, grad_logits.sum(keepdims=True))
        return (
            grad_filters,
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            *grad_output,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Apply the convolution and return feature maps with shape (position, chunk, filter)."""
        columns = chunks.T.astype(np.intp, order="C")
        out_len = CHUNK_BYTES - FILTER_BYTES + 1
        feature_maps = self.filters[0].take(columns[:out_len], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                columns[offset : offset + out_len], axis=0
            )
        return feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
