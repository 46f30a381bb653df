"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. A chunk passes through a byte embedding, a 1D
convolution and global max pooling. A hidden layer maps the pooled features to the chunk's logit,
and the text's logit is the mean over its chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from hearthwalk.llm.texts import owners, positions_in_runs, get_utf8_buffers

CHUNK_BYTES = 256
# The overlap exceeds the filter width, so every window is fully contained in at least one chunk.
CHUNK_OVERLAP = 16
FILTER_BYTES = 5
PADDING_ID = 256

_EMBEDDING_SIZE = 6
_FILTERS = 24
_HIDDEN_UNITS = 24
# Small enough for a batch's activations to fit in the CPU cache.
_CHUNKS_PER_BATCH = 16


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks of ``texts`` as rows of byte values, and the chunk count for each text.

    The last chunk is aligned to the end of its text. Only texts shorter than a chunk are padded.
    """
    data, offsets = get_utf8_buffers(texts)
    lengths = np.diff(offsets)
    stride = CHUNK_BYTES - CHUNK_OVERLAP
    last_starts = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = 1 + (last_starts + stride - 1) // stride
    text_idx = owners(counts)
    starts = offsets[text_idx] + np.minimum(
        stride * positions_in_runs(counts), last_starts[text_idx]
    )
    windows = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)
    chunks = windows[starts].astype(np.uint16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING_ID
    return chunks, counts


class ByteNetwork:
    """Network weights with forward and backward passes. Predicts 0.5 for all texts until trained."""

    def __init__(self, random: np.random.Generator) -> None:
        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return random.normal(0, fan_in**-0.5, (fan_in, fan_out))

        weights = {
            "embedding": random.normal(0, 0.3, (PADDING_ID + 1, _EMBEDDING_SIZE)),
            "filters": init_weights(FILTER_BYTES * _EMBEDDING_SIZE, _FILTERS),
            "hidden": init_weights(_FILTERS, _HIDDEN_UNITS),
            "hidden_bias": np.zeros(_HIDDEN_UNITS),
            "output": np.zeros(_HIDDEN_UNITS),
            "output_bias": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, counts = chunk_texts(texts)
        pooled = np.empty((len(chunks), _FILTERS))
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch_slice = slice(start, start + _CHUNKS_PER_BATCH)
            pooled[batch_slice] = self._convolve(chunks[batch_slice])[1].max(axis=0)
        return _sigmoid(np.bincount(owners(counts), self._combine(pooled)[1]) / counts)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean log loss for ``chunks`` shaped (text, chunk, byte)."""
        chunks_per_text = chunks.shape[1]
        chunks = chunks.reshape(-1, CHUNK_BYTES)
        windows, activations = self._convolve(chunks)
        pooled = activations.max(axis=0)
        max_idx = activations.argmax(axis=0)
        hidden, logits = self._combine(pooled)

        residuals = _sigmoid(logits.reshape(-1, chunks_per_text).mean(axis=1)) - labels
        grad_logits = np.repeat(residuals, chunks_per_text) / len(chunks)
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (1 - hidden**2)
        grad_pooled = grad_hidden @ self.weights["hidden"].T
        # Max pooling backpropagates only to each filter's argmax window.
        chunk_idx = np.arange(len(chunks))[:, None]
        argmax_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_idx, max_idx
        ]
        grad_windows = grad_pooled[:, :, None] * self.weights["filters"].T
        grad_embedding = np.zeros(self.weights["embedding"].shape)
        np.add.at(
            grad_embedding,
            argmax_bytes.ravel(),
            grad_windows.reshape(-1, _EMBEDDING_SIZE),
        )
        return {
            "embedding": grad_embedding,
            "filters": np.einsum(
                "cfw,cf->wf", windows[max_idx, chunk_idx], grad_pooled
            ),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _convolve(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded windows and filter activations, both indexed by (position, chunk)."""
        embedded = (
            self.weights["embedding"].take(chunks, axis=0).reshape(len(chunks), -1)
        )
        width = FILTER_BYTES * _EMBEDDING_SIZE
        windows = sliding_window_view(embedded, width, axis=1)[
            :, ::_EMBEDDING_SIZE
        ].swapaxes(0, 1)
        activations = windows.reshape(-1, width) @ self.weights["filters"]
        return windows, activations.reshape(-1, len(chunks), _FILTERS)

    def _combine(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and the logit for each chunk."""
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, hidden @ self.weights["output"] + self.weights["output_bias"]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
