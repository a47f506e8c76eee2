"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks, whose bytes are embedded, convolved and max-pooled. A hidden layer scores
each chunk from the pooled features: junk text activates unusual filters, while repetitive text only weakly activates
the usual ones. The hidden activations are mean- and max-pooled across chunks to produce one logit per text.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tailgauge.llm.batches import (
    lengths_to_offsets,
    to_byte_buffer,
    parent_indices,
    concat_ranges,
)
from tailgauge.llm.learning import sigmoid

CHUNK_BYTES, CHUNK_STRIDE = 128, 120
FILTER_BYTES = 5
EMBEDDING_SIZE = 6
FILTERS = 32
HIDDEN_UNITS = 24
# This byte never occurs in UTF-8, so it can safely pad texts shorter than a chunk.
PADDING = 0xFF
CHUNKS_PER_BATCH = 64


class Chunks(NamedTuple):
    """Byte chunks for a batch of texts, and the number of chunks per text (at least one)."""

    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts into chunks that overlap by more than the filter width. The last chunk ends at the text's end."""
        data, offsets = to_byte_buffer(texts)
        lengths = np.diff(offsets)
        last_start = np.maximum(lengths - CHUNK_BYTES, 0)
        counts = 1 - (-last_start // CHUNK_STRIDE)
        text_idx = parent_indices(counts)
        starts = offsets[text_idx] + np.minimum(
            CHUNK_STRIDE * concat_ranges(0, counts), last_start[text_idx]
        )
        symbols = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
            starts
        ]
        symbols[np.arange(CHUNK_BYTES) >= lengths[text_idx, None]] = PADDING
        return cls(symbols, counts)


class ByteNetwork(NamedTuple):
    """The parameters of the network, or their gradients."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize a network with random filters and a zero output layer, so it predicts 0.5 for every text."""
        fan_in = FILTER_BYTES * EMBEDDING_SIZE
        hidden = rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS))
        return cls(
            rng.normal(0, 1, (256, EMBEDDING_SIZE)),
            rng.normal(0, fan_in**-0.5, (fan_in, FILTERS)),
            hidden,
            # A random filter's max activation is about 2.5, so this bias starts each unit near the ReLU threshold.
            -2.5 * hidden.sum(axis=0),
            np.zeros(2 * HIDDEN_UNITS),
            np.zeros(1),
        )

    def log_odds(self, chunks: Chunks) -> np.ndarray:
        """Run the forward pass and return one logit per text."""
        features = np.concatenate(
            [feature_maps.max(axis=0) for feature_maps in self._responses(chunks)]
        )
        _, pooled = self._judge(features, chunks.counts)
        return pooled @ self.output + self.output_bias

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> Self:
        """Compute the gradients of the mean cross-entropy loss by backpropagation."""
        pool_results = [
            _max_pool_with_indices(feature_maps)
            for feature_maps in self._responses(chunks)
        ]
        features, argmax = (np.concatenate(parts) for parts in zip(*pool_results))
        activations, pooled = self._judge(features, chunks.counts)
        d_logits = (sigmoid(pooled @ self.output + self.output_bias) - labels) / len(
            labels
        )

        text_idx = parent_indices(chunks.counts)
        is_max = (activations == pooled[text_idx, HIDDEN_UNITS:]).astype(float)
        max_share = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(chunks.counts)[:-1])[text_idx]
        )
        weights = (
            self.output[:HIDDEN_UNITS] / chunks.counts[text_idx, None]
            + self.output[HIDDEN_UNITS:] * max_share
        )
        d_hidden = d_logits[text_idx, None] * weights * (activations > 0)

        # Gradients flow only through the windows selected by max pooling. Accumulate them by (filter, offset, byte).
        windows = sliding_window_view(chunks.symbols, FILTER_BYTES, axis=1)[
            np.arange(len(text_idx))[:, None], argmax
        ]
        bins = windows + 256 * np.arange(FILTERS * FILTER_BYTES).reshape(
            FILTERS, FILTER_BYTES
        )
        d_bins = np.bincount(
            bins.ravel(),
            np.repeat(d_hidden @ self.hidden.T, FILTER_BYTES),
            bins[0].size * 256,
        )
        d_bins = d_bins.reshape(FILTERS, FILTER_BYTES, 256)
        filters = self.filters.reshape(FILTER_BYTES, EMBEDDING_SIZE, FILTERS)
        return type(self)(
            np.einsum("fob,oef->be", d_bins, filters),
            np.einsum("fob,be->oef", d_bins, self.embedding).reshape(
                self.filters.shape
            ),
            features.T @ d_hidden,
            d_hidden.sum(axis=0),
            d_logits @ pooled,
            d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: Chunks):
        """Yield feature maps of shape (position, chunk, filter), in batches sized to fit the CPU cache."""
        embedding = self.embedding.astype(np.float32)
        filters = self.filters.astype(np.float32)
        for start in range(0, len(chunks.symbols), CHUNKS_PER_BATCH):
            embedded = embedding.take(
                chunks.symbols[start : start + CHUNKS_PER_BATCH], axis=0
            )
            windows = sliding_window_view(
                embedded.reshape(len(embedded), -1), len(filters), axis=1
            )
            yield windows[:, ::EMBEDDING_SIZE].swapaxes(0, 1) @ filters

    def _judge(
        self, features: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        relu = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        starts = lengths_to_offsets(counts)[:-1]
        return relu, np.hstack(
            [
                np.add.reduceat(relu, starts) / counts[:, None],
                np.maximum.reduceat(relu, starts),
            ]
        )


def _max_pool_with_indices(feature_maps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    maxima = feature_maps.max(axis=0)
    position, flat_idx = np.divmod(np.flatnonzero(feature_maps == maxima), maxima.size)
    argmax = np.zeros(maxima.shape, int)
    argmax.flat[flat_idx] = position
    return maxima, argmax
