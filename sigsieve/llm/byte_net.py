"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks that cover all of it. The bytes of each chunk are embedded, convolved and
max-pooled per filter. A hidden layer maps the pooled values to activations, which are max- and mean-pooled over all
chunks to predict one probability.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sigsieve.config import require
from sigsieve.llm.arrays import to_flat_bytes, lengths_to_offsets, spans

_PAD_ID = 256
_CHUNKS_PER_SLAB = 16


@dataclass(frozen=True)
class NetSettings:
    chunk_bytes: int = 256
    overlap: int = 16
    embedding: int = 6
    filter_width: int = 5
    filters: int = 32
    traits: int = 24
    steps: int = 600
    batch_size: int = 24
    learning_rate: float = 0.02
    weight_decay: float = 0.05
    seed: int = 0

    def __post_init__(self):
        require(
            self.filter_width - 1 <= self.overlap < self.chunk_bytes,
            "the overlap must suit filters and chunks",
        )


class Weights(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class ByteNet:
    settings: NetSettings
    weights: Weights

    @classmethod
    def untrained(cls, settings: NetSettings = NetSettings()) -> ByteNet:
        """Create a randomly initialised network that predicts 0.5 for every text."""
        rng = np.random.default_rng(settings.seed)
        fan_in = settings.embedding * settings.filter_width
        weights = Weights(
            embedding=rng.normal(size=(settings.embedding, _PAD_ID + 1)),
            filters=rng.normal(size=(settings.filters, fan_in)) / np.sqrt(fan_in),
            filter_bias=np.full(settings.filters, -2.0),
            hidden=rng.normal(size=(settings.filters, settings.traits))
            / np.sqrt(settings.filters),
            hidden_bias=np.zeros(settings.traits),
            output=np.zeros(2 * settings.traits),
            output_bias=np.zeros(1),
        )
        return cls(settings, Weights(*(param.astype(np.float32) for param in weights)))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, offsets = self.chunks(texts)
        return self._head(self._pool(chunks)[0], offsets)[-1]

    def chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split the texts into chunks, returning one row of bytes per chunk and each text's row offset.

        The last chunk is aligned to the end of its text. Only null texts and texts shorter than a chunk are padded.
        """
        data, offsets = to_flat_bytes(texts)
        size = self.settings.chunk_bytes
        stride = self.settings.chunk_bytes - self.settings.overlap
        last_start = np.maximum(np.diff(offsets) - size, 0)
        counts = 1 - -last_start // stride
        starts = np.repeat(offsets[:-1], counts) + np.minimum(
            stride * spans(0, counts), np.repeat(last_start, counts)
        )
        chunks = sliding_window_view(np.append(data, np.zeros(size, np.uint8)), size)[
            starts
        ].astype(np.int16)
        chunks[
            np.arange(size) >= (np.repeat(offsets[1:], counts) - starts)[:, None]
        ] = _PAD_ID
        return chunks, lengths_to_offsets(counts)

    def _pool(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum response per chunk and its position, working in tiles that fit the CPU cache."""
        n_windows = self.settings.chunk_bytes - self.settings.filter_width + 1
        pooled = np.empty(
            (len(chunks), self.settings.filters), self.weights.filters.dtype
        )
        max_positions = np.empty(pooled.shape, np.intp)
        for start in range(0, len(chunks), _CHUNKS_PER_SLAB):
            tile = slice(start, start + _CHUNKS_PER_SLAB)
            windows = sliding_window_view(
                self.weights.embedding.take(chunks[tile], 1), n_windows, 2
            ).swapaxes(1, 2)
            responses = self.weights.filters @ windows.reshape(
                self.weights.filters.shape[1], -1
            )
            responses = responses.reshape(-1, n_windows)
            argmax = responses.argmax(1)
            max_positions[tile] = argmax.reshape(self.settings.filters, -1).T
            pooled[tile] = (
                responses[np.arange(len(argmax)), argmax]
                .reshape(self.settings.filters, -1)
                .T
            )
        return pooled + self.weights.filter_bias, max_positions

    def _head(
        self, pooled: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, and the pooled features and probability per text."""
        hidden = np.tanh(pooled @ self.weights.hidden + self.weights.hidden_bias)
        means = np.add.reduceat(hidden, offsets[:-1]) / np.diff(offsets)[:, None]
        features = np.hstack([np.maximum.reduceat(hidden, offsets[:-1]), means])
        return (
            hidden,
            features,
            (
                1
                + np.tanh(
                    (features @ self.weights.output + self.weights.output_bias) / 2
                )
            )
            / 2,
        )

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy. Max pooling backpropagates only to the argmax window."""
        weights, (chunks, offsets) = self.weights, self.chunks(texts)
        pooled, max_positions = self._pool(chunks)
        hidden, features, probabilities = self._head(pooled, offsets)
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))

        d_logit = (probabilities - labels) / len(labels)
        d_max, d_mean = np.hsplit(np.outer(d_logit, weights.output), 2)
        is_max = hidden == features[text_idx, : hidden.shape[1]]
        d_hidden = (
            is_max
            * (d_max / np.add.reduceat(is_max, offsets[:-1], dtype=int))[text_idx]
        )
        d_hidden += (d_mean / np.diff(offsets)[:, None])[text_idx]
        d_preactivation = (d_hidden * (1 - hidden**2)).astype(pooled.dtype)
        d_pooled = d_preactivation @ weights.hidden.T

        # d_bytes[f, w, b]: loss gradient w.r.t. filter f's response, summed over its maxima with byte b at offset w.
        n_filters = self.settings.filters
        width = self.settings.filter_width
        max_windows = sliding_window_view(chunks, width, 1)[
            np.arange(len(chunks))[:, None], max_positions
        ]
        bins = max_windows + (_PAD_ID + 1) * np.arange(n_filters * width).reshape(
            n_filters, width
        )
        d_bytes = np.bincount(
            bins.ravel(),
            np.repeat(d_pooled.ravel(), width),
            n_filters * width * (_PAD_ID + 1),
        )
        d_bytes = d_bytes.reshape(n_filters, width, -1)
        return Weights(
            embedding=np.tensordot(
                weights.filters.reshape(n_filters, -1, width), d_bytes, ([0, 2], [0, 1])
            ),
            filters=(d_bytes @ weights.embedding.T)
            .swapaxes(1, 2)
            .reshape(n_filters, -1),
            filter_bias=d_pooled.sum(0),
            hidden=pooled.T @ d_preactivation,
            hidden_bias=d_preactivation.sum(0),
            output=d_logit @ features,
            output_bias=d_logit.sum(keepdims=True),
        )


def train(
    texts: pa.Array, labels: np.ndarray, settings: NetSettings = NetSettings()
) -> ByteNet:
    """Train a network on 0/1 labels using AdamW, with a learning rate that decays linearly to zero."""
    net = ByteNet.untrained(settings)
    rng = np.random.default_rng(settings.seed)
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(param) for param in net.weights] for _ in range(2)
    )
    for step in range(1, settings.steps + 1 if len(texts) else 0):
        batch = rng.integers(len(texts), size=settings.batch_size)
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        gradients = net.gradients(texts.take(batch), labels[batch])
        for param, gradient, exp_avg, exp_avg_sq in zip(
            net.weights, gradients, exp_avgs, exp_avg_sqs, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            direction = (
                exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
            )
            param -= learning_rate * (direction + settings.weight_decay * param)
    return net
