"""Feed-forward ReLU networks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import pairwise
from typing import ClassVar

import numpy as np

from sigsieve.models.arrays import CACHE_CHUNK_ROWS, iter_chunk_slices, margin_errors
from sigsieve.models.dropout import NO_DROPOUT, Dropout

Layer = tuple[np.ndarray, np.ndarray]

# Events per forward pass: small enough for the activations to fit in the CPU cache.
ROWS_PER_CHUNK = 1024


@dataclass(frozen=True, eq=False)
class Net:
    """A feed-forward network with all weights and biases stored in one flat vector, in layer order.

    `sizes` holds the layer widths from input to output. In training, `dropout` is applied after every hidden layer.
    """

    sizes: tuple[int, ...]
    parameters: np.ndarray
    dropout: Dropout = NO_DROPOUT

    kind: ClassVar[str] = "net"
    accepts_missing: ClassVar[bool] = False

    @classmethod
    def from_layers(cls, layers: Sequence[Layer]) -> Net:
        """Build a network from (weights, bias) pairs, with one row of weights per output."""
        sizes = (layers[0][0].shape[1], *(len(bias) for _, bias in layers))
        return cls(
            sizes, np.concatenate([part.ravel() for layer in layers for part in layer])
        )

    @classmethod
    def random(
        cls, sizes: Sequence[int], seed: int, dropout: Dropout = NO_DROPOUT
    ) -> Net:
        """Initialise a float32 network with zero biases and weights uniform within +/- 1 / sqrt(fan-in).

        Alpha dropout adds fixed-scale noise at every layer, which would dominate activations that shrink with depth.
        To compensate, 3 times the identity is added to the inner layers' weights and the first layer is scaled down.
        """
        rng = np.random.default_rng(seed)
        weights = [
            rng.uniform(-1, 1, (n_out, n_in)) / n_in**0.5
            for n_in, n_out in pairwise(sizes)
        ]
        if dropout.alpha and len(weights) > 2:
            weights[:-1] = [
                weights[0] / 10,
                *(inner + 3 * np.eye(*inner.shape) for inner in weights[1:-1]),
            ]
        layers = [
            (matrix.astype(np.float32), np.zeros(len(matrix), np.float32))
            for matrix in weights
        ]
        return replace(cls.from_layers(layers), dropout=dropout)

    def with_parameters(self, parameters: np.ndarray) -> Net:
        return replace(self, parameters=parameters)

    @property
    def n_bytes(self) -> int:
        return self.parameters.nbytes

    @property
    def layers(self) -> list[Layer]:
        """The (weights, bias) pair of each layer, as views into the parameter vector."""
        layers, start = [], 0
        for n_in, n_out in pairwise(self.sizes):
            end = start + n_in * n_out
            layers.append(
                (
                    self.parameters[start:end].reshape(n_out, n_in),
                    self.parameters[end : end + n_out],
                )
            )
            start = end + n_out
        return layers

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        chunks = np.array_split(inputs, len(inputs) // ROWS_PER_CHUNK + 1)
        return np.concatenate([self._margins(chunk) for chunk in chunks])

    def _margins(self, inputs: np.ndarray) -> np.ndarray:
        """Compute the margins, freeing each activation once consumed so that layers reuse the same cached memory."""
        *hidden, (last_weights, last_bias) = self.layers
        for layer in hidden:
            inputs = _dense_relu(inputs, *layer)
        return inputs @ last_weights.T + last_bias

    def _forward(
        self, inputs: np.ndarray, rng: np.random.Generator | None = None
    ) -> tuple[list, dict]:
        """Return each layer's input followed by the margins, and activation derivatives by layer if dropout is on."""
        *hidden, (last_weights, last_bias) = self.layers
        activations, local_grads = [inputs], {}
        for layer in hidden:
            out = _dense_relu(activations[-1], *layer)
            if rng and self.dropout.rate:
                factor, offset = self.dropout.draw(out.shape, rng)
                local_grads[len(activations)], out = (
                    factor * (out > 0),
                    factor * out + offset,
                )
            activations.append(out)
        return [*activations, activations[-1] @ last_weights.T + last_bias], local_grads

    def gradient(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        event_weights: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the gradient of the weighted cross-entropy summed over events, in the same layout as `parameters`.

        Dropout masks are sampled from `rng`; dropout is disabled if it is None.
        """
        activations, local_grads = self._forward(inputs, rng)
        error = margin_errors(activations.pop(), labels, event_weights)
        gradient = self.with_parameters(np.empty_like(self.parameters))
        for i, ((weights, _), (d_weights, d_bias)) in reversed(
            list(enumerate(zip(self.layers, gradient.layers)))
        ):
            np.matmul(error.T, activations[i], out=d_weights)
            error.sum(axis=0, out=d_bias)
            if i:
                error = error @ weights
                error *= local_grads[i] if local_grads else activations[i] > 0
        return gradient.parameters


def _dense_relu(
    inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    out = inputs @ weights.T
    out += bias
    values, zeros = out.reshape(-1), _zeros(out.dtype)
    for chunk in iter_chunk_slices(len(values)):
        np.maximum(values[chunk], zeros[: chunk.stop - chunk.start], out=values[chunk])
    return out


@cache
def _zeros(dtype: np.dtype) -> np.ndarray:
    """Return a cached array of zeros: `np.maximum` is several times faster against an array than against a scalar."""
    return np.zeros(CACHE_CHUNK_ROWS, dtype)
