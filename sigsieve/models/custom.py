"""Custom models defined in user-supplied source files."""

from __future__ import annotations

import math
import sys
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cache, partial
from types import ModuleType
from typing import ClassVar

import numpy as np

from sigsieve.config import require
from sigsieve.models.arrays import margin_errors
from sigsieve.models.derivatives import derivatives
from sigsieve.models.nets import ROWS_PER_CHUNK


@dataclass(frozen=True, eq=False)
class UserModel:
    """A model whose `source` defines `function(parameters, inputs)`, mapping standardised input rows to class margins.

    The source code is serialised with the model, so executors don't need the file, and names defined by different
    models don't collide. Loading the model executes its source: only load run directories that you trust.
    """

    source: str
    function: str
    parameters: Mapping[str, np.ndarray]

    kind: ClassVar[str] = "custom"

    @property
    def n_bytes(self) -> int:
        return sum(values.nbytes for values in self.parameters.values())

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return getattr(_load_module(self.source), self.function)(
            self.parameters, inputs
        )


@dataclass(frozen=True, eq=False)
class UserNet:
    """A trainable user-defined model whose named arrays are flattened and concatenated in `parameters`.

    `source` must define two functions. `initial_parameters(n_inputs, n_outputs, rng)` returns the arrays by name.
    `margins(parameters, inputs, rng=None)` follows the `UserModel` contract and receives a random generator for dropout
    only during training. Gradients use automatic differentiation; see `derivatives` for the supported operations.
    """

    source: str
    shapes: Mapping[str, tuple[int, ...]]
    parameters: np.ndarray

    @classmethod
    def random(cls, source: str, n_inputs: int, n_outputs: int, seed: int) -> UserNet:
        """Initialise a network and smoke-test it on two events, so bad source fails here rather than on executors."""
        missing = [
            name
            for name in ("initial_parameters", "margins")
            if not hasattr(_load_module(source), name)
        ]
        require(not missing, f"the net's source doesn't define {' or '.join(missing)}")
        named_params = _load_module(source).initial_parameters(
            n_inputs, n_outputs, np.random.default_rng(seed)
        )
        require(named_params, "the net has no parameters")
        flat_params = np.concatenate(
            [np.ravel(values) for values in named_params.values()], dtype=np.float32
        )
        net = cls(
            source,
            {name: np.shape(values) for name, values in named_params.items()},
            flat_params,
        )
        inputs = np.ones((2, n_inputs), np.float32)
        require(
            net(inputs).shape == (2, n_outputs),
            f"the net has to give {n_outputs} margins for each event",
        )
        net.gradient(inputs, np.arange(2), np.ones(2), np.random.default_rng(seed))
        return net

    @property
    def model(self) -> UserModel:
        parts = np.split(
            self.parameters,
            np.cumsum([math.prod(shape) for shape in self.shapes.values()]),
        )
        named_params = {
            name: part.reshape(shape)
            for (name, shape), part in zip(self.shapes.items(), parts)
        }
        return UserModel(self.source, "margins", named_params)

    def with_parameters(self, parameters: np.ndarray) -> UserNet:
        return replace(self, parameters=parameters)

    def __call__(self, inputs: np.ndarray) -> np.ndarray:
        return np.concatenate(
            list(
                map(
                    self.model,
                    np.array_split(inputs, len(inputs) // ROWS_PER_CHUNK + 1),
                )
            )
        )

    def gradient(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        event_weights: np.ndarray,
        rng: np.random.Generator | None = None,
    ) -> np.ndarray:
        """Return the gradient of the weighted cross-entropy loss; see `Net.gradient`."""
        margins_fn = _load_module(self.source).margins
        errors_fn = partial(margin_errors, labels=labels, event_weights=event_weights)
        grads = derivatives(
            lambda traced: margins_fn(traced, inputs, rng),
            self.model.parameters,
            errors_fn,
        )
        return np.concatenate(
            [grad.ravel() for grad in grads.values()], dtype=self.parameters.dtype
        )


@cache
def _load_module(source: str) -> ModuleType:
    name = f"user_model_{uuid.uuid4().hex}"
    module = sys.modules[name] = ModuleType(name)
    exec(compile(source, f"<{name}>", "exec", dont_inherit=True), vars(module))
    return module
