"""Example network for `train_user_net`, with PReLU activations, alpha dropout and per-layer residual connections."""

from itertools import pairwise

import numpy as np

from sigsieve.models.dropout import Dropout

HIDDEN_LAYERS, UNITS = 6, 140
DROPOUT = Dropout(0.1, alpha=True)


def initial_parameters(n_inputs, n_outputs, rng):
    parameters = {}
    for layer, (n_in, n_out) in enumerate(
        pairwise([n_inputs, *[UNITS] * HIDDEN_LAYERS, n_outputs])
    ):
        parameters[f"weights_{layer}"] = rng.uniform(-1, 1, (n_out, n_in)) / np.sqrt(
            n_in
        )
        parameters[f"bias_{layer}"] = np.zeros(n_out)
        parameters[f"slopes_{layer}"] = np.full(
            n_out if layer < HIDDEN_LAYERS else 0, 0.25
        )
    return parameters


def margins(parameters, inputs, rng=None):
    def linear(layer, x):
        return x @ parameters[f"weights_{layer}"].T + parameters[f"bias_{layer}"]

    def linear_prelu(layer, x):
        z = linear(layer, x)
        return z + (parameters[f"slopes_{layer}"] - 1) * np.minimum(z, 0)

    x = linear_prelu(0, inputs)
    for layer in range(1, HIDDEN_LAYERS):
        x = x + DROPOUT(linear_prelu(layer, x), rng)
    return linear(HIDDEN_LAYERS, x)
