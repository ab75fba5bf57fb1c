import tracemalloc

import numpy as np
from sigsieve.models.nets import Net


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_scoring_keeps_at_most_two_layer_outputs_in_memory():
    net, inputs = Net.random([35, *[140] * 6, 5], 1), np.random.default_rng(0).random(
        (1000, 35), np.float32
    )
    margins, peak_bytes = measure_peak_memory(lambda: net(inputs))
    for weights, bias in net.layers:
        expected = inputs @ weights.T + bias
        inputs = np.maximum(expected, 0)
    assert np.array_equal(margins, expected) and peak_bytes < 3 * 1000 * 140 * 4
