"""Dropout regularisation for neural network training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Negative saturation value of the SELU activation.
_SATURATION = -1.7580993408473766


@dataclass(frozen=True)
class Dropout:
    """Standard dropout zeroes a fraction `rate` of the values and rescales the rest to preserve the mean.

    With `alpha`, dropped values are set to a negative constant instead, and all values are then scaled and shifted to
    preserve zero mean and unit variance (Klambauer et al., NeurIPS 2017).
    """

    rate: float = 0.0
    alpha: bool = False

    def draw(
        self, shape: tuple[int, ...], rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray | float]:
        """Sample a dropout mask and return it as an element-wise scale factor and offset."""
        mask = (rng.random(shape, np.float32) >= self.rate).astype(np.float32)
        keep_prob = 1 - self.rate
        if not self.alpha:
            return mask / keep_prob, 0.0
        scale = (keep_prob * (1 + self.rate * _SATURATION**2)) ** -0.5
        return scale * mask, scale * _SATURATION * (keep_prob - mask)

    def __call__(
        self, values: np.ndarray, rng: np.random.Generator | None
    ) -> np.ndarray:
        """Apply dropout to `values`, or return them unchanged if `rng` is None, as it is during inference."""
        if rng is None or not self.rate:
            return values
        factor, offset = self.draw(values.shape, rng)
        return values * factor + offset


NO_DROPOUT = Dropout()
