"""Bundle a model with its scaler and class names, and score DataFrames one Arrow batch at a time."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    explode,
    lit,
    map_concat,
    map_from_arrays,
)

from sigsieve.config import Config, ConfigError, require
from sigsieve.functions.names import score_prefix
from sigsieve.functions.probabilities import signal_score
from sigsieve.models.arrays import (
    log_softmax,
    n_margins,
    softmax,
    to_list_array,
    to_matrix,
)
from sigsieve.models.trees import Forest
from sigsieve.operators.scaling import Scaler
from sigsieve.runtime import settle_worker, ship_library

# Maps a matrix of standardised inputs, one row per event, to a matrix of class margins. This can be a `Forest`, a
# `Net` or any picklable user-defined callable. Events with non-finite inputs are passed to it only if its
# `accepts_missing` attribute is true.
Predictor = Callable[[np.ndarray], np.ndarray]

# Limit on the total size of the models sent to a task in one pass.
MODEL_BYTES_PER_PASS = 128 * 2**20


class ModelError(ConfigError):
    """Raised when a model is missing or its components are incompatible."""


class ModelMetadata(NamedTuple):
    """The subset of `Classifier` attributes needed to plan where it is applied."""

    name: str
    kind: str
    prefix: str


@dataclass(frozen=True, eq=False)
class Classifier:
    """A trained classifier. If `earlier` is set, the last input is that model's score rather than an event column."""

    name: str
    run_dir: str
    scaler: Scaler
    class_names: tuple[str, ...]
    predictor: Predictor
    earlier: Classifier | None = None

    def __post_init__(self) -> None:
        """Run a dummy prediction so that an output shape mismatch fails on the driver rather than on the executors."""
        self.margins(np.zeros((2, len(self.input_names))))

    @property
    def kind(self) -> str:
        return getattr(self.predictor, "kind", "custom")

    @property
    def input_names(self) -> tuple[str, ...]:
        return self.scaler.names

    @property
    def needed_columns(self) -> tuple[str, ...]:
        if self.earlier is None:
            return self.input_names
        return tuple(dict.fromkeys(self.input_names[:-1] + self.earlier.needed_columns))

    @property
    def prefix(self) -> str:
        return score_prefix(self.run_dir, self.kind)

    @property
    def score_columns(self) -> list[str]:
        return [self.prefix + name for name in self.class_names]

    def require_fit_for(self, config: Config, kind: str) -> Classifier:
        """Validate that this model can continue training as a `kind` model under `config`, and return it."""
        unknown_inputs = [
            name for name in self.input_names if name not in config.inputs
        ]
        if unknown_inputs:
            raise ModelError(
                f"model {self.name!r} takes inputs that aren't configured: {', '.join(unknown_inputs)}"
            )
        if (self.kind, self.class_names) != (kind, config.model_classes):
            raise ModelError(
                f"model {self.name!r} is no {kind} model of the classes {', '.join(config.model_classes)}"
            )
        return self

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        margins = np.asarray(self.predictor(inputs), np.float64)
        n_classes = len(self.class_names)
        if margins.shape not in (
            (len(inputs), n_classes),
            (len(inputs), n_margins(n_classes)),
        ):
            raise ModelError(
                f"model {self.name!r} gives margins of shape {margins.shape} "
                f"for {len(inputs)} events and {n_classes} classes"
            )
        return margins

    def standardised(self, overrides: Mapping[str, float] | None = None) -> Column:
        """Build the array of standardised inputs from raw event columns. `overrides` replaces columns with constants."""
        overrides = overrides or {}
        unknown_inputs = [name for name in overrides if name not in self.needed_columns]
        require(
            not unknown_inputs,
            f"the model has no inputs named {', '.join(unknown_inputs)}",
        )
        if self.earlier is None:
            return self.scaler.standardised(overrides)
        upstream_overrides = {
            name: value
            for name, value in overrides.items()
            if name in self.earlier.needed_columns
        }
        upstream_score = signal_score(
            self.earlier.probabilities(self.earlier.standardised(upstream_overrides))
        )
        return concat(
            self.scaler.select(self.input_names[:-1]).standardised(overrides),
            array(upstream_score),
        )

    def probabilities(self, standardised: Column | None = None) -> Column:
        """Return an array column of class probabilities, from the raw input columns or an already standardised array.

        The result is null if that array is null, or if an input is non-finite and the model can't handle missing values.
        """
        return self._column(lambda inputs: softmax(self.margins(inputs)), standardised)

    def log_probabilities(self, standardised: Column | None = None) -> Column:
        """Return log probabilities, which stay finite where `probabilities` would underflow to 0."""
        return self._column(
            lambda inputs: log_softmax(self.margins(inputs)), standardised
        )

    def probabilities_by_round(self) -> Column:
        """Return a map column from each boosting round to the probabilities after that round. Boosted trees only."""
        require(self.kind == Forest.kind, f"model {self.name!r} has no boosting rounds")
        return self.keyed_probabilities(
            self.predictor.rounds, self.predictor.after_each_round
        )

    def keyed_probabilities(
        self, keys: list, margins_fn: Callable[[np.ndarray], Iterable[np.ndarray]]
    ) -> Column:
        """Return a map column from `keys` to probabilities. `margins_fn` maps this model's inputs to a matrix per key."""
        stacked = self._column(
            lambda inputs: np.stack([softmax(m) for m in margins_fn(inputs)], axis=1),
            depth=2,
        )
        null_probs = array_repeat(lit(None).cast("array<double>"), len(keys))
        return map_from_arrays(lit(keys), coalesce(stacked, null_probs))

    def _column(
        self, predict_fn: Predictor, standardised: Column | None = None, depth: int = 1
    ) -> Column:
        """Apply `predict_fn` as an Arrow UDF that returns arrays nested `depth` levels deep."""
        n_inputs = len(self.input_names)
        accepts_missing = getattr(self.predictor, "accepts_missing", False)

        def score(batch: pa.Array) -> pa.Array:
            settle_worker()
            inputs = to_matrix(batch, n_inputs)
            is_valid = batch.is_valid().to_numpy(zero_copy_only=False, writable=True)
            if not accepts_missing:
                is_finite = np.isfinite(inputs).all(axis=1)
                is_valid[np.flatnonzero(is_valid)[~is_finite]] = False
                inputs = inputs[is_finite]
            return to_list_array(
                predict_fn(inputs) if len(inputs) else np.empty((0,) * (depth + 1)),
                is_valid,
            )

        ship_library(SparkSession.active())
        standardised = self.standardised() if standardised is None else standardised
        return arrow_udf(score, "array<" * depth + "double" + ">" * depth)(standardised)


def score_with_models(
    events: DataFrame,
    models: Mapping[int | str, Classifier],
    key: str,
    bytes_per_pass: int = MODEL_BYTES_PER_PASS,
) -> DataFrame:
    """Return one row per event and model, with the model's key in column `key` and its probabilities in `probs`.

    Models are batched up to `bytes_per_pass`, and each batch takes one pass over the events. Within a pass, models with
    the same scaler share a single transfer of their inputs to Python.
    """
    passes, remaining_bytes = [], -1
    for name, model in models.items():
        model_bytes = getattr(model.predictor, "n_bytes", 0)
        if model_bytes > remaining_bytes:
            passes.append(defaultdict(dict))
            remaining_bytes = bytes_per_pass
        passes[-1][model.scaler, model.earlier, model.class_names, model.kind][
            name
        ] = model
        remaining_bytes -= model_bytes
    score_maps = [
        map_concat(*map(_probabilities_by_model, model_groups.values()))
        for model_groups in passes
    ]
    return reduce(
        DataFrame.union,
        [
            events.select("*", explode(score_map).alias(key, "probs"))
            for score_map in score_maps
        ],
    )


def _probabilities_by_model(family: Mapping[int | str, Classifier]) -> Column:
    models = list(family.values())
    return models[0].keyed_probabilities(
        list(family), lambda inputs: (model.margins(inputs) for model in models)
    )
