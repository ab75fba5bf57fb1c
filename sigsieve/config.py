"""Analysis configuration: input columns, classes, region and hyperparameters."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields, is_dataclass, replace

# Event feature columns, in model input order.
FEATURES = (
    "m_ctcorr",
    "etmiss",
    "etmissphi",
    "metsig_new",
    "m_t",
    "m_bb",
    "m_b1l",
    "m_b2l",
    "amt2",
    "ptl1",
    "ptb1",
    "ptb2",
    "ptj1",
    "ptj2",
    "ptj3",
    "b1_quantile",
    "b2_quantile",
    "j1_quantile",
    "j2_quantile",
    "j3_quantile",
    "phil1",
    "phib1",
    "phib2",
    "phij1",
    "phij2",
    "phij3",
    "etal1",
    "etab1",
    "etab2",
    "etaj1",
    "etaj2",
    "etaj3",
    "drb1b2",
    "drl1b1",
    "drl1b2",
)
BTAG_QUANTILE_FEATURES = tuple(name for name in FEATURES if name.endswith("_quantile"))

# Columns whose product is an event's weight.
WEIGHT_FACTORS = (
    "mceventweight",
    "hfscale_pb",
    "jvtsf",
    "puwgt",
    "bjetsf",
    "muonsf",
    "electronsf",
    "muontriggersf_fix",
    "electrontriggersf_fix",
    "isttbarmet200_ok",
    "yearweight",
)

# Classes in label order. Label 0 is always the signal.
CLASS_NAMES = ("Signal", "ttbar", "st", "W", "other")
BINARY_CLASS_NAMES = ("Signal", "Background")

# Signal samples that are reported individually.
SINGLE_SAMPLES = (
    "C1N2_Wh_300.0_150.0",
    "C1N2_Wh_350.0_200.0",
    "C1N2_WhTruth_350.0_200.0",
    "C1N2_WhTruth_300.0_150.0",
)

# Integrated luminosity in inverse picobarns. Multiplying a weight by this gives the expected event yield.
LUMINOSITY = 139000.0

# The weight column holding a sample's normalisation, and the value used to normalise all signal samples equally.
NORMALISATION_FACTOR = "hfscale_pb"
COMMON_SIGNAL_NORMALISATION = 8.948e-06

NOMINAL_TREE = "Nominal"
SEED = 123


class ConfigError(ValueError):
    """Raised when a setting is malformed or references a column, region or model that doesn't exist."""


def require(condition: object, message: str) -> None:
    if not condition:
        raise ConfigError(message)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees."""

    n_rounds: int = 100
    max_depth: int = 8
    eta: float = 0.6  # learning rate
    lam: float = 0.0  # L2 penalty on leaf values
    alpha: float = 0.0  # L1 penalty on leaf values
    gamma: float = 0.0  # gain that a split must exceed
    min_child_weight: float = 0.0  # minimum Hessian sum in each child of a split
    max_step: float | None = (
        None  # bound on a leaf value before the learning rate is applied
    )
    subsample: float = 0.9  # fraction of events sampled per round
    colsample_bytree: float = (
        0.8  # fraction of features sampled per tree; always at least one feature
    )
    max_bins: int = 64
    patience: int | None = (
        5  # rounds without test log loss improvement before early stopping; None disables it
    )
    seed: int = SEED

    def __post_init__(self) -> None:
        require(self.n_rounds >= 1, "n_rounds must be at least 1")
        require(1 <= self.max_depth <= 12, "max_depth must lie between 1 and 12")
        require(2 <= self.max_bins <= 255, "max_bins must lie between 2 and 255")
        require(0 < self.subsample <= 1, "subsample must lie in (0, 1]")
        require(0 <= self.colsample_bytree <= 1, "colsample_bytree must lie in [0, 1]")
        require(
            self.eta > 0 and (self.max_step is None or self.max_step > 0),
            "eta and max_step must be positive",
        )
        require(
            min(self.lam, self.alpha, self.gamma, self.min_child_weight) >= 0,
            "penalties must not be negative",
        )


@dataclass(frozen=True)
class NetSettings:
    """Architecture and hyperparameters for a feed-forward ReLU network."""

    hidden_layers: int = 6
    units_per_input: int = 4  # hidden layer width as a multiple of the input width
    dropout: float = 0.0
    alpha_dropout: bool = (
        False  # use alpha dropout, which also preserves the variance of a layer's outputs
    )
    epochs: int = 30
    batch_size: int = 1000
    learning_rate: float = 1e-3
    weight_decay: float = 0.0
    weighting: str = (
        "none"  # or "class" (inverse class frequency), or "batch" (a class's mean weight in the batch)
    )
    common_signal_normalisation: bool = False
    patience: int = (
        100  # epochs without test loss improvement allowed before early stopping
    )
    stop_on_overtraining: bool = False
    workers: int | None = (
        None  # model replicas trained in parallel; defaults to sqrt(batches per epoch)
    )
    batches_per_sync: int = (
        100  # approximate maximum number of steps per worker before the replicas are averaged
    )
    outer_momentum: float = (
        0.9  # maximum fraction of one averaged update that is carried over to the next
    )
    seed: int = SEED

    def __post_init__(self) -> None:
        require(
            min(self.epochs, self.batch_size, self.units_per_input) >= 1,
            "sizes and epochs must be at least 1",
        )
        require(self.workers is None or self.workers >= 1, "workers must be at least 1")
        require(self.batches_per_sync >= 1, "batches_per_sync must be at least 1")
        require(
            0 <= self.dropout < 1 and 0 <= self.outer_momentum < 1,
            "dropout and momentum must lie in [0, 1)",
        )
        require(
            self.weighting in ("none", "class", "batch"),
            "weighting must be 'none', 'class' or 'batch'",
        )


@dataclass(frozen=True)
class Config:
    """Configuration for one analysis. Validated on construction and saved with every run for reproducibility."""

    features: tuple[str, ...] = FEATURES
    factors: tuple[str, ...] = WEIGHT_FACTORS
    class_names: tuple[str, ...] = CLASS_NAMES
    binary: bool = False  # train on all backgrounds as one class
    region: str = "preSelection"
    keep_incomplete: bool = (
        False  # keep events missing features the region doesn't use; not for neural networks
    )
    entry_limit: int | None = None  # read only entries below this index in each sample
    signal_level: str = "reco"  # or "truth"
    signal_condition: str | None = (
        None  # predicate on m1, m2 and dm that selects the signal samples
    )
    drop_variables: tuple[str, ...] = ()
    constant_variables: tuple[
        str, ...
    ] = ()  # zero-filled columns that pad exported matrices
    train_share: float | None = (
        None  # random split fraction; by default every fifth event number is held out
    )
    scale_inputs: bool = True
    scale_on_train: bool = False  # exclude test events when fitting the scaler
    use_weights: bool = True
    balance_weights: bool = False
    single_samples: tuple[str, ...] = SINGLE_SAMPLES
    earlier_model: str | None = None  # previously saved model that training builds on
    boosting: BoostingSettings = BoostingSettings()
    net: NetSettings = NetSettings()

    def __post_init__(self) -> None:
        unknown = [name for name in self.drop_variables if name not in self.features]
        require(
            not unknown,
            f"cannot drop variables that aren't configured: {', '.join(unknown)}",
        )
        require(self.inputs, "no input variable is left")
        require(
            len(set(self.features)) == len(self.features), "a feature is listed twice"
        )
        require(len(self.class_names) >= 2, "at least two classes are needed")
        require(
            self.train_share is None or 0 < self.train_share <= 1,
            "train_share must lie in (0, 1]",
        )
        require(
            self.signal_level in ("reco", "truth"),
            "signal_level must be 'reco' or 'truth'",
        )

    @property
    def inputs(self) -> tuple[str, ...]:
        """The features that a model is trained on."""
        return tuple(name for name in self.features if name not in self.drop_variables)

    @property
    def model_classes(self) -> tuple[str, ...]:
        """The classes that a model predicts."""
        return BINARY_CLASS_NAMES if self.binary else self.class_names

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str, defaults: Config | None = None) -> Config:
        """Parse a JSON configuration. Omitted settings fall back to `defaults` if given, else to the class defaults."""
        try:
            return _apply_overrides(defaults or cls(), json.loads(text))
        except (json.JSONDecodeError, TypeError) as error:
            raise ConfigError(f"malformed configuration: {error}") from error


def _apply_overrides(section, overrides: object):
    require(
        isinstance(overrides, dict),
        f"expected an object of settings, got {overrides!r}",
    )
    unknown = sorted(set(overrides) - {field.name for field in fields(section)})
    require(not unknown, f"unknown settings: {', '.join(unknown)}")
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        require(
            isinstance(value, list) == isinstance(current, tuple),
            f"{name} has the wrong type: {value!r}",
        )
        if is_dataclass(current):
            changes[name] = _apply_overrides(current, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)


DEFAULT_CONFIG = Config()
