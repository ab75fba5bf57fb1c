"""Shared training steps that turn a dataset and a configuration into a model saved in a run directory.

Training checkpoints its progress to the output directory. If it is interrupted and restarted with the same events,
configuration and output directory, it resumes after the last completed round or epoch and produces the same model.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, expr, lit, xxhash64

from sigsieve.config import Config, require
from sigsieve.functions.numeric import elements, quoted, codegen_barrier
from sigsieve.functions.probabilities import label_to_class
from sigsieve.learning.binning import binned_events
from sigsieve.learning.boosting import Boosted, boost
from sigsieve.learning.descent import Epoch, train_in_batches
from sigsieve.learning.margins import Fit
from sigsieve.learning.shards import TEST_FOLD, fold_from_split
from sigsieve.models.arrays import n_margins
from sigsieve.models.classifier import Classifier
from sigsieve.models.custom import UserNet
from sigsieve.models.dropout import Dropout
from sigsieve.models.nets import Net
from sigsieve.models.trees import Forest
from sigsieve.operators.input_shapes import overtraining_threshold
from sigsieve.operators.weights import (
    class_counts,
    common_normalisation_weight,
    with_training_weights,
)
from sigsieve.runtime import checkpoint_dataframe
from sigsieve.sources.commits import CommitLog
from sigsieve.sources.datasets import Dataset, fit_configured_scaler
from sigsieve.sources.runs import RunFolder
from sigsieve.sources.snapshots import SnapshotStore


def model_label(config: Config) -> Column:
    """Return each event's target class for training."""
    return label_to_class(col("label"), len(config.model_classes))


def checkpoint_training_columns(
    events_df: DataFrame, config: Config, *extra_columns: str
) -> DataFrame:
    """Checkpoint the columns reused by training and reporting, so the raw files are scanned only once."""
    base_columns = ["row_id", "sample_name", "event_number", "label", "split", "weight"]
    return checkpoint_dataframe(
        events_df.select(
            *base_columns, *map(quoted, dict.fromkeys([*config.inputs, *extra_columns]))
        )
    )


def build_training_dataset(events_df: DataFrame, config: Config) -> Dataset:
    """Build a dataset from raw events by standardising the configured inputs, without persisting anything."""
    return Dataset.standardise(
        events_df, fit_configured_scaler(events_df, config, config.inputs)
    )


def prepare_boosting_events(dataset: Dataset, config: Config) -> DataFrame:
    """Apply the configured labels and weights to the dataset's events, and assign the test split to the test fold."""
    events_df = dataset.events
    if not config.use_weights:
        events_df = events_df.withColumn("weight", lit(1.0))
    elif config.balance_weights:
        # Training ignores events with negative weights, so exclude them when balancing signal and background.
        events_df = events_df.withColumn(
            "weight", expr("IF(split = 'train', greatest(weight, 0), weight)")
        )
        events_df = with_training_weights(events_df).withColumn(
            "weight", coalesce("balanced_weight", "unit_weight")
        )
    else:
        events_df = with_training_weights(events_df).withColumn(
            "weight", col("unit_weight")
        )
    return events_df.withColumns(
        {"label": model_label(config), "fold": fold_from_split()}
    )


def open_training_snapshots(
    run: RunFolder,
    dataset: Dataset,
    config: Config,
    kind: str,
    initial_state: Iterable[bytes],
) -> SnapshotStore:
    """Open the snapshot store in a directory keyed by a hash of the events, configuration and `initial_state`.

    The scaler's least significant digits depend on task completion order, so features contribute to the hash only
    through a rounded checksum.
    """
    # `least` skips nulls and orders NaN last, so every kind of missing value maps to 2.
    terms = [
        f"least(abs({x}) / (1 + abs({x})), 2)"
        for x in elements("features", len(dataset.scaler.names))
    ]
    magnitudes_df = dataset.events.withColumn(
        "size", codegen_barrier(expr(" + ".join(["0D", *terms])))
    )
    n_events, rows_hash, feature_checksum = magnitudes_df.agg(
        count("*"),
        bit_xor(xxhash64("row_id", "label", "split", "weight")),
        F.sum(expr("size * (1 + pmod(hash(row_id), 16))")),
    ).first()
    fingerprint = f"{config.to_json()} {dataset.scaler.names} {n_events} {rows_hash} {feature_checksum or 0:.9g}"
    digest = hashlib.sha256(
        b"".join([fingerprint.encode(), *initial_state])
    ).hexdigest()
    return SnapshotStore(
        CommitLog(run.spark, f"{run.output_dir}/progress/{kind}-{digest[:16]}")
    )


def fit_boosted(
    run: RunFolder,
    dataset: Dataset,
    config: Config,
    initial_forest: Forest | None = None,
    base_model: Classifier | None = None,
) -> Classifier:
    """Train on the train split with early stopping on the test split, and save the model and its per-round metrics."""
    fit = Fit(config.boosting, tuple(range(len(dataset.scaler.names))), TEST_FOLD)
    serialised_trees = (
        [tree.nodes.tobytes() for tree in initial_forest.trees]
        if initial_forest
        else []
    )
    snapshots = open_training_snapshots(
        run, dataset, config, Forest.kind, serialised_trees
    )
    with binned_events(
        prepare_boosting_events(dataset, config),
        config.boosting,
        TEST_FOLD,
        initial_forest,
    ) as binned:
        (result,) = boost(binned, len(config.model_classes), [fit], snapshots)
    record_rounds(run, result)
    return run.save_trained(result.forest, dataset.scaler, config, base_model)


def record_rounds(run: RunFolder, result: Boosted) -> None:
    new_rounds = result.forest.rounds[-len(result.history) :]
    run.record_metrics(
        {
            round_no: metrics._asdict()
            for round_no, metrics in zip(new_rounds, result.history)
        }
    )


class TrainedNet(NamedTuple):
    model: Classifier
    epochs: list[Epoch]
    class_weights: list[float | None]
    distance_limit: float


def fit_net(
    run: RunFolder, dataset: Dataset, config: Config, user_net: UserNet | None = None
) -> TrainedNet:
    """Train a new neural network, or `user_net` if given, using `config.net`, and save the model and its losses."""
    require(not config.keep_incomplete, "nets can't be trained on incomplete events")
    net_config = config.net
    n_classes = len(config.model_classes)
    n_inputs = len(dataset.scaler.names)
    events_df = dataset.events.withColumn("label", model_label(config))
    if net_config.common_signal_normalisation:
        events_df = events_df.withColumn("weight", common_normalisation_weight(config))
    class_weights, distance_limit = [1.0] * n_classes, float("inf")
    if net_config.weighting == "class":
        weights_by_label = dict(
            class_counts(events_df, n_classes).select("label", "reweight").collect()
        )
        class_weights = [weights_by_label[label] for label in range(n_classes)]
    if net_config.stop_on_overtraining:
        distance_limit = overtraining_threshold(dataset.events, dataset.scaler.names)

    hidden_sizes = [net_config.units_per_input * n_inputs] * net_config.hidden_layers
    dropout = Dropout(net_config.dropout, net_config.alpha_dropout)
    net = user_net or Net.random(
        [n_inputs, *hidden_sizes, n_margins(n_classes)], net_config.seed, dropout
    )
    snapshots = open_training_snapshots(
        run, dataset, config, Net.kind, [user_net.source.encode()] if user_net else []
    )
    epochs = train_in_batches(
        events_df,
        net,
        net_config,
        [weight or 0.0 for weight in class_weights],
        distance_limit,
        snapshots,
    )
    record_losses(run, epochs, net_config.learning_rate)
    # Training uses single precision, but scoring uses double precision.
    trained_net = net.with_parameters(epochs[-1].net.parameters.astype(float))
    model = run.save_trained(
        trained_net.model if user_net else trained_net, dataset.scaler, config
    )
    return TrainedNet(model, epochs, class_weights, distance_limit)


def record_losses(
    run: RunFolder, epochs: Sequence[Epoch], learning_rate: float
) -> None:
    run.record_metrics(
        {
            epoch.number: {
                "train_loss": epoch.train_loss,
                "test_loss": epoch.test_loss,
                "learning_rate": learning_rate,
            }
            for epoch in epochs
        }
    )
