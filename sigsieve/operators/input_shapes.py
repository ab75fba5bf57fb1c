"""Histograms of the input variables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from sigsieve.functions.binning import closed_bin_index
from sigsieve.functions.probabilities import side
from sigsieve.operators.compatibility import shape_distances
from sigsieve.operators.histograms import (
    density,
    fill_bins,
    with_error_bars,
    add_group_placeholders,
)
from sigsieve.operators.splitting import SPLITS
from sigsieve.runtime import settle_worker, ship_library

INPUT_BINS = 20
# Labels of the signal and the main background.
COMPARED_LABELS = (0, 1)


def _input_counts(events: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    ship_library(events.sparkSession)
    compared_events = events.filter(col("label").isin(*COMPARED_LABELS)).select(
        "label", "split", "features"
    )
    schema = f"label {dict(compared_events.dtypes)['label']}, split string, feature_no int, bin int, n_events bigint"
    counts = (
        compared_events.mapInArrow(_count_bins, schema)
        .groupBy("feature_no", "label", "split", "bin")
        .agg(F.sum("n_events").alias("n_events"))
        .withColumn("feature", lit(list(feature_names))[col("feature_no")])
    )
    return add_group_placeholders(
        counts, feature=feature_names, label=COMPARED_LABELS, split=SPLITS
    )


def _count_bins(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the counts of each Arrow batch's non-empty bins, using the same binning as `closed_bin_index`.

    Pre-aggregating per batch is much cheaper than exploding to one row per value.
    """
    settle_worker()
    for batch in batches:
        label, split = (
            batch[name].dictionary_encode(null_encoding="encode")
            for name in ("label", "split")
        )
        group_ids = (
            label.indices.to_numpy() * len(split.dictionary) + split.indices.to_numpy()
        )
        for group_id, first_row in zip(*np.unique(group_ids, return_index=True)):
            features = batch["features"].filter(group_ids == group_id)
            values = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .astype(np.float64, copy=False)
            )
            lengths = features.value_lengths().fill_null(0).to_numpy()
            in_range = np.flatnonzero((values >= 0) & (values <= 1))
            feature_indices = (
                in_range - (lengths.cumsum() - lengths).repeat(lengths)[in_range]
            )
            bins = np.minimum(
                (values[in_range] * INPUT_BINS).astype(np.intp), INPUT_BINS - 1
            )
            counts = np.bincount(feature_indices * INPUT_BINS + bins)
            nonzero = np.flatnonzero(counts).astype(np.int32)
            key_cols = {
                name: batch[name].take(np.full(len(nonzero), first_row))
                for name in ("label", "split")
            }
            bin_cols = {
                "feature_no": nonzero // INPUT_BINS,
                "bin": nonzero % INPUT_BINS + 1,
                "n_events": counts[nonzero],
            }
            yield pa.record_batch(key_cols | bin_cols)


def input_densities(events: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute the density on [0, 1] of each standardised input in `features`, by label and split, in a single pass."""
    keys = ["feature", "label", "split"]
    counts = fill_bins(
        _input_counts(events, feature_names),
        keys,
        range(1, INPUT_BINS + 1),
        {"n_events": 0},
    )
    return counts.withColumn("density", density("n_events", keys, 1 / INPUT_BINS))


def input_distances(events: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Compute the distance between the train and test distributions of each standardised input, by label."""
    return shape_distances(
        _input_counts(events, feature_names), ["feature", "label"], INPUT_BINS
    )


def overtraining_threshold(events: DataFrame, feature_names: Sequence[str]) -> float:
    """Return the largest train/test distance across all inputs.

    Inputs differ only by statistical fluctuation, so the score distance should not exceed this value.
    """
    return input_distances(events, feature_names).agg(F.max("distance")).first()[0]


def feature_histograms(events: DataFrame, feature: str, n_bins: int) -> DataFrame:
    """Compute a feature's normalised histogram with error bars per split and side, each over its own value range."""
    keys = ["split", "side"]
    values = events.select(
        "split", side(col("label")).alias("side"), col(feature).alias("value")
    )
    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy(*keys).agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low, high = col("low"), col("high")
    # Safe to broadcast: `ranges` has only four rows, one per split and side.
    counts = (
        values.join(broadcast(ranges), keys)
        .groupBy(
            *keys,
            "low",
            "high",
            closed_bin_index(col("value"), n_bins, low, high).alias("bin"),
        )
        .agg(count("*").alias("n_events"))
    )
    counts = fill_bins(
        counts, [*keys, "low", "high"], range(1, n_bins + 1), {"n_events": 0}
    )
    return with_error_bars(counts, keys, low, (high - low) / n_bins)
