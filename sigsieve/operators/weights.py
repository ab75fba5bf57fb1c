"""Event and class weights for training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide, when

from sigsieve.config import (
    COMMON_SIGNAL_NORMALISATION,
    DEFAULT_CONFIG,
    NORMALISATION_FACTOR,
    Config,
    require,
)
from sigsieve.functions.numeric import double_literal, elements, multiply_terms
from sigsieve.functions.probabilities import side
from sigsieve.operators.histograms import fill_bins, add_group_placeholders
from sigsieve.operators.splitting import SPLITS
from sigsieve.runtime import collect_bounded


def _lookup_by_split(values_by_split: Mapping[str, float | None]) -> Column:
    cases = [
        when(col("split") == split, value) for split, value in values_by_split.items()
    ]
    return coalesce(*cases, lit(None).cast("double"))


def with_training_weights(events_df: DataFrame) -> DataFrame:
    """Add `unit_weight` and `balanced_weight`, both computed per split.

    Unit weights are L2-normalised. Balanced weights also scale the signal to the total background weight, and are null
    for signal events if the total signal weight is 0. The per-split aggregates are collected and inlined as literals to
    avoid shuffling the events.
    """
    weight = col("weight")
    is_signal = col("label") == 0
    stats_df = events_df.groupBy("split").agg(
        sqrt(F.sum(weight * weight)).alias("norm"),
        try_divide(
            F.sum(when(~is_signal, weight).otherwise(0.0)),
            F.sum(when(is_signal, weight)),
        ).alias("boost"),
    )
    split_stats = collect_bounded(stats_df, len(SPLITS), "splits")
    unit_weight = weight / _lookup_by_split(
        {row.split: row.norm or 1.0 for row in split_stats}
    )
    signal_scale = _lookup_by_split({row.split: row.boost for row in split_stats})
    return events_df.withColumns(
        {
            "unit_weight": unit_weight,
            "balanced_weight": when(is_signal, unit_weight * signal_scale).otherwise(
                unit_weight
            ),
        }
    )


def common_normalisation_weight(config: Config = DEFAULT_CONFIG) -> Column:
    """Return the product of `factors`, using a common normalisation for all signal events.

    This keeps rare mass points from being underweighted.
    """
    require(
        NORMALISATION_FACTOR in config.factors,
        f"{NORMALISATION_FACTOR} isn't among the configured factors",
    )
    factors = elements("factors", len(config.factors))
    norm_index = config.factors.index(NORMALISATION_FACTOR)
    factors[norm_index] = (
        f"IF(label = 0, {double_literal(COMMON_SIGNAL_NORMALISATION)}, {factors[norm_index]})"
    )
    return multiply_terms(factors)


def class_counts(events_df: DataFrame, n_classes: int) -> DataFrame:
    """Count events per split and label, and add `reweight`, the label's inverse frequency in the train split."""
    counts_df = events_df.groupBy("split", "label").agg(count("*").alias("n_events"))
    counts_df = fill_bins(
        add_group_placeholders(counts_df, split=SPLITS),
        ["split"],
        range(n_classes),
        {"n_events": 0},
        by="label",
    )
    n_train = F.sum(when(col("split") == "train", col("n_events")))
    return (
        counts_df.withColumn("side", side(col("label")))
        .withColumn(
            "n_side", F.sum("n_events").over(Window.partitionBy("split", "side"))
        )
        .withColumn(
            "reweight",
            try_divide(n_train.over(Window.partitionBy("split")), col("n_events")),
        )
        .withColumn("reweight", F.max("reweight").over(Window.partitionBy("label")))
        .select("split", "label", "side", "n_events", "n_side", "reweight")
    )


def batch_mean_weights(
    scored_df: DataFrame, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the mean weight per batch and label, with and without the common signal normalisation.

    The means are null for labels that don't occur in a batch.
    """
    batch_keys = ["run_name", "split", "batch_no"]
    means_df = scored_df.groupBy(*batch_keys, "label").agg(
        count("*").alias("n_events"),
        avg("weight").alias("mean_weight"),
        avg(common_normalisation_weight(config)).alias("mono_mean_weight"),
    )
    fill_values = {"n_events": 0, "mean_weight": None, "mono_mean_weight": None}
    return fill_bins(
        means_df, batch_keys, range(len(config.class_names)), fill_values, by="label"
    )
