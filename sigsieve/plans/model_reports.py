"""Evaluation of trained models and their input features on the current event data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, size, when

from sigsieve.config import DEFAULT_CONFIG, Config
from sigsieve.functions.binning import bin_index_with_overflow
from sigsieve.functions.names import parse_sample_masses
from sigsieve.functions.probabilities import (
    BINARY_CATEGORIES,
    label_to_class,
    signal_score,
)
from sigsieve.models.classifier import Classifier, score_with_models
from sigsieve.operators import input_shapes, metrics, roc, score_shapes
from sigsieve.operators.events import is_nominal
from sigsieve.operators.histograms import fill_bins, add_group_placeholders
from sigsieve.operators.importance import rank_features
from sigsieve.operators.samples import (
    select_background_samples,
    select_signal_samples_by_name,
)
from sigsieve.operators.scaling import fit_scaler
from sigsieve.operators.significance import find_best_cuts
from sigsieve.operators.splitting import SPLITS
from sigsieve.plans.report import write_report
from sigsieve.runtime import run_concurrently
from sigsieve.sources.datasets import Dataset
from sigsieve.sources.events import EventSelection, read_events
from sigsieve.sources.model_store import load_model, load_models
from sigsieve.sources.runs import RunFolder
from sigsieve.sources.tables import read_event_table, read_table

COMPARED_SAMPLES = (
    "C1N2_Wh_300.0_150.0",
    "C1N2_Wh_350.0_200.0",
    "C1N2_Wh_400.0_250.0",
    "C1N2_Wh_450.0_300.0",
)
BACKGROUND_SERIES = "SM"


def _read_model_events(
    spark: SparkSession,
    data_dir: str,
    config: Config,
    model: Classifier,
    samples: DataFrame | None = None,
) -> DataFrame:
    events = read_events(spark, data_dir, config, samples, model.needed_columns)
    return events.withColumn(
        "label", label_to_class(col("label"), len(model.class_names))
    )


def _read_and_score_events(
    spark: SparkSession,
    data_dir: str,
    config: Config,
    model: str,
    samples: DataFrame | None = None,
) -> DataFrame:
    classifier = load_model(spark, data_dir, model)
    return _read_model_events(spark, data_dir, config, classifier, samples).withColumn(
        "probs", classifier.probabilities()
    )


def _standardise_events(events: DataFrame, config: Config) -> DataFrame:
    return Dataset.standardise(events, fit_scaler(events, config.features)).events


def evaluate_stored_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    model: str | None = "bdt_main",
) -> DataFrame:
    """Write a model's full report to a new evaluation directory without training, and return its summary metrics."""
    classifier = load_model(spark, data_dir, model)
    run = RunFolder.create(spark, output_dir, "evals")
    run.save(classifier, config)
    events = read_events(spark, data_dir, config, needed=classifier.needed_columns)
    events = events.withColumn("features", classifier.standardised())
    report = write_report(run, data_dir, classifier, events, config, {"model": model})

    scored_df = report.scores.withColumn(
        "label", label_to_class(col("label"), len(classifier.class_names))
    )
    losses_df = metrics.weighted_losses(scored_df, ["split"]).unpivot(
        "split", ["error", "log_loss"], "metric", "value"
    )
    metrics_df = (
        losses_df.selectExpr("metric", "split AS scope", "value")
        .union(report.signal_roc_areas.selectExpr("'signal_auc'", "split", "auc"))
        .union(
            score_shapes.score_ks_distances(report.profile).selectExpr(
                "'ks_distance'", "side", "distance"
            )
        )
    )
    metrics_df = add_group_placeholders(
        metrics_df, metric=["error", "log_loss", "signal_auc"], scope=SPLITS
    )
    metrics_df = add_group_placeholders(
        metrics_df, metric=["ks_distance"], scope=BINARY_CATEGORIES
    )
    return metrics_df.groupBy("metric", "scope").agg(F.max("value").alias("value"))


def evaluate_signal_samples(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model: str = "net_main",
    samples: Sequence[str] = COMPARED_SAMPLES,
) -> DataFrame:
    """Compare the expected yields of the given signal samples and the total background for scores of 0.5 and above."""
    registry_df = read_table(spark, data_dir, "sample_registry")
    samples_df = select_signal_samples_by_name(registry_df, samples).unionByName(
        select_background_samples(registry_df, config)
    )
    series = when(col("label") == 0, col("sample_name")).otherwise(BACKGROUND_SERIES)
    bin_no = bin_index_with_overflow(
        signal_score(col("probs")), score_shapes.FINE_BINS, low=0.5
    )
    scored_df = _read_and_score_events(spark, data_dir, config, model, samples_df)
    counts_df = scored_df.groupBy(series.alias("series"), bin_no.alias("bin")).agg(
        *score_shapes.bin_aggregates()
    )
    counts_df = add_group_placeholders(counts_df, series=[BACKGROUND_SERIES, *samples])
    counts_df = fill_bins(
        counts_df, ["series"], range(score_shapes.FINE_BINS + 2), score_shapes.EMPTY_BIN
    )
    return counts_df.select(
        "series", "bin", "n_events", *score_shapes.expected_yields()
    )


def compare_stored_models(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Score the same events with every stored model, and compare their per-class ROC AUC."""
    models = {model.name: model for model in load_models(spark, data_dir)}
    keys = ["model_name", "split"]
    scored_df = score_with_models(
        read_events(spark, data_dir, config), models, "model_name"
    )
    auc_df = roc.roc_areas_and_predictions(
        scored_df.withColumn("label", label_to_class(col("label"), size("probs"))), keys
    )
    fill_values = {"n_positive": 0, "n_negative": 0, "n_predicted": 0, "auc": None}
    auc_df = add_group_placeholders(auc_df, model_name=list(models), split=SPLITS)
    return fill_bins(
        auc_df, keys, range(len(config.class_names)), fill_values, by="class_no"
    )


def boosting_validation_curve(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model: str = "bdt_main",
) -> DataFrame:
    """Compute a boosted model's train and test error and log loss after each boosting round."""
    classifier = load_model(spark, data_dir, model)
    keys = ["round_no", "split"]
    events = _read_model_events(spark, data_dir, config, classifier)
    round_scores_df = events.select(
        "*", explode(classifier.probabilities_by_round()).alias("round_no", "probs")
    )
    return metrics.weighted_losses(round_scores_df, keys).select(
        *keys, "n_events", "error", "log_loss"
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each boosted model in a data or run directory by split count, mean gain and mean cover."""
    return rank_features(
        read_table(spark, data_dir, "stored_models"),
        read_table(spark, data_dir, "tree_nodes"),
    )


def mass_plane_best_cuts(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model: str = "bdt_main",
) -> DataFrame:
    """Find the score cut with the highest expected significance for each signal mass point."""
    split_override = when(col("label") == 0, "single").otherwise(col("split"))
    scored_df = _read_and_score_events(spark, data_dir, config, model)
    profile_df = score_shapes.score_profile(
        scored_df.withColumns({"split": split_override, "run_name": lit(model)})
    )
    cuts_df = find_best_cuts(profile_df).withColumns(
        parse_sample_masses(col("sample_name"))
    )
    return cuts_df.filter(col("dm").isNotNull()).select(
        "sample_name", "m1", "m2", "cut_pct", "s", "b", "z"
    )


def variation_efficiencies(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model: str = "bdt_main",
    cut: float = 0.5,
) -> DataFrame:
    """Measure how each systematic variation shifts the fraction of a sample that passes the score cut."""
    classifier = load_model(spark, data_dir, model)
    selection = EventSelection.resolve(spark, data_dir, config)
    collisions_df = read_event_table(
        spark, data_dir, config.features + config.factors + classifier.needed_columns
    )
    scored_df = selection.apply(collisions_df, all_trees=True).withColumn(
        "probs", classifier.probabilities()
    )
    return metrics.cut_efficiencies(scored_df, cut, is_nominal(selection.samples))


def overtraining_verdict(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Flag stored models whose train/test score distance exceeds the largest train/test distance of any input."""
    events = read_events(spark, data_dir, config)
    models, threshold = run_concurrently(
        spark,
        lambda: {model.name: model for model in load_models(spark, data_dir)},
        lambda: input_shapes.overtraining_threshold(
            _standardise_events(events, config), config.features
        ),
    )
    distances_df = score_shapes.score_distances(
        score_shapes.score_profile(score_with_models(events, models, "run_name"))
    )
    return (
        add_group_placeholders(distances_df, run_name=list(models))
        .groupBy(col("run_name").alias("model_name"), lit(threshold).alias("threshold"))
        .agg(
            *(
                expr(
                    f"sum(IF(side = '{category}', distance, 0)) AS {category}_distance"
                )
                for category in BINARY_CATEGORIES
            )
        )
        .withColumn(
            "overtrained",
            expr("greatest(signal_distance, background_distance) > threshold"),
        )
    )


def input_histograms(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Histogram every standardised input for the signal and the main background, in the train and test splits."""
    return input_shapes.input_densities(
        _standardise_events(read_events(spark, data_dir, config), config),
        config.features,
    )


def input_chisqr_distances(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each input's train/test chi-squared distance; the maximum is the overtraining threshold."""
    events = _standardise_events(read_events(spark, data_dir, config), config)
    # The unpartitioned window is safe because there are only two rows per feature.
    max_distance = F.max("distance").over(Window.partitionBy())
    return input_shapes.input_distances(events, config.features).withColumn(
        "threshold", max_distance
    )


def feature_shape_errorbars(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    feature: str = "m_bb",
    n_bins: int = 10,
) -> DataFrame:
    """Compare the signal and background distributions of one unscaled feature, with error bars."""
    return input_shapes.feature_histograms(
        read_events(spark, data_dir, config, needed=[feature]), feature, n_bins
    )
