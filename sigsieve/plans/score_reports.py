"""Reports on the `scored_events` and `loss_history` tables from earlier runs, for any number of runs at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg

from sigsieve.config import CLASS_NAMES
from sigsieve.operators import (
    fitness,
    metrics,
    roc,
    score_shapes,
    significance,
    stopping,
    weights,
)
from sigsieve.operators.splitting import SPLITS
from sigsieve.runtime import checkpoint_dataframe, resolve_output_dir
from sigsieve.sources.events import read_scores
from sigsieve.sources.runs import append_results
from sigsieve.sources.tables import read_table

_RUN_KEY = ["run_name"]


def _read_score_profile(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    return score_shapes.score_profile(read_scores(spark, data_dir, *splits))


def score_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the train and test score distributions for signal and background, with error bars."""
    return score_shapes.score_densities(_read_score_profile(spark, data_dir, *SPLITS))


def expected_yield_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected signal and background yields per score bin."""
    return score_shapes.side_yields(_read_score_profile(spark, data_dir, *SPLITS))


def normalised_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build weighted train and test histograms with errors, normalised within the range of the test scores."""
    histograms = score_shapes.histograms_in_test_range(
        read_scores(spark, data_dir, *SPLITS)
    )
    return score_shapes.normalise_in_test_range(histograms)


def sample_score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each separately scored signal sample's expected yield with the total background, per score bin."""
    return score_shapes.sample_yields(
        _read_score_profile(spark, data_dir, *SPLITS, "single")
    )


def truth_reco_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the score distributions of each truth-level signal sample and the matching reconstructed sample."""
    return score_shapes.compare_truth_to_reco(
        _read_score_profile(spark, data_dir, "single")
    )


def score_chisqr_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overfitting as the chi-square distance between the train and test score distributions."""
    return score_shapes.score_distances(_read_score_profile(spark, data_dir, *SPLITS))


def weighted_chi2_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weighted train and test score histograms with a chi-square test."""
    return score_shapes.score_chi2_tests(
        score_shapes.histograms_in_test_range(read_scores(spark, data_dir, *SPLITS))
    )


def binned_ks_test(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each run for overfitting with a Kolmogorov-Smirnov test, and append the p-values to the run's results."""
    ks_tests = checkpoint_dataframe(
        score_shapes.score_ks_tests(_read_score_profile(spark, data_dir, *SPLITS))
    )
    append_results(
        fitness.format_p_value_lines(ks_tests), resolve_output_dir(spark, output_dir)
    )
    return ks_tests


def significance_per_cut(
    spark: SparkSession,
    data_dir: str,
    systematic: float = significance.BACKGROUND_SYSTEMATIC,
) -> DataFrame:
    """Compute the yields above the cut, their errors and the significance for each signal sample and score cut."""
    return significance.compute_significances(
        _read_score_profile(spark, data_dir, *SPLITS, "single"), systematic=systematic
    )


def cumulative_significance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_cuts: int = significance.N_SUMMED_CUTS,
) -> DataFrame:
    """Sum each signal sample's significance over the tightest cuts, and append the total to the run's results."""
    totals = checkpoint_dataframe(
        significance.cumulative_significances(
            _read_score_profile(spark, data_dir, *SPLITS, "single"), n_cuts
        )
    )
    append_results(
        fitness.format_significance_lines(totals), resolve_output_dir(spark, output_dir)
    )
    return totals


def fitness_from_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's results (KS p-values, then significances) and return the fitness computed from them."""
    lines = checkpoint_dataframe(
        fitness.format_profile_results(
            _read_score_profile(spark, data_dir, *SPLITS, "single")
        )
    )
    append_results(lines, resolve_output_dir(spark, output_dir))
    return fitness.compute_fitness(lines, "run_name")


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full one-vs-rest ROC curve for every class on each run's test events."""
    return roc.roc_points(read_scores(spark, data_dir, "test"), _RUN_KEY)


def roc_auc_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact one-vs-rest test ROC AUC per class, and the macro average."""
    aucs = roc.roc_areas(read_scores(spark, data_dir, "test"), _RUN_KEY)
    return aucs.withColumn("macro_auc", avg("auc").over(Window.partitionBy(*_RUN_KEY)))


def approximate_roc_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Cheaply estimate the train and test ROC AUC per class, with a guaranteed error bound of `tolerance`."""
    return roc.approximate_roc_areas(
        read_scores(spark, data_dir, *SPLITS), [*_RUN_KEY, "split"], tolerance
    )


def approximate_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score cuts at test signal efficiencies of 5%, 10% and so on, with their background efficiencies."""
    return roc.working_points(read_scores(spark, data_dir, "test"), _RUN_KEY)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test precision and recall at 1,000 thresholds, micro-averaged over all classes."""
    return roc.precision_recall(read_scores(spark, data_dir, "test"), _RUN_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's test events by true and predicted class."""
    return metrics.confusion(
        read_scores(spark, data_dir, "test"), _RUN_KEY, CLASS_NAMES
    )


def f1_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's test F1 per class, and the macro F1 that grid search uses to rank models."""
    return metrics.f1_scores(read_scores(spark, data_dir, "test"), _RUN_KEY)


def weighted_error_and_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's weighted error rate and log loss, both multiclass and signal-vs-background."""
    return metrics.weighted_losses(
        read_scores(spark, data_dir, *SPLITS), [*_RUN_KEY, "split"]
    )


def batch_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean event weight per batch and class, both raw and with a shared normalisation for all signal."""
    return weights.batch_mean_weights(read_scores(spark, data_dir, *SPLITS))


def epoch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's train and test loss, averaged over batches, for each class weighting scheme."""
    return metrics.mean_batch_losses(
        read_scores(spark, data_dir, *SPLITS), len(CLASS_NAMES)
    )


def early_stop_epochs(
    spark: SparkSession, data_dir: str, patiences: Sequence[int] = (5, 100)
) -> DataFrame:
    """Simulate early stopping on each neural net's loss history to find the stop and best epochs for each patience."""
    history = read_table(spark, data_dir, "loss_history").filter("kind = 'net'")
    return stopping.early_stops(history, patiences, stopping.INITIAL_NET_LOSS).drop(
        "n_saved"
    )


def early_stop_rounds(
    spark: SparkSession, data_dir: str, idle_rounds: int = 5
) -> DataFrame:
    """Simulate early stopping of each boosting run after `idle_rounds` consecutive rounds without improvement."""
    history = read_table(spark, data_dir, "loss_history").filter("kind = 'boosted'")
    return stopping.early_stops(history, [idle_rounds - 1]).drop("patience")
