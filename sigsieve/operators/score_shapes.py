"""Histograms of the signal score.

`score_profile` pre-aggregates scored events into 1% score bins in a single map-side aggregation. The profile-based
operators here and the significance operators re-aggregate that small table instead of rescanning the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from sigsieve.config import LUMINOSITY
from sigsieve.functions.binning import closed_bin_index, bin_index_with_overflow
from sigsieve.functions.names import TRUTH_MARKER, to_reco_sample_name
from sigsieve.functions.probabilities import BINARY_CATEGORIES, side, signal_score
from sigsieve.operators import compatibility
from sigsieve.operators.histograms import density, fill_bins, with_error_bars
from sigsieve.operators.splitting import SPLITS

# Both bin counts divide 100, so bin edges align with whole percents.
COARSE_BINS = 20
FINE_BINS = 50
EMPTY_BIN = {"n_events": 0, "sum_w": 0.0, "sum_w2": 0.0}

_BY_SIDE = ["run_name", "side"]
_BY_SPLIT_AND_SIDE = ["run_name", "split", "side"]


def bin_aggregates() -> list[Column]:
    """Return the per-bin aggregates: event count, sum of weights and sum of squared weights."""
    return [
        expr("count(*) AS n_events"),
        expr("sum(weight) AS sum_w"),
        expr("sum(weight * weight) AS sum_w2"),
    ]


def score_profile(scored_events: DataFrame) -> DataFrame:
    """Aggregate `n_events`, `sum_w` and `sum_w2` by `run_name`, `split`, `side`, `sample_name` and `percent`.

    `percent` is floor(score * 100); scores below 0 map to -1 and scores above 1 map to 101.
    `sample_name` is null except in the 'single' split, which holds the individually scored signal samples.
    """
    score = signal_score(col("probs"))
    percent = (
        when(score < 0, -1)
        .when(score > 1, 101)
        .otherwise(floor(score * 100).cast("int"))
    )
    return scored_events.groupBy(
        "run_name",
        "split",
        side(col("label")).alias("side"),
        when(col("split") == "single", col("sample_name")).alias("sample_name"),
        percent.alias("percent"),
    ).agg(*bin_aggregates())


def closed_percent_bin(n_bins: int) -> Column:
    return closed_bin_index(col("percent"), n_bins, 0, 100)


def flow_percent_bin(n_bins: int, min_percent: int = 0) -> Column:
    return bin_index_with_overflow(col("percent"), n_bins, min_percent, 100)


def rebin(profile: DataFrame, keys: Sequence[str], bin_index: Column) -> DataFrame:
    return profile.groupBy(*keys, bin_index.alias("bin")).agg(
        *(F.sum(name).alias(name) for name in EMPTY_BIN)
    )


def expected_yields() -> list[Column]:
    """Return columns for a bin's expected event yield and its error."""
    return [
        (col("sum_w") * LUMINOSITY).alias("expected"),
        (sqrt("sum_w2") * LUMINOSITY).alias("error"),
    ]


def _filter_and_partition_by_run(profile: DataFrame, condition: Column) -> DataFrame:
    """Filter the profile and repartition it by run.

    Each run's profile is small, so this one shuffle serves all downstream aggregations and windows.
    """
    return profile.filter(condition).repartition("run_name")


def _filter_train_test(profile: DataFrame) -> DataFrame:
    return _filter_and_partition_by_run(profile, col("split").isin(*SPLITS))


def select_singles_and_background(profile: DataFrame) -> DataFrame:
    """Select the individually scored samples and the train and test background, which has a null `sample_name`."""
    is_background = col("split").isin(*SPLITS) & (col("side") == "background")
    return _filter_and_partition_by_run(
        profile, (col("split") == "single") | is_background
    )


def background_value(value_col: str) -> Column:
    """Return the background's `value_col` for the same run and bin, or 0 if there is no background.

    Expects binned rows from `select_singles_and_background`.
    """
    bin_window = Window.partitionBy("run_name", "bin")
    return coalesce(
        F.max(when(col("sample_name").isNull(), col(value_col))).over(bin_window),
        lit(0.0),
    )


def score_densities(profile: DataFrame) -> DataFrame:
    """Compute unweighted, normalised score histograms with error bars, by run, split and side."""
    counts = rebin(
        _filter_train_test(profile), _BY_SPLIT_AND_SIDE, closed_percent_bin(FINE_BINS)
    )
    counts = fill_bins(
        counts, _BY_SPLIT_AND_SIDE, range(1, FINE_BINS + 1), {"n_events": 0}
    )
    return with_error_bars(counts, _BY_SPLIT_AND_SIDE, lit(0.0), lit(1 / FINE_BINS))


def side_yields(profile: DataFrame) -> DataFrame:
    """Compute the expected signal and background yields per score bin, for train and test combined."""
    # Each row also emits a null-bin placeholder for the other side, so every run has both signal and background rows.
    exploded = _filter_train_test(profile).withColumns(
        {"own": col("side"), "side": explode(lit(list(BINARY_CATEGORIES)))}
    )
    counts = rebin(
        exploded,
        _BY_SIDE,
        when(col("side") == col("own"), closed_percent_bin(FINE_BINS)),
    )
    counts = fill_bins(counts, _BY_SIDE, range(1, FINE_BINS + 1), EMPTY_BIN)
    return counts.select(*_BY_SIDE, "bin", "n_events", *expected_yields()).drop("error")


def sample_yields(profile: DataFrame) -> DataFrame:
    """Compute the expected yields of each individually scored sample and of the total background, per score bin."""
    keys = ["run_name", "sample_name"]
    counts = rebin(
        select_singles_and_background(profile), keys, closed_percent_bin(FINE_BINS)
    )
    return (
        fill_bins(counts, keys, range(1, FINE_BINS + 1), EMPTY_BIN)
        .select(
            *keys,
            "bin",
            "n_events",
            (col("sum_w") * LUMINOSITY).alias("signal_expected"),
        )
        .withColumn("background_expected", background_value("signal_expected"))
        .filter(col("sample_name").isNotNull())
    )


def compare_truth_to_reco(profile: DataFrame) -> DataFrame:
    """Pair the weighted score density of each truth-level sample with that of the matching reconstructed sample."""
    keys = ["run_name", "sample_name"]
    sample_name = col("sample_name")
    counts = rebin(
        _filter_and_partition_by_run(profile, col("split") == "single"),
        keys,
        closed_percent_bin(FINE_BINS),
    )
    reco_window = Window.partitionBy("run_name", "reco_sample", "bin")
    return (
        fill_bins(counts, keys, range(1, FINE_BINS + 1), {"sum_w": 0.0})
        .withColumns(
            {
                "density": density("sum_w", keys, 1 / FINE_BINS),
                "reco_sample": to_reco_sample_name(sample_name),
            }
        )
        .withColumn(
            "twin",
            F.max(when(sample_name == col("reco_sample"), struct("density"))).over(
                reco_window
            ),
        )
        .filter(sample_name.contains(TRUTH_MARKER) & col("twin").isNotNull())
        .selectExpr(
            "run_name",
            "sample_name AS truth_sample",
            "reco_sample",
            "bin",
            "density AS truth_density",
            "twin.density AS reco_density",
        )
    )


def histograms_in_test_range(scored_events: DataFrame) -> DataFrame:
    """Compute weighted train and test histograms with underflow and overflow bins, and each run's test score range.

    `x_min` is at most 1 and `x_max` at least 0, so a run without test events has an empty range.
    """
    score = signal_score(col("probs"))
    test_score = when(col("split") == "test", score)
    run_window = Window.partitionBy("run_name")
    return (
        scored_events.filter(col("split").isin(*SPLITS))
        .groupBy(
            "run_name",
            "split",
            side(col("label")).alias("side"),
            bin_index_with_overflow(score, COARSE_BINS).alias("bin"),
        )
        .agg(
            expr("sum(weight) AS sum_w"),
            expr("sum(weight * weight) AS sum_w2"),
            least(F.min(test_score), lit(1.0)).alias("x_min"),
            greatest(F.max(test_score), lit(0.0)).alias("x_max"),
        )
        .withColumns(
            {
                "x_min": F.min("x_min").over(run_window),
                "x_max": F.max("x_max").over(run_window),
            }
        )
    )


def _overlaps_test_range() -> Column:
    n_bins = COARSE_BINS
    return expr(
        f"bin BETWEEN 1 AND {n_bins} AND bin / {n_bins} > x_min AND (bin - 1) / {n_bins} < x_max"
    )


def normalise_in_test_range(histograms: DataFrame) -> DataFrame:
    """Fill the missing bins of `histograms_in_test_range`, add errors, and normalise to sum to 1 within the range."""
    keys_with_range = [*_BY_SPLIT_AND_SIDE, "x_min", "x_max"]
    total_in_range = F.sum(when(_overlaps_test_range(), col("sum_w"))).over(
        Window.partitionBy(*_BY_SPLIT_AND_SIDE)
    )
    return fill_bins(
        histograms,
        keys_with_range,
        range(COARSE_BINS + 2),
        {"sum_w": 0.0, "sum_w2": 0.0},
    ).select(
        *_BY_SPLIT_AND_SIDE,
        "bin",
        "x_min",
        "x_max",
        col("sum_w").alias("content"),
        sqrt("sum_w2").alias("error"),
        try_divide(col("sum_w"), total_in_range).alias("normalised"),
    )


def score_chi2_tests(histograms: DataFrame) -> DataFrame:
    """Run a chi-square test of train against test on the `histograms_in_test_range` bins that overlap the range."""
    in_range = histograms.withColumn("bin", when(_overlaps_test_range(), col("bin")))
    return compatibility.chi2_tests(in_range, _BY_SIDE)


def score_distances(profile: DataFrame) -> DataFrame:
    """Compute the chi-square distance between the unweighted train and test score distributions, by run and side."""
    binned = _filter_train_test(profile).withColumn(
        "bin", closed_percent_bin(COARSE_BINS)
    )
    return compatibility.shape_distances(binned, _BY_SIDE, COARSE_BINS)


def _rebin_without_flow(profile: DataFrame) -> DataFrame:
    is_in_range = col("percent").between(0, 99)
    return _filter_train_test(profile).withColumn(
        "bin", when(is_in_range, flow_percent_bin(COARSE_BINS))
    )


def score_ks_distances(profile: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the weighted train and test scores on [0, 1), by run and side."""
    return compatibility.ks_distances(_rebin_without_flow(profile), _BY_SIDE).select(
        *_BY_SIDE, "distance"
    )


def score_ks_tests(profile: DataFrame) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on the weighted train and test scores on [0, 1), by run and side."""
    return compatibility.ks_tests(_rebin_without_flow(profile), _BY_SIDE)
