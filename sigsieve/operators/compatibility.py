"""Compatibility tests for train and test histograms. Differing score distributions indicate overtraining.

Every operator takes histograms with `keys`, `split` and `bin` columns. A null bin is outside the compared range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide, when

from sigsieve.functions.statistics import chi2_p_value, kolmogorov_p_value
from sigsieve.operators.histograms import density, pivot_by_split


def _pivot_histograms_by_split(
    histograms: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    in_range_values = {
        name: when(col("bin").isNotNull(), col(name)).otherwise(0)
        for name in value_cols
    }
    return pivot_by_split(histograms.withColumns(in_range_values), keys, value_cols)


def shape_distances(
    histograms: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Sum (x-y)^2/(x+y) over the bins of [0, 1] where the train and test densities of `n_events` are both positive."""
    x, y = col("x"), col("y")
    both_positive = (x > 0) & (y > 0)
    return (
        _pivot_histograms_by_split(histograms, keys, ["n_events"])
        .withColumn("x", density("train_n_events", keys, 1 / n_bins))
        .withColumn("y", density("test_n_events", keys, 1 / n_bins))
        .groupBy(*keys)
        .agg(
            count_if(both_positive).cast("int").alias("n_bins"),
            F.sum(
                when(both_positive, (x - y) * (x - y) / (x + y)).otherwise(0.0)
            ).alias("distance"),
        )
    )


def ks_distances(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum distance between the train and test CDFs of `sum_w`, with `sum_w` and `sum_w2` per split."""
    group_window = Window.partitionBy(*keys)
    train_cdf, test_cdf = (
        try_divide(
            F.sum(value_col).over(group_window.orderBy("bin")),
            F.sum(value_col).over(group_window),
        )
        for value_col in ("train_sum_w", "test_sum_w")
    )
    total_cols = ("train_sum_w", "train_sum_w2", "test_sum_w", "test_sum_w2")
    return (
        _pivot_histograms_by_split(histograms, keys, ["sum_w", "sum_w2"])
        .withColumn("gap", F.abs(train_cdf - test_cdf))
        .groupBy(*keys)
        .agg(
            F.max("gap").alias("distance"),
            *(F.sum(name).alias(name) for name in total_cols),
        )
    )


def ks_tests(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on effective event counts; null unless both splits have positive total weight."""
    is_testable = "train_sum_w > 0 AND test_sum_w > 0"
    return (
        ks_distances(histograms, keys)
        .selectExpr(
            *keys,
            f"IF({is_testable}, distance, NULL) AS distance",
            f"IF({is_testable}, try_divide(train_sum_w * train_sum_w, train_sum_w2), NULL) AS n_train",
            f"IF({is_testable}, try_divide(test_sum_w * test_sum_w, test_sum_w2), NULL) AS n_test",
        )
        .withColumn(
            "z", expr("distance * sqrt(try_divide(n_train * n_test, n_train + n_test))")
        )
        .withColumn("p_value", kolmogorov_p_value("z"))
    )


def chi2_tests(histograms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the chi-square test on two weighted histograms; null without positive totals and at least two filled bins."""
    window = Window.partitionBy(*keys)
    squared_deviation = "pow(test_total * train_sum_w - train_total * test_sum_w, 2)"
    variance = "train_total * train_total * test_sum_w2 + test_total * test_total * train_sum_w2"
    is_testable = "train_total > 0 AND test_total > 0 AND n_filled > 1"
    return (
        _pivot_histograms_by_split(histograms, keys, ["sum_w", "sum_w2"])
        .withColumns(
            {
                "train_total": F.sum("train_sum_w").over(window),
                "test_total": F.sum("test_sum_w").over(window),
            }
        )
        .groupBy(*keys, "train_total", "test_total")
        .agg(
            expr(f"sum(try_divide({squared_deviation}, {variance})) AS chi2"),
            expr("count_if(train_sum_w2 + test_sum_w2 > 0) AS n_filled"),
        )
        .selectExpr(
            *keys,
            f"IF({is_testable}, chi2, NULL) AS chi2",
            f"IF({is_testable}, int(n_filled - 1), NULL) AS ndf",
        )
        .withColumn("p_value", chi2_p_value("chi2", "ndf"))
    )
