"""Expected signal significance above score cuts, computed from a score profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, hypot, least, lit, sqrt, struct, when

from sigsieve.config import LUMINOSITY
from sigsieve.functions.statistics import expected_significance
from sigsieve.operators.histograms import fill_bins
from sigsieve.operators.score_shapes import (
    background_value,
    rebin,
    select_singles_and_background,
)

# Relative systematic error on the background yield.
BACKGROUND_SYSTEMATIC = 0.3

# Score cuts, in percent.
MIN_CUT_PERCENT = 50
MAX_CUT_PERCENT = 99
N_SUMMED_CUTS = 3

_BY_SAMPLE = ["run_name", "sample_name"]


def compute_significances(
    profile: DataFrame,
    min_cut_percent: int = MIN_CUT_PERCENT,
    systematic: float = BACKGROUND_SYSTEMATIC,
) -> DataFrame:
    """Compute yields, errors and significances above each cut, for every individually scored sample.

    `z_absolute` uses the total error as the background uncertainty. `z_scaled` additionally multiplies that error by
    the background yield, which is the convention used for results files and search fitness values.
    """
    cut_bin = when(
        col("percent") >= min_cut_percent, least("percent", lit(MAX_CUT_PERCENT))
    )
    counts = rebin(select_singles_and_background(profile), _BY_SAMPLE, cut_bin)
    above_cut = Window.partitionBy(*_BY_SAMPLE).orderBy(desc("bin"))
    return (
        fill_bins(
            counts,
            _BY_SAMPLE,
            range(min_cut_percent, MAX_CUT_PERCENT + 1),
            {"sum_w": 0.0, "sum_w2": 0.0},
        )
        .withColumns(
            {
                "s": F.sum("sum_w").over(above_cut) * LUMINOSITY,
                "s_error": sqrt(F.sum("sum_w2").over(above_cut)) * LUMINOSITY,
            }
        )
        .withColumns(
            {"b": background_value("s"), "b_error": background_value("s_error")}
        )
        .filter(col("sample_name").isNotNull())
        .withColumn(
            "total_error", hypot(hypot("s_error", "b_error"), col("b") * systematic)
        )
        .withColumn("scaled_error", col("total_error") * col("b"))
        .select(
            *_BY_SAMPLE,
            col("bin").alias("cut_pct"),
            "s",
            "b",
            "s_error",
            "b_error",
            "total_error",
            expected_significance("s", "b", "total_error").alias("z_absolute"),
            expected_significance("s", "b", "scaled_error").alias("z_scaled"),
        )
    )


def cumulative_significances(
    profile: DataFrame,
    n_cuts: int = N_SUMMED_CUTS,
    systematic: float = BACKGROUND_SYSTEMATIC,
) -> DataFrame:
    """Sum each sample's significances at the `n_cuts` tightest cuts in quadrature."""
    per_cut = compute_significances(profile, MAX_CUT_PERCENT + 1 - n_cuts, systematic)
    quadrature_sums = [
        expr(f"sqrt(sum({z} * {z})) AS {z}") for z in ("z_absolute", "z_scaled")
    ]
    return per_cut.groupBy(*_BY_SAMPLE).agg(*quadrature_sums)


def find_best_cuts(
    profile: DataFrame, systematic: float = BACKGROUND_SYSTEMATIC
) -> DataFrame:
    """Find each sample's most significant cut with positive signal and background yields. Ties go to the tightest cut."""
    return (
        compute_significances(profile, systematic=systematic)
        .filter("s > 0 AND b > 0")
        .groupBy(*_BY_SAMPLE)
        .agg(F.max(struct("z_absolute", "cut_pct", "s", "b")).alias("best"))
        .selectExpr(
            *_BY_SAMPLE, "best.cut_pct", "best.s", "best.b", "best.z_absolute AS z"
        )
    )
