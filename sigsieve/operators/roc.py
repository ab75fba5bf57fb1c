"""One-vs-rest ROC and precision-recall curves for events with `label` and `probs`. Weights are ignored.

Ranking requires a total order over each class's values, but no single task sorts an entire class: equal values are
aggregated before the shuffle, and the distinct values are split into narrow bins that are ranked independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, percentile_approx, posexplode

from sigsieve.functions.probabilities import signal_score
from sigsieve.operators.histograms import fill_bins
from sigsieve.operators.joins import lookup_join
from sigsieve.operators.ordering import running_sum, with_running_aggregates
from sigsieve.operators.tallies import range_tallies
from sigsieve.runtime import checkpoint_dataframe

# Bins per unit of log-odds. A curve bin holds at most 2^18 distinct floats, however skewed the probabilities are.
_CURVE_BINS_PER_UNIT = 2**6
_ESTIMATE_BINS_PER_UNIT = 2**7

TARGET_PERCENTS = tuple(range(5, 100, 5))
PR_THRESHOLDS = 1000


def _probability_bin(prob_col: str, bins_per_unit: int) -> Column:
    """Map a probability to a non-decreasing log-odds bin index. Bins are narrower near 0 and 1, where values cluster."""
    return expr(f"""
        floor({bins_per_unit} * CASE WHEN {prob_col} <= 0 THEN -1000D WHEN {prob_col} >= 1 THEN 1000D
                                ELSE ln(double({prob_col}) / (1D - {prob_col})) END)""")


def _explode_one_vs_rest(scored_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per event and class, marked positive if the class matches the event's label."""
    exploded = scored_events.select(
        *keys, "label", posexplode("probs").alias("class_no", "value")
    )
    return exploded.withColumn("is_positive", col("label") == col("class_no"))


def _count_aggregates() -> list[Column]:
    return [
        expr("count_if(is_positive) AS n_positive"),
        expr("count_if(NOT is_positive) AS n_negative"),
    ]


def _with_tied_wins(counts: DataFrame) -> DataFrame:
    """Add `wins` (the Mann-Whitney U statistic), treating each positive-negative pair in a row as a tie worth 0.5.

    Pair counts use doubles because they can overflow bigint.
    """
    return counts.withColumn("wins", expr("0.5D * n_positive * n_negative"))


def _merge_value_ranges(
    counts: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge rows that cover disjoint ranges of `value`.

    The merged `wins` sums each row's own wins and the pairs its positives form with the negatives in lower ranges.
    """
    ranked = with_running_aggregates(
        counts, keys, ["value"], None, {"negatives": running_sum(col("n_negative"))}
    )
    return ranked.groupBy(*keys).agg(
        expr("min(value) AS value"),
        expr("sum(n_positive) AS n_positive"),
        expr("sum(n_negative) AS n_negative"),
        expr("sum(wins + double(n_positive) * negatives_before) AS wins"),
        *extra_aggregates,
    )


def _pair_fraction(pair_count_col: str) -> Column:
    return expr(f"try_divide({pair_count_col}, double(n_positive) * n_negative)")


def roc_areas(scored_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact `auc` by `keys` and `class_no`.

    The AUC is the fraction of correctly ranked positive-negative pairs, with ties counted as half, or null if there
    are no pairs. Each element of `probs` is one class, so truncate the array to evaluate fewer classes.
    """
    return roc_areas_and_predictions(scored_events, keys).drop("n_predicted")


def roc_areas_and_predictions(
    scored_events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute `roc_areas` and, in the same pass, `n_predicted`: the number of events whose argmax is that class."""
    group_keys = [*keys, "class_no"]
    n_predicted = expr("sum(n_predicted) AS n_predicted")
    merged = _merge_value_ranges(
        range_tallies(scored_events, keys), group_keys, n_predicted
    )
    return merged.select(
        *group_keys,
        "n_positive",
        "n_negative",
        "n_predicted",
        _pair_fraction("wins").alias("auc"),
    )


def signal_roc_areas(scored_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return roc_areas(
        scored_events.withColumn("probs", F.slice("probs", 1, 1)), keys
    ).drop("class_no")


def approximate_roc_areas(
    scored_events: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Approximate `roc_areas` within `tolerance`, shuffling a few thousand counts per class, not every distinct value.

    Only pairs in the same bin have an unknown order, and only if that bin holds several distinct values, so each
    estimate has a strict error bound. Groups whose bound exceeds `tolerance` fall back to the exact computation.
    """
    keys, group_keys = list(keys), [*keys, "class_no"]
    bin_counts = (
        _explode_one_vs_rest(scored_events, keys)
        .groupBy(*group_keys, _probability_bin("value", _ESTIMATE_BINS_PER_UNIT))
        .agg(
            *_count_aggregates(),
            expr("min(value) AS value"),
            expr("min(value) < max(value) AS is_mixed"),
        )
    )
    merged = _merge_value_ranges(
        _with_tied_wins(bin_counts),
        group_keys,
        expr("sum(IF(is_mixed, wins, 0)) AS doubt"),
    )
    estimates = checkpoint_dataframe(
        merged.select(
            *group_keys,
            "n_positive",
            "n_negative",
            _pair_fraction("wins").alias("auc"),
            _pair_fraction("doubt").alias("doubt"),
        )
    )
    fallback_groups = estimates.filter(col("doubt") > tolerance).select(*keys)
    if fallback_groups.isEmpty():
        return estimates.drop("doubt")
    exact_aucs = roc_areas(
        lookup_join(
            scored_events, fallback_groups.distinct(), keys, spread_by="event_id"
        ),
        keys,
    )
    return (
        estimates.drop("doubt")
        .join(fallback_groups, keys, "left_anti")
        .unionByName(exact_aucs)
    )


def roc_points(scored_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the full ROC curve for single-precision `probs`, with one point per class and distinct value."""
    group_keys = [*keys, "class_no"]
    counts = (
        _explode_one_vs_rest(scored_events, keys)
        .groupBy(*group_keys, "value")
        .agg(*_count_aggregates())
    )
    sums = {
        "positives": running_sum(col("n_positive")),
        "negatives": running_sum(col("n_negative")),
    }
    return (
        with_running_aggregates(
            counts,
            group_keys,
            [desc("value")],
            -_probability_bin("value", _CURVE_BINS_PER_UNIT),
            sums,
        )
        .selectExpr(
            "*",
            "positives_before + n_positive AS n_true",
            "negatives_before + n_negative AS n_false",
        )
        .selectExpr(
            *group_keys,
            "value AS threshold",
            "n_true",
            "n_false",
            "try_divide(n_true, positives_total) AS tpr",
            "try_divide(n_false, negatives_total) AS fpr",
        )
    )


def working_points(
    scored_events: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int] = TARGET_PERCENTS,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Find score cuts with signal efficiencies of approximately `percents`, and the exact TPR and FPR at each cut."""
    score = signal_score(col("probs")).alias("score")
    events = scored_events.select(
        *keys, "event_id", expr("label = 0 AS is_signal"), score
    )
    quantiles = percentile_approx(
        "score", [1 - percent / 100 for percent in percents], round(1 / rank_error)
    )
    # Approximate percentiles can change on recomputation, so checkpoint the cuts before counting events against them.
    cuts = checkpoint_dataframe(
        events.filter("is_signal").groupBy(*keys).agg(quantiles.alias("cuts"))
    )
    points_sql = ", ".join(
        f"""named_struct('target_pct', {percent:d}, 'cut', max(cuts[{i}]),
                         'n_true', count_if(is_signal AND score >= cuts[{i}]),
                         'n_false', count_if(NOT is_signal AND score >= cuts[{i}]))"""
        for i, percent in enumerate(percents)
    )
    return (
        lookup_join(events, cuts, keys, spread_by="event_id")
        .groupBy(*keys)
        .agg(
            expr("count_if(is_signal) AS n_signal"),
            expr("count_if(NOT is_signal) AS n_background"),
            expr(f"array({points_sql}) AS points"),
        )
        .selectExpr("*", "inline(points)")
        .selectExpr(
            *keys,
            "target_pct",
            "n_signal",
            "n_background",
            "cut",
            "n_true / n_signal AS tpr",
            "try_divide(n_false, n_background) AS fpr",
        )
    )


def precision_recall(
    scored_events: DataFrame, keys: Sequence[str], n_thresholds: int = PR_THRESHOLDS
) -> DataFrame:
    """Compute precision and recall at evenly spaced thresholds from 0 to 1, micro-averaged over all classes."""
    max_index = n_thresholds - 1
    # Index of the highest threshold that the value meets, or -1 if it meets none.
    threshold_no = expr(
        f"int(floor(least(greatest(double(value) * {max_index:d}, -1), {max_index:d}))) AS threshold_no"
    )
    counts = (
        _explode_one_vs_rest(scored_events, keys)
        .groupBy(*keys, threshold_no)
        .agg(*_count_aggregates())
    )
    counts = fill_bins(
        counts,
        keys,
        range(-1, n_thresholds),
        {"n_positive": 0, "n_negative": 0},
        by="threshold_no",
    )
    sums = {
        "positives": running_sum(col("n_positive")),
        "negatives": running_sum(col("n_negative")),
    }
    return (
        with_running_aggregates(counts, keys, ["threshold_no"], None, sums)
        .filter("threshold_no >= 0")
        .selectExpr(
            *keys,
            "threshold_no",
            "positives_total - positives_before AS tp",
            "negatives_total - negatives_before AS fp",
            "positives_before AS fn",
            "negatives_before AS tn",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(tp, tp + fp), 0D) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
    )
