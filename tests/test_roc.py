import numpy as np
import pytest

from sigsieve.operators import roc
from sigsieve.plans import score_reports
from sigsieve.sources.events import read_scores
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_rows_equal, pairwise_auc


def make_edge_case_scores():
    """Return score rows for runs with tied, tightly clustered or out-of-range probabilities, or only one class."""
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 400)
    raw_scores = rng.random(400) + 0.3 * (labels == 0)
    runs = {
        "plain": raw_scores / 1.3,
        "coarse": np.round(raw_scores / 1.3, 1),
        "constant": np.full(400, 0.2),
        "near zero": 10 ** (20 * raw_scores - 36),
        "near one": 1 - 1e-5 * (1.3 - raw_scores),
        "crowded": 0.2 + 1e-5 * raw_scores,
        "crowded beyond floats": 0.2 + 1e-13 * raw_scores,
        "out of range": 4 * raw_scores - 2,
    }
    rows = [
        (run, i, int(labels[i]), [x, 1 - x])
        for run in runs
        for i, x in enumerate(runs[run].tolist())
    ]
    return (
        rows
        + [("signal only", i, 0, [i / 7, 0.5]) for i in range(7)]
        + [("background only", 0, 1, [0.5, 0.5])]
    )


def table(spark, precision="float"):
    schema = f"run string, event_id bigint, label int, probs array<{precision}>"
    return create_literal_table(spark, make_edge_case_scores(), schema).repartition(5)


def brute_force_aucs(scored_df):
    rows, aucs = scored_df.collect(), []
    for run in {row.run for row in rows}:
        for class_no in (0, 1):
            is_positive, scores = zip(
                *(
                    (row.label == class_no, row.probs[class_no])
                    for row in rows
                    if row.run == run
                )
            )
            aucs.append(
                (
                    run,
                    class_no,
                    sum(is_positive),
                    is_positive.count(False),
                    pairwise_auc(is_positive, scores),
                )
            )
    return aucs


@pytest.mark.parametrize("precision", ["float", "double"])
def test_exact_auc_matches_brute_force(spark, precision):
    scored_df = table(spark, precision)
    assert_rows_equal(
        roc.roc_areas(scored_df, ["run"]), brute_force_aucs(scored_df), tolerance=1e-12
    )


def test_approximate_auc_is_within_tolerance_for_clustered_scores(spark):
    scored_df = table(spark)
    estimates = sorted(
        map(tuple, roc.approximate_roc_areas(scored_df, ["run"], 0.002).collect())
    )
    for estimate, exact in zip(
        estimates, sorted(brute_force_aucs(scored_df)), strict=True
    ):
        assert estimate == pytest.approx(exact, abs=0.002)


def assert_working_points_hold(points, scored_df, key):
    rows = scored_df.collect()
    assert {point[key] for point in points} == {
        row[key] for row in rows if row.label == 0
    }
    for point in points:
        signal, background = (
            np.array(
                [
                    row.probs[0]
                    for row in rows
                    if row[key] == point[key] and (row.label == 0) == is_signal
                ]
            )
            for is_signal in (True, False)
        )
        assert (point.n_signal, point.n_background) == (len(signal), len(background))
        assert point.cut in signal
        assert (
            np.mean(signal > point.cut) - 0.005
            <= point.target_pct / 100
            <= np.mean(signal >= point.cut) + 0.005
        )
        assert point.tpr == np.mean(signal >= point.cut)
        assert point.fpr == (
            np.mean(background >= point.cut) if len(background) else None
        )


def test_working_points_match_target_signal_efficiency(spark):
    scored_df = table(spark)
    points = roc.working_points(scored_df, ["run"]).collect()
    assert len(points) == 9 * 19
    assert_working_points_hold(points, scored_df, "run")


def test_approximate_roc_jobs_match_exact_results(spark, small):
    points = score_reports.approximate_roc_points(spark, small).collect()
    assert_working_points_hold(points, read_scores(spark, small, "test"), "run_name")

    exact_aucs = roc.roc_areas(
        read_scores(spark, small, "train", "test"), ["run_name", "split"]
    ).collect()
    estimates = score_reports.approximate_roc_auc(spark, small).collect()
    for estimate, exact in zip(sorted(estimates), sorted(exact_aucs), strict=True):
        assert tuple(estimate) == pytest.approx(tuple(exact), abs=0.002)
