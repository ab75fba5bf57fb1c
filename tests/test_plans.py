"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest

from sigsieve import runtime
from sigsieve.cli import JOBS
from sigsieve.config import FEATURES, ConfigError
from sigsieve.operators.scaling import fit_scaler
from sigsieve.sources.events import read_events
from tests.helpers import plan_of

ONE_PASS_JOBS = """
    scaler_statistics class_counts_and_reweights input_histograms input_chisqr_distances evaluate_signal_samples
    boosting_validation_curve mass_plane_best_cuts variation_efficiencies apply_custom_model score_density_histograms
    expected_yield_histograms normalised_score_histograms sample_score_histograms truth_reco_comparison
    score_chisqr_distance weighted_chi2_test significance_per_cut roc_auc_per_class precision_recall_curve
    confusion_matrix f1_per_class weighted_error_and_logloss batch_class_weights early_stop_epochs parse_result_lines
    compare_stored_models
""".split()


def explain_plan(df, mode):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@pytest.mark.parametrize("job", ONE_PASS_JOBS)
def test_reports_scan_and_score_events_once_without_joins(spark, tiny, job):
    plan = plan_of(JOBS[job](spark, tiny))
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") <= 1
    assert not re.search("Join|CartesianProduct|BatchEvalPython", plan)


def test_sample_tree_and_region_filters_are_pushed_down(spark, tiny):
    (filters,) = re.findall(
        "PushedFilters: .*", explain_plan(read_events(spark, tiny), "formatted")
    )
    assert all(
        expr in filters
        for expr in (
            "EqualTo(tree_name,Nominal)",
            "In(sample_name",
            "GreaterThan(etmiss,170.0)",
        )
    )


def test_tree_apply_status_prunes_event_scan_to_two_columns(spark, tiny):
    plan = explain_plan(JOBS["tree_apply_status"](spark, tiny), "formatted")
    assert "ReadSchema: struct<file_id:bigint,tree_name:string>" in plan


def test_selection_and_scaling_codegen_stays_under_jit_method_size_limit(spark, tiny):
    events = read_events(spark, tiny)
    scaled_df = events.select(
        "row_id", "label", "weight", fit_scaler(events, FEATURES).features()
    )
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)", explain_plan(scaled_df, "codegen")
                ),
            )
        )
        < 8000
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ConfigError, match="more than 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_cluster_requires_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert (
        [runtime.get_checkpoint_dir(configured_spark)]
        == checkpoint_dirs
        == ["hdfs:///scratch"]
    )
