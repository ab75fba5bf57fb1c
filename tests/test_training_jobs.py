"""Tests for the accuracy of training jobs on held-out events and for the artifacts they write."""

import inspect
import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from sigsieve.config import BoostingSettings, Config, NetSettings
from sigsieve.plans import model_reports
from sigsieve.sources.events import read_events
from sigsieve.sources.model_store import load_model
from tests.helpers import (
    assert_rows_equal,
    get_single_run_dir,
    pairwise_auc,
    read_records,
)

FAST_CONFIG = Config(
    boosting=BoostingSettings(n_rounds=2, max_depth=3),
    net=NetSettings(epochs=1, hidden_layers=1),
)
MODEL_FILES = {
    "stored_models.parquet",
    "tree_nodes.parquet",
    "scaler.parquet",
    "config.json",
}
REPORT_TABLES = (
    "score_histograms",
    "sample_histograms",
    "input_histograms",
    "ks_tests",
    "roc_curves",
)
REPORT_FILES = {"results.txt", *(f"{table}.parquet" for table in REPORT_TABLES)}


@pytest.fixture(autouse=True)
def every_done_line_names_a_folder_with_a_report(out):
    yield
    for log_file in Path(out).rglob("*.out"):
        assert (
            list_file_names(
                Path(
                    log_file.read_text().removeprefix("Done, output saved to ").strip()
                )
            )
            >= REPORT_FILES
        )


def list_file_names(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir()}


def read_metric_values(out: str, metric: str) -> list[float]:
    return [
        record["value"]
        for record in read_records(f"{out}/metrics.parquet")
        if record["metric"] == metric
    ]


def assert_saved_model_matches(spark, data_dir, run_dir, rows):
    probs = load_model(spark, data_dir, str(run_dir)).probabilities()
    assert_rows_equal(
        read_events(spark, data_dir).select("row_id", probs),
        [(row.row_id, row.probs) for row in rows],
    )


def assert_separates_signal_from_background(rows):
    test_rows = [row for row in rows if row.split == "test"]
    assert (
        pairwise_auc(
            [row.side == "signal" for row in test_rows],
            [row.score for row in test_rows],
        )
        >= 0.85
    )


def test_evaluation_writes_report_and_model_copy(spark, tiny, out):
    model_reports.evaluate_stored_model(spark, tiny, out)
    run_dir = get_single_run_dir(out, "evals")
    assert list_file_names(run_dir) >= MODEL_FILES | REPORT_FILES | {
        "feature_ranking.parquet"
    }
    assert (
        load_model(spark, tiny, str(run_dir)).score_columns
        == load_model(spark, tiny, "bdt_main").score_columns
    )
