"""The report that training and evaluation jobs write to their run folder."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sigsieve.config import Config
from sigsieve.functions.probabilities import label_to_class
from sigsieve.models.classifier import Classifier
from sigsieve.models.trees import Forest
from sigsieve.operators import roc, score_shapes
from sigsieve.operators.fitness import format_p_value_lines, format_significance_lines
from sigsieve.operators.importance import rank_features
from sigsieve.operators.input_shapes import input_densities
from sigsieve.operators.significance import cumulative_significances
from sigsieve.runtime import run_concurrently
from sigsieve.sources.events import read_single_samples
from sigsieve.sources.runs import RunFolder
from sigsieve.sources.tables import read_table


class Report(NamedTuple):
    scores: DataFrame
    profile: DataFrame
    signal_roc_areas: DataFrame


def write_report(
    run: RunFolder,
    data_dir: str,
    model: Classifier,
    events: DataFrame,
    config: Config,
    settings: Mapping[str, object],
) -> Report:
    """Write a model's evaluation tables, results file and summary, then mark the run as finished.

    `events` holds the train and test events, with the model's standardised inputs in `features`. This function scores
    both these events and the configured signal samples.
    """
    spark = run.spark
    probs = model.probabilities(col("features")).alias("probs")
    scores, _ = run_concurrently(
        spark,
        lambda: run.store(
            "scores",
            events.select("row_id", "sample_name", "label", "split", "weight", probs),
        ),
        lambda: run.store(
            "input_histograms", input_densities(events, model.input_names)
        ),
    )
    scored_df = scores.withColumn(
        "label", label_to_class(col("label"), len(model.class_names))
    )
    test_df = scored_df.filter("split = 'test'")

    def write_profile() -> DataFrame:
        samples_df = read_single_samples(spark, data_dir, config).select(
            "sample_name",
            "label",
            "weight",
            lit("single").alias("split"),
            model.probabilities().alias("probs"),
        )
        events = scored_df.select("label", "weight", "split", "probs").unionByName(
            samples_df, allowMissingColumns=True
        )
        return run.store(
            "score_profile",
            score_shapes.score_profile(events.withColumn("run_name", lit(run.name))),
        )

    def write_roc_aucs() -> DataFrame:
        return run.store("signal_roc_areas", roc.signal_roc_areas(scored_df, ["split"]))

    def write_roc_curves() -> None:
        single_precision_df = test_df.withColumn(
            "probs", col("probs").cast("array<float>")
        )
        run.store("roc_curves", roc.roc_points(single_precision_df, ["split"]))

    def write_model_specific_table() -> None:
        if model.kind == Forest.kind:
            tables = (
                read_table(spark, run.path, name)
                for name in ("stored_models", "tree_nodes")
            )
            run.store("feature_ranking", rank_features(*tables))
        else:
            run.store("precision_recall", roc.precision_recall(test_df, ["split"]))

    profile, aucs, *_ = run_concurrently(
        spark,
        write_profile,
        write_roc_aucs,
        write_roc_curves,
        write_model_specific_table,
    )
    ks_tests, significances, *_ = run_concurrently(
        spark,
        lambda: run.store("ks_tests", score_shapes.score_ks_tests(profile)),
        lambda: run.store(
            "cumulative_significances", cumulative_significances(profile)
        ),
        lambda: run.store("score_histograms", score_shapes.score_densities(profile)),
        lambda: run.store("sample_histograms", score_shapes.sample_yields(profile)),
    )
    lines = format_p_value_lines(ks_tests).unionByName(
        format_significance_lines(significances)
    )
    auc_rows, ks_rows, _ = run_concurrently(
        spark, aucs.collect, ks_tests.collect, lambda: run.write_results(lines)
    )
    results = {f"{row.split}_signal_auc": row.auc for row in auc_rows}
    run.record_summary(
        settings, results | {f"{row.side}_ks_p_value": row.p_value for row in ks_rows}
    )
    run.finish()
    return Report(scores, profile, aucs)
