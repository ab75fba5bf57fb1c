"""Command entry points for the streaming jobs.

Each job streams the Parquet files in `arrivals_dir`. With an `interval` such as "1 minute" it runs until stopped;
otherwise it processes the available files and returns the current output. Reusing `output_dir` resumes the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigsieve.config import DEFAULT_CONFIG, Config
from sigsieve.operators.application import unprefixed_score_columns
from sigsieve.sources.model_store import load_model
from sigsieve.sources.tables import read_table
from sigsieve.streaming import events, monitors
from sigsieve.streaming.arrivals import Arrivals


def watch_and_score(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    model: str = "bdt_main",
    interval: str | None = None,
) -> DataFrame:
    """Score events as their files arrive, appending them to the scored output."""
    classifier = load_model(spark, data_dir, model)
    events.score_arriving_events(
        spark, Arrivals(arrivals_dir, interval), output_dir, classifier
    ).awaitTermination()
    scored_df = events.read_scored_events(spark, output_dir, classifier)
    return scored_df.select(
        "row_id", "tree_name", *unprefixed_score_columns(classifier)
    )


def watch_scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    config: Config = DEFAULT_CONFIG,
    interval: str | None = None,
) -> DataFrame:
    """Update the per-class and overall scaler statistics of the training selection as event files arrive."""
    source = Arrivals(arrivals_dir, interval)
    events.stream_scaler_statistics(
        spark, source, output_dir, data_dir, config
    ).awaitTermination()
    return events.read_scaler_statistics(spark, output_dir)


def watch_score_histograms(
    spark: SparkSession, arrivals_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Update each run's weighted score histograms as scored events arrive."""
    events.stream_score_histograms(
        spark, Arrivals(arrivals_dir, interval), output_dir
    ).awaitTermination()
    return events.read_score_histograms(spark, output_dir)


def watch_fitness(
    spark: SparkSession,
    data_dir: str,
    arrivals_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Update the fitness of the search members as their log and result lines arrive."""
    members = read_table(spark, data_dir, "search_members")
    monitors.follow_fitness(
        spark, Arrivals(arrivals_dir, interval), output_dir, members
    ).awaitTermination()
    return monitors.read_current_fitness(spark, output_dir)


def watch_losses(
    spark: SparkSession, arrivals_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Monitor each active training run's latest loss, best step and number of steps without improvement."""
    monitors.follow_losses(
        spark, Arrivals(arrivals_dir, interval), output_dir
    ).awaitTermination()
    return monitors.read_training_status(spark, output_dir)
