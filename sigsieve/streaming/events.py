"""Streaming jobs over event and score files. Late data is always accepted, so no watermarks are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from sigsieve.config import DEFAULT_CONFIG, Config
from sigsieve.functions.binning import bin_index_with_overflow
from sigsieve.functions.numeric import quoted
from sigsieve.functions.probabilities import side, signal_score
from sigsieve.models.classifier import Classifier
from sigsieve.operators.application import with_scores
from sigsieve.operators.events import filter_valid_scores
from sigsieve.operators.scaling import (
    feature_moments,
    merge_moments,
    build_scaler_table,
)
from sigsieve.operators.score_shapes import COARSE_BINS, bin_aggregates, expected_yields
from sigsieve.sources.commits import CommitLog, KeyedTable
from sigsieve.sources.events import EventSelection
from sigsieve.sources.tables import SCHEMAS, require_columns, table_path
from sigsieve.streaming.arrivals import Arrivals

_STATISTICS_SCHEMA = (
    "scope string, feature string, n_events bigint, mean double, scale double"
)
_HISTOGRAM_KEY = ["run_name", "split", "side", "bin"]
_HISTOGRAM_SCHEMA = "run_name string, split string, side string, bin int, n_events bigint, expected double, error double"


def score_arriving_events(
    spark: SparkSession, source: Arrivals, output_dir: str, model: Classifier
) -> StreamingQuery:
    """Score incoming events and append them exactly once to `scored_collisions`, partitioned by tree."""
    scored = with_scores(
        require_columns(source.read(spark, "collisions"), model.needed_columns), model
    )
    writer = (
        scored.withColumn("tree", col("tree_name"))
        .writeStream.partitionBy("tree")
        .format("parquet")
    )
    return source.start(
        writer.option("path", table_path(output_dir, "scored_collisions")),
        output_dir,
        "scoring",
    )


def read_scored_events(
    spark: SparkSession, output_dir: str, model: Classifier
) -> DataFrame:
    schema = ", ".join(
        [
            SCHEMAS["collisions"],
            *(f"{quoted(name)} float" for name in model.score_columns),
        ]
    )
    return (
        spark.read.schema(schema)
        .parquet(table_path(output_dir, "scored_collisions"))
        .drop("tree")
    )


def stream_scaler_statistics(
    spark: SparkSession,
    source: Arrivals,
    output_dir: str,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
) -> StreamingQuery:
    """Maintain each feature's mean and scale, per label and for 'all'. Samples and regions are read from `data_dir`.

    The streaming state holds one set of moments per label and feature, which are merged to compute the 'all' scope.
    """
    events = EventSelection.resolve(spark, data_dir, config).apply(
        source.read(spark, "collisions")
    )

    def write_batch(moments: DataFrame, batch_id: int) -> None:
        scoped = moments.withColumn(
            "scope", explode(array(lit("all"), col("label").cast("string")))
        )
        statistics = build_scaler_table(
            merge_moments(scoped, ["scope"]), config.features, ["scope"]
        )
        _statistics_log(spark, output_dir).append(statistics, batch_id, snapshot=True)

    writer = feature_moments(events, config.features, ["label"]).writeStream.outputMode(
        "complete"
    )
    return source.start(
        writer.foreachBatch(write_batch), output_dir, "scaler_statistics"
    )


def _statistics_log(spark: SparkSession, output_dir: str) -> CommitLog:
    return CommitLog(spark, f"{output_dir}/scaler_statistics")


def read_scaler_statistics(spark: SparkSession, output_dir: str) -> DataFrame:
    return _statistics_log(spark, output_dir).read(_STATISTICS_SCHEMA)


def stream_score_histograms(
    spark: SparkSession, source: Arrivals, output_dir: str
) -> StreamingQuery:
    """Maintain each run's weighted score histograms. Each micro-batch upserts only the bins it changed."""
    bin_index = bin_index_with_overflow(signal_score(col("probs")), COARSE_BINS)
    histograms = (
        filter_valid_scores(source.read(spark, "scored_events"))
        .withColumns({"side": side(col("label")), "bin": bin_index})
        .groupBy(*_HISTOGRAM_KEY)
        .agg(*bin_aggregates())
        .select(*_HISTOGRAM_KEY, "n_events", *expected_yields())
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _histogram_table(spark, output_dir).upsert(batch_df, number=batch_id)

    writer = histograms.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return source.start(writer, output_dir, "score_histograms")


def _histogram_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/score_histograms", _HISTOGRAM_SCHEMA, _HISTOGRAM_KEY
    )


def read_score_histograms(spark: SparkSession, output_dir: str) -> DataFrame:
    return _histogram_table(spark, output_dir).read()
