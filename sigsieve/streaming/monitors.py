"""Streaming jobs that monitor hyperparameter searches and training runs in progress.

Late data can supersede earlier rows: a restart overwrites a step's loss, or an earlier completion line points to a
different results file. The streaming state therefore holds the few relevant records per key rather than running sums,
and the batch operators recompute only the keys updated in each micro-batch. The cost of a micro-batch depends on what
it changes, not on the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    floor,
    inline,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from sigsieve.functions.numeric import finite_or_null
from sigsieve.functions.text import extract_results_path
from sigsieve.operators import fitness, stopping
from sigsieve.runtime import checkpoint_dataframe
from sigsieve.sources.commits import KeyedTable
from sigsieve.streaming.arrivals import Arrivals

# Split long training runs into segments of steps to bound the state size per key.
STEPS_PER_SEGMENT = 4096

_FITNESS_SCHEMA = "member_id bigint, done_line int, results_path string, fitness double"
_STATUS_SCHEMA = (
    "training_id bigint, stretch bigint, n_steps bigint, last_step int, last_loss double, best_loss double, "
    "best_step int, steps_since_best bigint"
)


def follow_fitness(
    spark: SparkSession, arrivals: Arrivals, output_dir: str, members: DataFrame
) -> StreamingQuery:
    """Maintain the fitness of `members` as lines from their logs and results files arrive, in any order.

    The state for each results file holds its metric lines and the completion lines that reference it.
    """
    lines = arrivals.read(spark, "log_lines")
    references = fitness.filter_done_lines(lines).select(
        extract_results_path(col("line_text")).alias("results_path"),
        struct(
            col("file_path").alias("log_path"), col("line_no").alias("done_line")
        ).alias("mention"),
    )
    # Lines without a metric collapse into a single all-null entry, which only records that the file exists.
    line_fields = [
        when(col("metric").isNotNull(), col(name)).alias(name)
        for name in ("line_no", "line_text")
    ]
    results = fitness.with_reported_values(fitness.filter_results_lines(lines))
    results = results.select(
        col("file_path").alias("results_path"), struct(*line_fields).alias("line")
    )
    states = references.unionByName(results, allowMissingColumns=True).groupBy(
        "results_path"
    )
    states = states.agg(
        collect_set("mention").alias("mentions"), collect_set("line").alias("lines")
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint_dataframe(batch_df)
        fitness_df = fitness.compute_fitness(
            batch_df.select("results_path", inline("lines")), "results_path"
        )
        matched_members = batch_df.select("results_path", inline("mentions")).join(
            members, "log_path"
        )
        _fitness_table(spark, output_dir).upsert(
            matched_members.join(fitness_df, "results_path", "left"), number=batch_id
        )

    return arrivals.start(
        states.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        "live_fitness",
    )


def _fitness_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{output_dir}/live_fitness", _FITNESS_SCHEMA, ["member_id", "done_line"]
    )


def read_current_fitness(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the fitness of members whose earliest completion line so far references an existing results file."""
    by_member = _fitness_table(spark, output_dir).read().groupBy("member_id")
    earliest = by_member.agg(
        min_by(struct("results_path", "fitness"), "done_line").alias("entry")
    )
    return earliest.select("member_id", "entry.*").filter(col("fitness").isNotNull())


def follow_losses(
    spark: SparkSession, arrivals: Arrivals, output_dir: str
) -> StreamingQuery:
    """Maintain each training run's latest loss, best step and steps without improvement as loss records arrive."""
    segment = floor(col("step_no") / STEPS_PER_SEGMENT).alias("stretch")
    record = struct(
        "step_no", finite_or_null("test_loss").alias("test_loss"), "logged_at"
    )
    states = arrivals.read(spark, "loss_history").groupBy("training_id", segment)
    states = states.agg(collect_set(record).alias("records"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        segment_key = struct("training_id", "stretch").alias("training_id")
        status = stopping.training_status(
            checkpoint_dataframe(batch_df).select(segment_key, inline("records"))
        )
        _status_table(spark, output_dir).upsert(
            status.select("training_id.*", *status.columns[1:]), number=batch_id
        )

    return arrivals.start(
        states.writeStream.outputMode("update").foreachBatch(upsert_batch),
        output_dir,
        "training_status",
    )


def _status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output_dir}/training_status",
        _STATUS_SCHEMA,
        ["training_id", "stretch"],
    )


def read_training_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the status of each training run, aggregated across its segments."""
    later_segments = (
        Window.partitionBy("training_id")
        .orderBy(desc("stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    steps_since_best = col("steps_since_best") + zeroifnull(
        F.sum("n_steps").over(later_segments)
    )
    best = when(
        col("best_loss").isNotNull(),
        struct("best_loss", "best_step", steps_since_best.alias("steps_since_best")),
    )
    segments = _status_table(spark, output_dir).read().withColumn("best", best)
    merged = segments.groupBy("training_id").agg(
        F.sum("n_steps").alias("n_steps"),
        F.max("last_step").alias("last_step"),
        max_by("last_loss", "stretch").alias("last_loss"),
        F.min("best").alias("best"),
    )
    return merged.select("training_id", "n_steps", "last_step", "last_loss", "best.*")
