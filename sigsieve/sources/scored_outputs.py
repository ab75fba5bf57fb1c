"""Scored event tables that are built incrementally across runs, either by tree or by model."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    percentile_approx,
)

from sigsieve.functions.numeric import quoted
from sigsieve.models.classifier import Classifier
from sigsieve.operators.application import (
    TREE_KEY,
    scored_trees,
    filter_unscored_trees,
    with_scores,
)
from sigsieve.runtime import checkpoint_dataframe, run_concurrently
from sigsieve.sources import buckets, files
from sigsieve.sources.commits import CommitLog
from sigsieve.sources.event_files import EventFiles, make_tree_sink
from sigsieve.sources.tables import require_columns

log = logging.getLogger(__name__)

BYTES_PER_BUCKET = 256 << 20
_TREE_SCHEMA = "file_id bigint, tree_name string"


@dataclass(frozen=True)
class ResumableScoring:
    """Scores the events of `trees` with one model, writing the output in batches of whole trees.

    Each batch commits its events atomically with the list of its trees. An interruption therefore loses at most one
    batch and leaves no partial trees, and the next run can find the remaining work without reading any scored events.
    """

    commits: CommitLog
    source: EventFiles
    trees: DataFrame
    model: Classifier

    def events(self) -> DataFrame:
        scored = with_scores(
            self.source.events().drop("_file_path", *self.model.score_columns),
            self.model,
        )
        return self.commits.read(scored.schema, "events")

    def summary(self) -> DataFrame:
        """Return the row count, distinct event count and sum of signal scores for each written tree."""
        return (
            self.events()
            .groupBy(*TREE_KEY)
            .agg(
                count("*").alias("n_rows"),
                count_distinct("row_id").alias("n_distinct"),
                F.sum(quoted(self.model.score_columns[0])).alias("sum_score"),
            )
        )

    def run(self, n_instalments: int, stop_after: int | None = None) -> None:
        """Score the pending trees. Progress of previous runs is determined solely from their commits.

        Batches are `file_id` ranges, so each reads only its own files. `stop_after` limits the number of batches run.
        """
        committed = self.commits.read(_TREE_SCHEMA, "trees")
        pending = self.trees.select(*TREE_KEY).join(committed, TREE_KEY, "left_anti")
        pending = checkpoint_dataframe(
            filter_unscored_trees(pending, self.source.events(), self.model.prefix)
        )
        # The min and max are exact; the split points can be approximate because they only balance the batches.
        quantiles = [i / n_instalments for i in range(n_instalments)]
        bounds = pending.agg(
            F.min("file_id"), F.max("file_id"), percentile_approx("file_id", quantiles)
        )
        min_id, max_id, split_points = bounds.first()
        if min_id is None:
            return
        ranges = list(pairwise(sorted({min_id - 1, *split_points[1:], max_id})))[
            :stop_after
        ]
        for lower, upper in ranges:
            in_range = (col("file_id") > lower) & (col("file_id") <= upper)
            self._commit(pending.filter(in_range))
            log.info("scored files %d to %d", lower + 1, upper)

    def _commit(self, trees: DataFrame) -> None:
        score_fn = partial(scored_trees, model=self.model, trees=trees)
        with self.commits.commit() as commit_dir:
            run_concurrently(
                self.commits.spark,
                lambda: self.source.copy(
                    make_tree_sink(f"{commit_dir}/events"), score_fn, trees
                ),
                lambda: trees.write.parquet(f"{commit_dir}/trees"),
            )


@dataclass(frozen=True)
class ScoredTable:
    """An event table that gains a set of score columns for each model applied.

    The first commit holds the events; each later commit holds only the keys and scores from applying one model. All
    commits are bucketed identically by `row_id`, so reading the table joins them without a shuffle.
    """

    commits: CommitLog

    @classmethod
    def open(
        cls, commits: CommitLog, source_factory: Callable[[], EventFiles]
    ) -> ScoredTable:
        """Open the table in `commits`, initializing it with the source's uncorrupted events if it doesn't exist."""
        if not commits.folders():
            spark, source = commits.spark, source_factory()
            n_buckets = math.ceil(
                files.get_content_summary(spark, source.folder)["bytes"]
                / BYTES_PER_BUCKET
            )
            n_buckets = min(
                max(n_buckets, spark.sparkContext.defaultParallelism),
                buckets.MAX_BUCKETS,
            )
            with commits.commit(snapshot=True) as commit_dir:
                source.copy(
                    lambda parts, mode: buckets.write_bucketed(
                        parts, f"{commit_dir}/rows", n_buckets, mode
                    )
                )
        return cls(commits)

    def events(self) -> DataFrame:
        """Return the events joined with all their scores. Existing non-null values take precedence."""
        return reduce(_join_scores, map(self._rows, self.commits.folders()))

    def added_columns(self) -> DataFrame:
        """Return the names of the score columns populated so far for each tree."""
        paths = [
            f"{commit_dir}/added_columns" for commit_dir in self.commits.folders()[1:]
        ]
        return self.commits.spark.read.schema(
            f"{_TREE_SCHEMA}, column_name string"
        ).parquet(*paths)

    def apply(self, model: Classifier, trees: DataFrame) -> bool:
        """Score the `trees` that have no column with the model's prefix yet. Return False if there are none."""
        spark = self.commits.spark
        base_dir = self.commits.folders()[0]
        events = require_columns(self._rows(base_dir), model.needed_columns)
        scored = self.added_columns().filter(col("column_name").contains(model.prefix))
        pending = checkpoint_dataframe(
            filter_unscored_trees(
                trees.select(*TREE_KEY).join(scored, TREE_KEY, "left_anti"),
                events,
                model.prefix,
            )
        )
        if pending.isEmpty() or events.isEmpty():
            return False
        columns = [buckets.BUCKET_KEY, *map(quoted, model.score_columns)]
        scores = (
            part.select(*columns) for part in scored_trees(events, model, pending)
        )
        added_columns = pending.withColumn(
            "column_name", explode(lit(model.score_columns))
        )
        with self.commits.commit() as commit_dir:
            run_concurrently(
                spark,
                lambda: buckets.write_bucketed(
                    scores,
                    f"{commit_dir}/rows",
                    buckets.bucket_count(spark, f"{base_dir}/rows"),
                ),
                lambda: added_columns.write.parquet(f"{commit_dir}/added_columns"),
            )
        return True

    def _rows(self, commit_dir: str) -> DataFrame:
        return buckets.read_bucketed(self.commits.spark, f"{commit_dir}/rows")


def _join_scores(events: DataFrame, scores: DataFrame) -> DataFrame:
    columns = {name: events[quoted(name)] for name in events.columns}
    for name in scores.columns[1:]:
        columns[name] = (
            coalesce(columns[name], scores[quoted(name)])
            if name in columns
            else scores[quoted(name)]
        )
    joined = events.join(scores.hint("merge"), buckets.BUCKET_KEY, "left")
    return joined.select(*(column.alias(name) for name, column in columns.items()))
