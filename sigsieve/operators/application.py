"""Select the ntuple trees that a model should score, and append its score columns."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    exists,
    explode,
    expr,
    inline,
    inline_outer,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from sigsieve.config import NOMINAL_TREE, require
from sigsieve.functions.numeric import quoted
from sigsieve.functions.probabilities import signal_score
from sigsieve.functions.text import split_first_csv_line, unquoted
from sigsieve.models.classifier import Classifier, ModelMetadata
from sigsieve.operators.joins import MAX_BROADCAST_ROWS, lookup_join

ALL_TREES = "all"
TREE_KEY = ["file_id", "tree_name"]
# File range boundaries come from approximate percentiles, so target a size well below the broadcast limit.
TREES_PER_RANGE = MAX_BROADCAST_ROWS // 2


def tree_filter(tree: str) -> Column:
    return lit(True) if tree == ALL_TREES else col("tree_name") == tree


def list_model_trees(
    ntuple_files: DataFrame, models: Sequence[Classifier | ModelMetadata]
) -> DataFrame:
    """Return one row per model, file and tree, using only file metadata and without reading events.

    `lacks_nominal` flags files that a net skips because they have no nominal tree. `is_scored` flags trees with a
    branch name that contains the model's prefix. Duplicate entries for a tree contribute the branches of both.
    """
    model_info = array(
        *(
            struct(lit(model.name), lit(model.kind), lit(model.prefix))
            for model in models
        )
    )
    return (
        ntuple_files.withColumn(
            "tree_names", array_distinct(array_compact("trees.tree_name"))
        )
        .withColumn("tree_name", explode("tree_names"))
        .select(
            "*",
            inline(
                model_info.cast(
                    "array<struct<model_name: string, kind: string, prefix: string>>"
                )
            ),
        )
        .select(
            "model_name",
            "prefix",
            "file_id",
            "file_path",
            "tree_name",
            "damaged",
            (
                (col("kind") == "net") & ~array_contains("tree_names", NOMINAL_TREE)
            ).alias("lacks_nominal"),
            expr("""exists(trees, entry -> entry.tree_name = tree_name
                                         AND exists(entry.added_branches, branch -> contains(branch, prefix)))
                      IS TRUE AS is_scored"""),
        )
    )


def get_scorable_tree_keys(trees: DataFrame) -> DataFrame:
    """Return the keys of the `list_model_trees` rows not flagged as `lacks_nominal`, `is_scored` or `damaged`."""
    return trees.filter("NOT (lacks_nominal OR is_scored OR damaged)").select(*TREE_KEY)


def get_scored_tree_keys(events: DataFrame, prefix: str) -> DataFrame:
    """Return the keys of the trees that have a non-null value in any column whose name contains `prefix`."""
    not_null_exprs = [
        f"{quoted(name)} IS NOT NULL" for name in events.columns if prefix in name
    ]
    return (
        events.filter(" OR ".join(not_null_exprs) or "false")
        .select(*TREE_KEY)
        .distinct()
    )


def filter_unscored_trees(
    trees: DataFrame, events: DataFrame, prefix: str
) -> DataFrame:
    """Return the rows of `trees` whose `events` have no scores under `prefix`."""
    return trees.join(get_scored_tree_keys(events, prefix), TREE_KEY, "left_anti")


def with_status(
    trees: DataFrame, entries: DataFrame, scored: DataFrame | None = None
) -> DataFrame:
    """Add `n_entries` from `entries` and a `status` ('score' or the first skip reason) to `list_model_trees` rows.

    Trees in `scored` are treated as already scored, regardless of their metadata.
    """
    trees = trees.join(entries, TREE_KEY, "left").fillna({"n_entries": 0})
    scored = trees.select(*TREE_KEY).limit(0) if scored is None else scored
    status = expr(
        """
        CASE WHEN lacks_nominal THEN 'no_nominal' WHEN n_entries = 0 THEN 'empty'
             WHEN is_scored OR holds_scores THEN 'already_scored' WHEN damaged THEN 'unreadable' ELSE 'score' END"""
    )
    flagged = trees.join(scored.withColumn("holds_scores", lit(True)), TREE_KEY, "left")
    return flagged.withColumn("status", status).drop("holds_scores")


def build_file_range_filters(trees: DataFrame, cover_all: bool = False) -> list[Column]:
    """Return one or more `file_id` range predicates that split `trees` into batches small enough to broadcast.

    The predicates are pushed down to the scan, so wide event rows are read once and never shuffled for the join. The
    ranges span the ids in `trees`, or all ids if `cover_all` is set.
    """
    n_trees, min_id, max_id = trees.agg(
        count("*"), F.min("file_id"), F.max("file_id")
    ).first()
    if not n_trees:
        return [lit(cover_all)]
    n_ranges, bounds, file_id = math.ceil(n_trees / TREES_PER_RANGE), [], col("file_id")
    if n_ranges > 1:
        quantiles = [i / n_ranges for i in range(1, n_ranges)]
        bounds = sorted(
            set(
                trees.agg(
                    percentile_approx("file_id", quantiles, 100 * n_ranges)
                ).first()[0]
            )
        )
    in_span = lit(True) if cover_all else file_id.between(min_id, max_id)
    bound_filters = [lit(False), *(file_id <= bound for bound in bounds), lit(True)]
    return [
        in_span & ~up_to_lower & up_to_upper
        for up_to_lower, up_to_upper in pairwise(bound_filters)
    ]


def scored_trees(
    collisions: DataFrame,
    model: Classifier,
    trees: DataFrame,
    keep_as: str | None = None,
) -> Iterator[DataFrame]:
    """Score the collisions in `trees`, yielding one DataFrame per file range. `trees` must be distinct and unscored."""
    # If other files already have the model's score columns, these trees have them too, but all null.
    base_columns = [
        quoted(name) for name in collisions.columns if name not in model.score_columns
    ]
    for in_range in build_file_range_filters(trees):
        events = lookup_join(
            collisions.filter(in_range),
            trees.filter(in_range).select(*TREE_KEY),
            TREE_KEY,
            "row_id",
        )
        yield with_scores(events.selectExpr(*base_columns), model, keep_as)


def _class_columns(model: Classifier) -> dict[str, Column]:
    return {
        name: col("_probs")[i].cast("float")
        for i, name in enumerate(model.score_columns)
    }


def with_scores(
    events: DataFrame, model: Classifier, keep_as: str | None = None
) -> DataFrame:
    """Append one float column per class, named prefix + class name. Also supports streaming DataFrames.

    If `keep_as` is set, the full-precision probabilities are also kept in an array column of that name.
    """
    fold_case = (
        str
        if events.sparkSession.conf.get("spark.sql.caseSensitive") == "true"
        else str.lower
    )
    conflicts = [
        name
        for name in model.score_columns
        if fold_case(name) in map(fold_case, events.columns)
    ]
    require(
        not conflicts, f"the events already have the columns {', '.join(conflicts)}"
    )
    scored = events.withColumn("_probs", model.probabilities()).withColumns(
        _class_columns(model)
    )
    return (
        scored.withColumnRenamed("_probs", keep_as)
        if keep_as
        else scored.drop("_probs")
    )


def with_scores_in(
    events: DataFrame, model: Classifier, trees: DataFrame
) -> Iterator[DataFrame]:
    """Yield all events, one DataFrame per file range, with score columns populated for those that match `trees`.

    Existing scores are preserved.
    """
    merged_scores = {
        name: coalesce(quoted(name), score) if name in events.columns else score
        for name, score in _class_columns(model).items()
    }
    columns = {name: col(quoted(name)) for name in events.columns} | merged_scores
    probs = model.probabilities(when(col("_due"), model.standardised()))
    for in_range in build_file_range_filters(trees, cover_all=True):
        trees_to_score = trees.filter(in_range).withColumn("_due", lit(True))
        flagged = lookup_join(
            events.filter(in_range), trees_to_score, trees.columns, "row_id", "left"
        )
        yield flagged.withColumn("_probs", probs).select(
            *(column.alias(name) for name, column in columns.items())
        )


def data_file_status(checked_files: DataFrame, model: Classifier) -> DataFrame:
    """Return a status per data file and tree from file metadata alone: 'scored' if eligible, else the skip reason.

    An unreadable or empty file lists no trees, and produces one row with null `file_id` and `tree_name`.
    """
    is_scored = exists("column_names", lambda name: name.contains(model.prefix)).alias(
        "is_scored"
    )
    trees = checked_files.select(
        "file_path", "status", "n_rows", is_scored, inline_outer("trees")
    )
    nominal = (
        trees.filter(tree_filter(NOMINAL_TREE))
        .select("file_id", lit(True).alias("has_nominal"))
        .distinct()
    )
    status = expr(
        """
        CASE WHEN status = 'unreadable' THEN status WHEN n_rows = 0 THEN 'empty'
             WHEN has_nominal IS NULL THEN 'no_nominal' WHEN is_scored THEN 'already_scored' ELSE 'scored' END"""
    )
    return trees.join(nominal, "file_id", "left").select(
        "file_path", *TREE_KEY, status.alias("status")
    )


def unprefixed_score_columns(model: Classifier) -> list[Column]:
    """Return the model's score columns aliased without its prefix, e.g. `score_signal`."""
    return [
        col(quoted(model.prefix + name)).alias(f"score_{name.lower()}")
        for name in model.class_names
    ]


def parse_file_lists(file_lists: DataFrame) -> DataFrame:
    """Parse the first line of each `csv_text` into distinct (`list_id`, `file_path`) rows, dropping empty paths."""
    fields = file_lists.select(
        "list_id", explode(split_first_csv_line(col("csv_text"))).alias("field")
    )
    return (
        fields.select("list_id", unquoted(col("field")).alias("file_path"))
        .filter("file_path != ''")
        .distinct()
    )


def summarize_file_outcomes(
    ntuple_files: DataFrame, status: DataFrame, scored: DataFrame
) -> DataFrame:
    """Return the highest-priority tree `status`, scored event count and mean score for each `file_path`."""
    status_priority = lit(
        ["score", "unreadable", "already_scored", "no_nominal", "empty"]
    )
    rank = array_position(status_priority, coalesce("status", lit("empty"))).cast("int")
    sums = scored.groupBy(*TREE_KEY).agg(
        count("*").alias("n"), F.sum(signal_score(col("probs"))).alias("total")
    )
    trees = status.select(*TREE_KEY, "status").join(sums, TREE_KEY, "left")
    return (
        ntuple_files.join(trees, "file_id", "left")
        .groupBy("file_path")
        .agg(
            element_at(status_priority, F.min(rank)).alias("status"),
            F.sum("n").alias("n_scored"),
            try_divide(F.sum("total"), F.sum("n")).alias("mean_score"),
        )
        .replace("score", "scored", "status")
    )
