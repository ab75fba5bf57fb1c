"""Batch scoring of event files.

`model` is the name of a model stored in the data directory, or the path of a run directory. Input files are never
modified: scored events are written to the output directory with the union of the input files' columns. Unreadable files
are appended to the output directory's `problem_files` and skipped; the remaining files are still scored.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    lit,
    sequence,
    size,
    transform,
)
from pyspark.sql.types import DataType

from sigsieve.config import DEFAULT_CONFIG, NOMINAL_TREE, SEED, BTAG_QUANTILE_FEATURES
from sigsieve.functions.draws import uniform
from sigsieve.functions.numeric import quoted
from sigsieve.functions.probabilities import argmax_label, signal_score
from sigsieve.models.classifier import Classifier, Predictor
from sigsieve.models.custom import UserModel
from sigsieve.operators import application
from sigsieve.operators.application import ALL_TREES, TREE_KEY, tree_filter
from sigsieve.operators.joins import lookup_join
from sigsieve.runtime import checkpoint_dataframe, run_concurrently, resolve_output_dir
from sigsieve.session import case_sensitive_session, small_files_session
from sigsieve.sources import files
from sigsieve.sources.commits import CommitLog
from sigsieve.sources.event_files import (
    EventFiles,
    append_problem_files,
    make_tree_sink,
)
from sigsieve.sources.logs import read_file_lists
from sigsieve.sources.model_store import (
    list_models,
    load_model,
    read_parameters,
    require_parts,
)
from sigsieve.sources.runs import RunFolder
from sigsieve.sources.scored_outputs import ResumableScoring, ScoredTable
from sigsieve.sources.tables import (
    SCHEMAS,
    read_event_table,
    read_table,
    require_columns,
    create_literal_table,
    table_path,
)

log = logging.getLogger(__name__)

# The highest b-tag quantile.
PINNED_GRADE = 5.0


def _read_listed_trees(
    spark: SparkSession, data_dir: str, model: Classifier
) -> DataFrame:
    return application.list_model_trees(
        read_table(spark, data_dir, "ntuple_files"), [model]
    )


def _open_collision_files(
    spark: SparkSession,
    data_dir: str,
    needed: Iterable[str],
    output_dir: str,
    file_ids: DataFrame | None = None,
) -> EventFiles:
    """Open the data files of the collisions table, optionally only those containing any of `file_ids`."""
    source = EventFiles(
        spark,
        table_path(data_dir, "collisions"),
        output_dir,
        file_ids,
        is_partitioned=True,
    )
    require_columns(source.events(), needed)
    return source


def _score_trees(
    source: EventFiles,
    model: Classifier,
    trees: DataFrame,
    tree: str,
    run: RunFolder,
    keep_as: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Score the `trees` matching `tree`, and write their status, the scored events and the problem files.

    Returns the tree status and the scored events.
    """

    def compute_status() -> DataFrame:
        scored_keys_df = application.get_scored_tree_keys(
            source.events().filter(tree_filter(tree)), model.prefix
        )
        return checkpoint_dataframe(
            application.with_status(
                trees.filter(tree_filter(tree)), source.entries(), scored_keys_df
            )
        )

    def score_events(events_df: DataFrame) -> Iterable[DataFrame]:
        return application.scored_trees(
            events_df.filter(tree_filter(tree)), model, pending_df, keep_as
        )

    def report_status() -> None:
        append_problem_files(status_df.filter("damaged"), run.output_dir)
        log.info(
            "trees by status for model %s: %s",
            model.name,
            dict(status_df.groupBy("status").count().collect()),
        )

    initial_manifest = source.manifest
    status_df = compute_status()
    pending_df = status_df.filter("status = 'score'").select(*TREE_KEY)
    sink = make_tree_sink(table_path(run.path, "scored_collisions"))
    scored_df, _ = run_concurrently(
        run.spark, partial(source.copy, sink, score_events, pending_df), report_status
    )
    # Recompute the status if corrupt files were found while scoring, since trees may now have fewer events, or none.
    return (
        run.store(
            "tree_status",
            status_df if source.manifest is initial_manifest else compute_status(),
        ),
        scored_df,
    )


def _apply_model(
    spark: SparkSession, data_dir: str, output_dir: str | None, model: str, tree: str
) -> DataFrame:
    classifier = load_model(spark, data_dir, model)
    run = RunFolder.create(spark, output_dir, "applications")
    source = _open_collision_files(
        spark, data_dir, classifier.needed_columns, run.output_dir
    )
    _, scored_df = _score_trees(
        source, classifier, _read_listed_trees(spark, data_dir, classifier), tree, run
    )
    return scored_df.select(
        "row_id", *TREE_KEY, *application.unprefixed_score_columns(classifier)
    )


def apply_boosted_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "bdt_main",
    tree: str = ALL_TREES,
) -> DataFrame:
    """Append a boosted model's class score columns to one tree, or all trees, of every file.

    Non-finite inputs follow the missing-value branches. Empty trees, already scored trees and corrupt files are skipped
    and reported in `tree_status`.
    """
    return _apply_model(spark, data_dir, output_dir, model, tree)


def apply_net_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "net_main",
    tree: str = ALL_TREES,
) -> DataFrame:
    """Append a neural network's class score columns to one tree, or all trees, of every file that has a nominal tree.

    Events with a non-finite input get null scores. Corrupt files are appended to `problem_files`.
    """
    return _apply_model(spark, data_dir, output_dir, model, tree)


def apply_listed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "bdt_untagged",
    tree: str = NOMINAL_TREE,
    csv_path: str | None = None,
) -> DataFrame:
    """Score one tree of each distinct file named in the CSV lists, and return the outcome of every list entry.

    For data files that contain no events of the listed files, only the footers are read.
    """
    classifier = load_model(spark, data_dir, model)
    run = RunFolder.create(spark, output_dir, "applications")
    entries_df = application.parse_file_lists(
        read_file_lists(spark, data_dir, csv_path)
    )
    paths_df = entries_df.select("file_path").distinct()
    listed_files_df = checkpoint_dataframe(
        read_table(spark, data_dir, "ntuple_files").join(
            paths_df, "file_path", "left_semi"
        )
    )
    source = _open_collision_files(
        spark,
        data_dir,
        classifier.needed_columns,
        run.output_dir,
        file_ids=listed_files_df,
    )
    trees_df = application.list_model_trees(listed_files_df, [classifier])
    status_df, scored_df = _score_trees(
        source, classifier, trees_df, tree, run, keep_as="probs"
    )

    outcomes_df = checkpoint_dataframe(
        application.summarize_file_outcomes(listed_files_df, status_df, scored_df)
    )
    return lookup_join(
        entries_df, outcomes_df, ["file_path"], spread_by="list_id", how="left"
    ).selectExpr(
        "list_id",
        "file_path",
        "ifnull(status, 'unknown') AS status",
        "ifnull(n_scored, 0) AS n_scored",
        "mean_score",
    )


def score_event_files(
    spark: SparkSession,
    data_dir: str,
    files_dir: str,
    output_dir: str | None = None,
    model: str = "net_main",
) -> DataFrame:
    """Score a directory of files that may have different schemas, be partly scored or be unreadable.

    Status is inferred from the files alone. Every readable event is written once with all its columns, whose names are
    case-sensitive. A tree is left unchanged if its file_id has no nominal tree, or if a column name in its file
    contains the model's prefix. Returns each file's trees with their status and, computed from the output, their row
    count, the number of populated columns outside the standard schema, and the sum of their signal scores.
    """
    classifier = load_model(spark, data_dir, model)
    case_sensitive_spark = small_files_session(case_sensitive_session(spark))
    run = RunFolder.create(
        case_sensitive_spark, resolve_output_dir(spark, output_dir), "applications"
    )
    source = EventFiles(case_sensitive_spark, files_dir, run.output_dir)
    require_columns(source.events(), classifier.needed_columns)
    status_df = checkpoint_dataframe(
        application.data_file_status(source.files(), classifier)
    )

    pending_df = status_df.filter("status = 'scored'").select(
        col("file_path").alias("_file_path"), *TREE_KEY
    )
    score_events = partial(
        application.with_scores_in, model=classifier, trees=pending_df
    )
    written_df = source.copy(
        make_tree_sink(table_path(run.path, "scored_collisions")), score_events
    )
    unreadable_df = run.store("checked_files", source.files()).filter(
        "status = 'unreadable'"
    )
    status_df = status_df.join(unreadable_df, "file_path", "left_anti")
    status_df = status_df.union(application.data_file_status(unreadable_df, classifier))

    standard_columns = DataType.fromDDL(SCHEMAS["collisions"]).fieldNames()
    non_null_counts = array(
        lit(0),
        *(
            count(quoted(name))
            for name in written_df.columns
            if name not in standard_columns
        ),
    )
    tree_stats_df = written_df.groupBy(*TREE_KEY).agg(
        count("*").alias("n_rows"),
        size(array_remove(non_null_counts, 0)).alias("n_added"),
        F.sum(quoted(classifier.score_columns[0])).alias("sum_score"),
    )
    run.store(
        "tree_status",
        status_df.join(tree_stats_df, TREE_KEY, "left").fillna(
            {"n_rows": 0, "n_added": 0}
        ),
    )
    return spark.read.parquet(table_path(run.path, "tree_status"))


def apply_with_constant_inputs(
    spark: SparkSession,
    data_dir: str,
    model: str = "bdt_main",
    variables: Sequence[str] = BTAG_QUANTILE_FEATURES,
    value: float = PINNED_GRADE,
) -> DataFrame:
    """Score all events unchanged and with `variables` fixed to `value`, to measure the model's sensitivity to them."""
    classifier = load_model(spark, data_dir, model)
    overridden_inputs = classifier.standardised(dict.fromkeys(variables, value))
    return read_event_table(spark, data_dir, classifier.needed_columns).select(
        "row_id",
        signal_score(classifier.probabilities()).cast("float").alias("score"),
        signal_score(classifier.probabilities(overridden_inputs))
        .cast("float")
        .alias("constant_score"),
    )


def apply_custom_model(
    spark: SparkSession,
    data_dir: str,
    model: str = "net_linear",
    predictor: Predictor | None = None,
) -> DataFrame:
    """Score all events with a custom function that maps a matrix of standardised inputs to a matrix of margins.

    Input names, scaler and classes come from `model`. `predictor` defaults to the model's own predictor.
    """
    classifier = load_model(spark, data_dir, model)
    probs = replace(
        classifier, predictor=predictor or classifier.predictor
    ).probabilities()
    scored_df = read_event_table(spark, data_dir, classifier.needed_columns).select(
        "row_id", probs.alias("probs")
    )
    return scored_df.withColumn("predicted", argmax_label(col("probs")))


def save_user_model(
    spark: SparkSession,
    data_dir: str,
    source_file: str,
    function: str = "margins",
    output_dir: str | None = None,
    model: str = "net_main",
    parameters_file: str | None = None,
) -> DataFrame:
    """Save the model defined in a user's source file to a new run directory, and return its path as `run_dir`.

    `function(parameters, inputs)` returns the class margins for a matrix of standardised inputs. Input names, scaler
    and classes come from `model`. Parameters are loaded from a NumPy `.npz` file if one is given, and otherwise from
    `model`'s layers as `weights_0`, `bias_0` and so on. The source is copied into the run directory, so later edits
    don't affect the saved model.
    """
    base_model = load_model(spark, data_dir, model)
    run = RunFolder.create(spark, output_dir)
    layers = enumerate(getattr(base_model.predictor, "layers", ()))
    base_parameters = {
        f"{name}_{i}": values
        for i, layer in layers
        for name, values in zip(("weights", "bias"), layer)
    }
    parameters = (
        read_parameters(spark, parameters_file) if parameters_file else base_parameters
    )
    predictor = UserModel(files.read_text(spark, source_file), function, parameters)
    config = replace(
        DEFAULT_CONFIG,
        features=base_model.needed_columns,
        class_names=base_model.class_names,
        earlier_model=model,
    )
    run.save(
        replace(base_model, name=run.name, run_dir=run.path, predictor=predictor),
        config,
    )
    return create_literal_table(spark, [(run.path,)], "run_dir string")


def score_with_runs(
    spark: SparkSession, data_dir: str, run_dirs: Sequence[str]
) -> DataFrame:
    """Score all events using only the artifacts in each of `run_dirs`. Returns `row_id`, `probs_0`, `probs_1`, etc."""
    for run_dir in run_dirs:
        require_parts(spark, run_dir, "config.json")
    models = [load_model(spark, data_dir, run_dir) for run_dir in run_dirs]
    events_df = read_event_table(
        spark, data_dir, {name for model in models for name in model.needed_columns}
    )
    return events_df.select(
        "row_id",
        *(model.probabilities().alias(f"probs_{i}") for i, model in enumerate(models)),
    )


def _build_resumable_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None, model: str
) -> ResumableScoring:
    classifier = load_model(spark, data_dir, model)
    output_dir = resolve_output_dir(spark, output_dir)
    return ResumableScoring(
        CommitLog(spark, f"{output_dir}/instalments/{classifier.prefix}"),
        _open_collision_files(spark, data_dir, classifier.needed_columns, output_dir),
        application.get_scorable_tree_keys(
            _read_listed_trees(spark, data_dir, classifier)
        ),
        classifier,
    )


def apply_in_instalments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "bdt_main",
    n_instalments: int = 10,
    stop_after: int | None = None,
) -> DataFrame:
    """Score the trees missing from the output directory in resumable batches, and summarise all trees in the output.

    `stop_after` limits this run to that many batches, so a long job can be spread over short time slots.
    """
    scoring = _build_resumable_scoring(spark, data_dir, output_dir, model)
    scoring.run(n_instalments, stop_after)
    return scoring.summary()


def apply_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "bdt_main",
) -> DataFrame:
    """Exercise restart recovery: stop scoring halfway, resume, rerun to check idempotency, and summarise the output."""
    scoring = _build_resumable_scoring(spark, data_dir, output_dir, model)
    scoring.run(n_instalments=2, stop_after=1)
    scoring.run(n_instalments=1)
    scoring.run(n_instalments=1)
    return scoring.summary()


def apply_in_turn(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str],
    output_dir: str | None = None,
) -> DataFrame:
    """Merge the score columns of each of `models` into the output directory's scored table, and return that table.

    Events are stored once, and each model adds only its own columns. Trees that a model has already scored are skipped,
    so applying a model is idempotent.
    """
    return _merge_scores(
        spark,
        data_dir,
        [load_model(spark, data_dir, model) for model in models],
        output_dir,
    )


def _merge_scores(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[Classifier],
    output_dir: str | None,
) -> DataFrame:
    required_columns = dict.fromkeys(
        name for model in models for name in model.needed_columns
    )
    output_dir = resolve_output_dir(spark, output_dir)
    commit_log = CommitLog(spark, f"{output_dir}/scored_table")
    table = ScoredTable.open(
        commit_log,
        partial(_open_collision_files, spark, data_dir, required_columns, output_dir),
    )
    for model in models:
        if not table.apply(
            model,
            application.get_scorable_tree_keys(
                _read_listed_trees(spark, data_dir, model)
            ),
        ):
            log.info("model %s has no tree left to score", model.name)
    events_df = table.events()
    missing_columns = [
        name
        for model in models
        for name in model.score_columns
        if name not in events_df.columns
    ]
    return events_df.withColumns(
        dict.fromkeys(missing_columns, lit(None).cast("float"))
    )


def append_model_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    main_model: str = "bdt_main",
    untagged_model: str = "bdt_untagged",
) -> DataFrame:
    """Return the main and untagged models' scores side by side, reapplying the main model to backfill any gaps."""
    main = load_model(spark, data_dir, main_model)
    untagged = load_model(spark, data_dir, untagged_model)
    return _merge_scores(spark, data_dir, [main, untagged, main], output_dir).select(
        "row_id",
        *TREE_KEY,
        col(quoted(main.score_columns[0])).alias("main_score"),
        col(quoted(untagged.score_columns[0])).alias("untagged_score"),
    )


def tree_apply_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report for every stored model, file and tree the column prefix, and whether it would be scored or why not."""
    trees_df = application.list_model_trees(
        read_table(spark, data_dir, "ntuple_files"), list_models(spark, data_dir)
    )
    entry_counts_df = (
        read_table(spark, data_dir, "collisions")
        .groupBy(*TREE_KEY)
        .agg(count("*").alias("n_entries"))
    )
    status_df = application.with_status(trees_df, entry_counts_df)
    return status_df.select("model_name", *TREE_KEY, "prefix", "n_entries", "status")


def score_random_inputs(
    spark: SparkSession,
    data_dir: str,
    model: str = "bdt_main",
    n_events: int = 100,
    low: float = 20.0,
    high: float = 500.0,
    seed: int = SEED,
) -> DataFrame:
    """Smoke-test a model on the executors with unstandardised uniform random inputs before scoring real files."""
    classifier = load_model(spark, data_dir, model)
    inputs = transform(
        sequence(lit(1), lit(len(classifier.input_names))),
        lambda input_no: low + (high - low) * uniform(seed, "input", "id", input_no),
    )
    events_df = spark.range(n_events).select(
        col("id").cast("int").alias("event_no"), inputs.alias("inputs")
    )
    return events_df.withColumn("probs", classifier.probabilities(col("inputs")))
