"""Jobs that transform raw event files into training tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array, coalesce, col, explode, lit, row_number, when

from sigsieve.config import DEFAULT_CONFIG, SEED, BTAG_QUANTILE_FEATURES, Config
from sigsieve.functions.conditions import InvalidCondition, selection
from sigsieve.functions.names import parse_sample_masses
from sigsieve.operators import splitting
from sigsieve.operators.events import (
    DELTA_PHI_COLUMNS,
    is_nominal,
    with_delta_phis,
    yields_by_region,
)
from sigsieve.operators.histograms import add_group_placeholders
from sigsieve.operators.samples import select_signal_samples
from sigsieve.operators.scaling import (
    feature_moments,
    merge_moments,
    build_scaler_table,
)
from sigsieve.operators.weights import class_counts, with_training_weights
from sigsieve.runtime import resolve_output_dir
from sigsieve.sources.datasets import DatasetStore, fit_configured_scaler
from sigsieve.sources.event_files import EventFiles, write_by_tree
from sigsieve.sources.events import (
    EventSelection,
    collect_samples,
    read_events,
    read_regions,
    read_single_samples,
)
from sigsieve.sources.model_store import load_model_scaler
from sigsieve.sources.runs import RunFolder
from sigsieve.sources.tables import read_event_table, read_table, table_path

log = logging.getLogger(__name__)

MINI_DATASET_ENTRIES = 10_000
UNTAGGED_PADDED_CONFIG = Config(
    drop_variables=BTAG_QUANTILE_FEATURES,
    constant_variables=("constant_1", "constant_2"),
)


def prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Build a labelled, weighted, standardised table and its scaler from the raw events in `config.region`."""
    dataset = DatasetStore.within(spark, data_dir, output_dir).prepared(config)
    return dataset.events.select(
        "row_id", "sample_name", "label", "features", "factors", "weight"
    )


def prepare_mini_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    entry_limit: int = MINI_DATASET_ENTRIES,
) -> DataFrame:
    """Prepare a small trial dataset from the first entries of each sample. The limit applies before the selection."""
    dataset = DatasetStore.within(spark, data_dir, output_dir).prepared(
        replace(config, entry_limit=entry_limit)
    )
    return dataset.events.select(
        "row_id", "sample_name", "entry_no", "label", "features", "weight"
    )


def prepare_truth_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = DEFAULT_CONFIG,
    condition: str = "dm >= 150 and m1 <= 550",
) -> DataFrame:
    """Prepare a dataset that uses the truth-level samples whose masses satisfy `condition` as signal."""
    config = replace(config, signal_level="truth", signal_condition=condition)
    events = DatasetStore.within(spark, data_dir, output_dir).prepared(config).events
    masses = parse_sample_masses(when(col("label") == 0, col("sample_name")))
    return events.withColumns(masses).select(
        "row_id", "sample_name", "label", "m1", "m2", "features", "weight"
    )


def prepare_single_samples(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    model: str = "bdt_main",
) -> DataFrame:
    """Load the configured signal samples for evaluation, standardised with the model's scaler instead of refitting."""
    features = load_model_scaler(spark, data_dir, model).features().alias("features")
    return read_single_samples(spark, data_dir, config).select(
        "row_id", "sample_name", "label", features, "weight"
    )


def build_split_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = UNTAGGED_PADDED_CONFIG,
    train_share: float = splitting.TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write the training columns and normalised weights with an exact random split, or reuse the existing output."""
    return (
        DatasetStore.within(spark, data_dir, output_dir)
        .matrices(config, train_share, seed)
        .events
    )


def derive_delta_phis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of `jet_events` with six added columns for the delta phi between missing momentum and the jets."""
    events = with_delta_phis(
        read_event_table(spark, data_dir, name="jet_events", every_column=True)
    )
    output_df = write_by_tree(
        events, table_path(resolve_output_dir(spark, output_dir), "jet_events")
    )
    return output_df.select("event_id", "tree_name", *DELTA_PHI_COLUMNS)


def salvage_event_files(
    spark: SparkSession,
    files_dir: str,
    output_dir: str | None = None,
    new_data_dir: str | None = None,
) -> DataFrame:
    """Validate a directory of event files, record the corrupt ones as problem files, and return each file's status.

    If `new_data_dir` is set, the events from the valid files are written to its `collisions` table.
    """

    def write_collisions(dfs: Iterable[DataFrame], mode: str) -> DataFrame:
        events = reduce(DataFrame.unionByName, dfs)
        path = table_path(new_data_dir, "collisions")
        events.write.parquet(path, mode)
        return spark.read.schema(events.schema).parquet(path)

    run = RunFolder.create(spark, output_dir, "inspections")
    source = EventFiles(spark, files_dir, run.output_dir)
    if new_data_dir:
        source.copy(write_collisions)
    else:
        source.check()
    return run.store("checked_files", source.files()).select(
        "file_path", "status", "n_rows", "n_trees"
    )


def region_yields(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute event counts and expected yields per sample and region. Invalid selections are logged and skipped."""
    columns = config.features + config.factors
    regions = {}
    for name, condition in read_regions(spark, data_dir).items():
        try:
            regions[name] = selection(condition, columns)
        except InvalidCondition as error:
            log.warning("region %r is left out: %s", name, error)
    registry = read_table(spark, data_dir, "sample_registry")
    base_selection = EventSelection(
        config, collect_samples(registry), selection_text=None
    )
    return yields_by_region(
        base_selection.apply(read_event_table(spark, data_dir, columns)),
        registry,
        regions,
    )


def signal_mass_selection(
    spark: SparkSession,
    data_dir: str,
    condition: str = "(dm <= 200 and m1 >= 300) or m2 == 0",
) -> DataFrame:
    """List the signal samples whose masses satisfy `condition`, with their registry order and nominal entry counts."""
    samples = select_signal_samples(
        read_table(spark, data_dir, "sample_registry"), condition
    )
    entries = read_table(spark, data_dir, "collisions").filter(
        is_nominal(collect_samples(samples))
    )
    rank = row_number().over(
        Window.partitionBy("level").orderBy("sample_no", "sample_name")
    )
    return samples.join(
        entries.groupBy("sample_name").count(), "sample_name", "left"
    ).select(
        "sample_name",
        "level",
        "m1",
        "m2",
        "dm",
        rank.alias("place"),
        coalesce("count", lit(0)).alias("n_entries"),
    )


def scaler_statistics(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Fit the scaler on all events and on the train split only, to show the data leakage from the test split."""
    split_moments = feature_moments(
        read_events(spark, data_dir, config), config.features, ["split"]
    )
    moments = split_moments.withColumn(
        "fit_on", explode(array(lit("all"), "split"))
    ).filter("fit_on != 'test'")
    moments = add_group_placeholders(
        moments, fit_on=["all", "train"], feature_no=range(len(config.features))
    )
    return build_scaler_table(
        merge_moments(moments, ["fit_on"]), config.features, ["fit_on"]
    )


def class_counts_and_reweights(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Count train and test events per class, and compute the weights that balance the classes."""
    return class_counts(read_events(spark, data_dir, config), len(config.class_names))


def balanced_training_weights(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each event's normalised weight, and a balanced weight that equalises the signal and background totals."""
    events = with_training_weights(read_events(spark, data_dir, config))
    return events.select(
        "row_id", "label", "split", "weight", "unit_weight", "balanced_weight"
    )


def assign_batches(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign each split's events to batches of the configured size."""
    events = read_events(spark, data_dir, config).select("row_id", "split")
    batched = splitting.with_batches(events, config.net.batch_size, seed)
    return batched.selectExpr("row_id", "split", "size AS n_split", "place", "batch_no")


def quick_look_subset(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    n_events: int = 100_000,
    seed: int = SEED,
) -> DataFrame:
    """Randomly sample at most `n_events` events from each split, in single precision, for exploratory analysis."""
    events = read_events(spark, data_dir, config)
    features = (
        fit_configured_scaler(events, config, config.features)
        .features()
        .cast("array<float>")
    )
    events = events.select(
        "row_id",
        "split",
        col("label").cast("bigint"),
        features.alias("features"),
        col("weight").cast("float"),
    )
    return splitting.sample_per_split(events, n_events, seed).select(*events.columns)


def stable_approximate_split(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    train_share: float = splitting.TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Assign events to a random train/test split that stays stable when more files are added."""
    split = splitting.stable_split(train_share, seed).alias("split")
    return read_events(spark, data_dir, config).select(
        "row_id", "sample_name", "label", split
    )
