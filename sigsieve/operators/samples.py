"""Sample selection from the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from sigsieve.config import Config
from sigsieve.functions.conditions import parse_mass_condition
from sigsieve.functions.names import sample_level, parse_sample_masses

# The registry is maintained manually; this limit keeps it small enough to push down as a scan filter.
MAX_SAMPLES = 10_000
SAMPLE_COLUMNS = ("sample_name", "nominal_tree", "label")


def select_signal_samples(
    registry: DataFrame, condition: str | None = None
) -> DataFrame:
    """Return the signal samples with parsable masses that satisfy `condition`, adding `level`, `m1`, `m2` and `dm`."""
    sample_name = col("sample_name")
    return (
        registry.filter(col("kind") == "signal")
        .withColumns(
            {"level": sample_level(sample_name), **parse_sample_masses(sample_name)}
        )
        .filter(col("dm").isNotNull() & parse_mass_condition(condition))
    )


def label_as_signal(samples: DataFrame) -> DataFrame:
    return samples.withColumn("label", lit(0)).select(*SAMPLE_COLUMNS)


def select_signal_samples_by_name(
    registry: DataFrame, sample_names: Sequence[str]
) -> DataFrame:
    """Return the registered samples in `sample_names`, overriding their registry label with 0 (signal)."""
    return label_as_signal(registry.filter(col("sample_name").isin(list(sample_names))))


def select_background_samples(registry: DataFrame, config: Config) -> DataFrame:
    return registry.filter(col("label").between(1, len(config.class_names) - 1)).select(
        *SAMPLE_COLUMNS
    )


def select_training_samples(registry: DataFrame, config: Config) -> DataFrame:
    """Return the labelled samples or, if `config` selects signal by level or mass, that signal plus the backgrounds."""
    if config.signal_level == "reco" and config.signal_condition is None:
        return registry.filter(
            col("label").between(0, len(config.class_names) - 1)
        ).select(*SAMPLE_COLUMNS)
    signal = select_signal_samples(registry, config.signal_condition).filter(
        col("level") == config.signal_level
    )
    return label_as_signal(signal).unionByName(
        select_background_samples(registry, config)
    )
