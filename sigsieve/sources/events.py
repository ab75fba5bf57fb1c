"""Read the events for an analysis by combining the collisions, sample registry and selection region tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from sigsieve.config import DEFAULT_CONFIG, Config, require
from sigsieve.functions.conditions import (
    InvalidCondition,
    find_referenced_columns,
    selection,
)
from sigsieve.functions.numeric import all_finite, quoted
from sigsieve.operators.events import (
    Sample,
    is_selected,
    with_label_weight_split,
    filter_valid_scores,
)
from sigsieve.operators.samples import (
    MAX_SAMPLES,
    SAMPLE_COLUMNS,
    select_signal_samples_by_name,
    select_training_samples,
)
from sigsieve.runtime import collect_bounded, run_concurrently
from sigsieve.sources.tables import read_event_table, read_table

MAX_REGIONS = 1_000


def read_regions(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """Return a mapping from region name to selection text."""
    return dict(
        collect_bounded(
            read_table(spark, data_dir, "selection_regions"), MAX_REGIONS, "regions"
        )
    )


def collect_samples(samples: DataFrame) -> list[Sample]:
    """Collect the samples, deduplicated and sorted by name. Signal takes precedence over background for duplicates."""
    rows = collect_bounded(samples.select(*SAMPLE_COLUMNS), MAX_SAMPLES, "samples")
    samples_by_name = {
        row.sample_name: Sample(*row)
        for row in sorted(rows, key=lambda row: row.label == 0)
    }
    return [samples_by_name[name] for name in sorted(samples_by_name)]


@dataclass(frozen=True)
class EventSelection:
    """A job's event filter, resolved from the lookup tables without scanning the events."""

    config: Config
    samples: list[Sample]
    selection_text: str | None

    @classmethod
    def resolve(
        cls,
        spark: SparkSession,
        data_dir: str,
        config: Config,
        samples: DataFrame | None = None,
    ) -> EventSelection:
        """Look up the configured region and collect `samples`, which defaults to the configured training samples."""
        if samples is None:
            samples = select_training_samples(
                read_table(spark, data_dir, "sample_registry"), config
            )
        regions, selected_samples = run_concurrently(
            spark,
            lambda: read_regions(spark, data_dir),
            lambda: collect_samples(samples),
        )
        require(
            config.region in regions,
            f"unknown region {config.region!r}; there are {', '.join(sorted(regions))}",
        )
        return cls(config, selected_samples, regions[config.region])

    def condition(self, collisions: DataFrame, all_trees: bool = False) -> Column:
        """Return the filter predicate. The region may reference any floating-point column, configured or not."""
        float_columns = [
            name for name, dtype in collisions.dtypes if dtype in ("double", "float")
        ]
        try:
            region_filter = selection(
                self.selection_text,
                [*float_columns, *self.config.features, *self.config.factors],
            )
        except InvalidCondition as error:
            raise InvalidCondition(f"region {self.config.region!r}: {error}") from error
        if self.config.keep_incomplete:
            region_filter &= all_finite(
                map(
                    quoted,
                    find_referenced_columns(self.selection_text, self.config.features),
                )
            )
        return is_selected(self.samples, region_filter, self.config, all_trees)

    def apply(self, collisions: DataFrame, all_trees: bool = False) -> DataFrame:
        """Filter to the selected events and add `label`, `weight` and `split`."""
        return with_label_weight_split(
            collisions.filter(self.condition(collisions, all_trees)),
            self.samples,
            self.config,
        )


def read_events(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULT_CONFIG,
    samples: DataFrame | None = None,
    needed: Iterable[str] = (),
) -> DataFrame:
    """Read the complete nominal collisions in the configured region, with `label`, `weight` and `split`."""
    event_selection, collisions = run_concurrently(
        spark,
        lambda: EventSelection.resolve(spark, data_dir, config, samples),
        lambda: read_event_table(
            spark, data_dir, [*config.features, *config.factors, *needed]
        ),
    )
    return event_selection.apply(collisions)


def read_single_samples(
    spark: SparkSession, data_dir: str, config: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Read the events of the signal samples in `config.single_samples`, which are reported individually."""
    samples = select_signal_samples_by_name(
        read_table(spark, data_dir, "sample_registry"), config.single_samples
    )
    return read_events(spark, data_dir, config, samples)


def read_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Read the valid events scored by previous runs for the given splits, with `weight`."""
    scored = read_table(spark, data_dir, "scored_events")
    return filter_valid_scores(scored.filter(scored["split"].isin(*splits)))
