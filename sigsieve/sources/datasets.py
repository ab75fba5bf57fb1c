"""Cached datasets of selected, standardised and shuffled events, stored with their scaler and reused while valid."""

from __future__ import annotations

import hashlib
import json
import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat
from pyspark.sql.types import StructType

from sigsieve.config import DEFAULT_CONFIG, SEED, Config
from sigsieve.functions.numeric import double_array, quoted
from sigsieve.operators.scaling import Scaler, fit_scaler
from sigsieve.operators.splitting import TRAIN_SHARE, shuffle_events, with_exact_split
from sigsieve.operators.weights import with_training_weights
from sigsieve.runtime import run_concurrently, resolve_output_dir
from sigsieve.sources import files
from sigsieve.sources.commits import CommitLog
from sigsieve.sources.events import EventSelection
from sigsieve.sources.model_store import load_scaler, save_scaler
from sigsieve.sources.tables import read_event_table, table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """Events with a `features` array column that holds the standardised inputs in the scaler's feature order."""

    events: DataFrame
    scaler: Scaler
    folder: str | None = None
    reused: bool = False

    @classmethod
    def standardise(cls, events: DataFrame, scaler: Scaler) -> Dataset:
        return cls(events.withColumn("features", scaler.features()), scaler)

    def restricted_to(self, names: Sequence[str]) -> Dataset:
        if tuple(names) == self.scaler.names:
            return self
        features = double_array(
            f"features[{self.scaler.names.index(name)}]" for name in names
        )
        return Dataset(
            self.events.withColumn("features", features),
            self.scaler.select(names),
            self.folder,
            self.reused,
        )


def fit_configured_scaler(
    events: DataFrame, config: Config, names: Sequence[str]
) -> Scaler:
    if not config.scale_inputs:
        return Scaler.identity(names)
    return fit_scaler(
        events.filter("split = 'train'") if config.scale_on_train else events, names
    )


@dataclass(frozen=True)
class DatasetStore:
    """A cache under `root` for datasets built from the tables in `data_dir`.

    Each dataset is keyed by a hash of every setting that determines its rows, so a different region, selection text,
    sample list, column list or limit never hits the same entry. An entry is rebuilt if it was never committed, if any
    of its files or the source files has since been modified, added or removed, or if its footer row count has changed.
    """

    spark: SparkSession
    data_dir: str
    root: str
    _one_at_a_time: threading.Lock = field(default_factory=threading.Lock, repr=False)

    @classmethod
    def within(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> DatasetStore:
        """Return the store shared by all jobs that use this output directory."""
        return cls(spark, data_dir, f"{resolve_output_dir(spark, output_dir)}/datasets")

    def prepared(self, config: Config = DEFAULT_CONFIG) -> Dataset:
        """Return all configured features with label, factors and weight, in random order and partitioned by split."""

        def build(events: DataFrame) -> Dataset:
            scaler = fit_configured_scaler(events, config, config.features)
            prepared = events.select(
                "row_id",
                "sample_name",
                "entry_no",
                "label",
                "split",
                "weight",
                scaler.features().alias("features"),
                double_array(map(quoted, config.factors)).alias("factors"),
            )
            return Dataset(shuffle_events(prepared, "split"), scaler)

        name = "-".join(
            [
                "prepared",
                config.signal_level,
                "full" if config.entry_limit is None else "mini",
            ]
        )
        with self._one_at_a_time:
            return self._serve(name, config, {"feature_names": config.features}, build)

    def matrices(
        self,
        config: Config = DEFAULT_CONFIG,
        train_share: float = TRAIN_SHARE,
        seed: int = SEED,
    ) -> Dataset:
        """Return training inputs, then constant variables, with `train_weight`, partitioned by an exact random split."""

        def build(events: DataFrame) -> Dataset:
            events = with_exact_split(events, train_share, seed)
            scaler = fit_configured_scaler(events, config, config.inputs)
            padded = concat(
                scaler.features(), double_array("0" for _ in config.constant_variables)
            )
            train_weight = col(
                "balanced_weight" if config.balance_weights else "unit_weight"
            )
            matrices = with_training_weights(events).select(
                "row_id",
                "label",
                "split",
                padded.alias("features"),
                "weight",
                train_weight.alias("train_weight"),
            )
            return Dataset(matrices, scaler)

        extra_params = {
            "feature_names": config.inputs + config.constant_variables,
            "n_constants": len(config.constant_variables),
            "balance_weights": config.balance_weights,
            "train_share": train_share,
            "seed": seed,
        }
        with self._one_at_a_time:
            return self._serve("matrices", config, extra_params, build)

    def _serve(
        self,
        name: str,
        config: Config,
        extra_params: dict,
        build: Callable[[DataFrame], Dataset],
    ) -> Dataset:
        source = table_path(self.data_dir, "collisions")
        selection = EventSelection.resolve(self.spark, self.data_dir, config)
        build_params = {
            "source": source,
            "samples": selection.samples,
            "region": config.region,
            "selection": selection.selection_text,
            "keep_incomplete": config.keep_incomplete,
            "entry_limit": config.entry_limit,
            "features": config.features,
            "factors": config.factors,
            "train_share": config.train_share,
            "scale_inputs": config.scale_inputs,
            "scale_on_train": config.scale_on_train,
            **extra_params,
        }
        cache_key = hashlib.sha256(
            json.dumps(build_params, sort_keys=True).encode()
        ).hexdigest()[:16]
        commit_log = CommitLog(self.spark, f"{self.root}/{name}-{cache_key}")
        source_fingerprint = files.fingerprint(self.spark, source)

        for folder in commit_log.folders():
            if manifest := self._sound_manifest(folder, source_fingerprint):
                events = self._read(folder, StructType.fromJson(manifest["schema"]))
                return Dataset(
                    events, load_scaler(self.spark, folder), folder, reused=True
                )
            log.warning(
                "the dataset in %s is damaged or out of date; building it again", folder
            )

        dataset = build(
            selection.apply(
                read_event_table(
                    self.spark, self.data_dir, config.features + config.factors
                )
            )
        )
        with commit_log.commit(snapshot=True) as folder:
            dataset.events.write.partitionBy("split").parquet(
                table_path(folder, "events")
            )
            save_scaler(self.spark, folder, dataset.scaler)
            manifest = {
                "recipe": build_params,
                "schema": dataset.events.schema.jsonValue(),
                "source_fingerprint": source_fingerprint,
                "fingerprints": self._fingerprints(folder),
            }
            files.write_text(
                self.spark, f"{folder}/manifest.json", json.dumps(manifest, indent=2)
            )
        return Dataset(
            self._read(folder, dataset.events.schema), dataset.scaler, folder
        )

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(table_path(folder, "events"))
            .select(*schema.fieldNames())
        )

    def _fingerprints(self, folder: str) -> list:
        """Return the events and scaler fingerprints, and the event count that executors read from the Parquet footers."""
        events_path = table_path(folder, "events")
        scaler_path = table_path(folder, "scaler")
        footer_reader = self.spark.read.schema("row_id bigint").option(
            "ignoreCorruptFiles", True
        )
        return run_concurrently(
            self.spark,
            lambda: files.fingerprint(self.spark, events_path),
            lambda: files.fingerprint(self.spark, scaler_path),
            lambda: files.exists(self.spark, events_path)
            and footer_reader.parquet(events_path).count(),
        )

    def _sound_manifest(
        self, folder: str, source_fingerprint: dict | None
    ) -> dict | None:
        try:
            manifest = json.loads(
                files.read_text(self.spark, f"{folder}/manifest.json")
            )
        except (OSError, ValueError):
            return None
        is_current = source_fingerprint in (None, manifest.get("source_fingerprint"))
        return (
            manifest
            if is_current and manifest.get("fingerprints") == self._fingerprints(folder)
            else None
        )
