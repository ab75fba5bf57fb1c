"""Run directories: the artifacts of a training or evaluation run, including everything needed to repeat or apply it."""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sigsieve.config import Config, require
from sigsieve.functions.text import DONE_MESSAGE, LOG_SUFFIX, RESULTS_FILE
from sigsieve.models.classifier import Classifier, Predictor
from sigsieve.operators.samples import MAX_SAMPLES
from sigsieve.operators.scaling import Scaler
from sigsieve.runtime import collect_bounded, resolve_output_dir
from sigsieve.sources import files
from sigsieve.sources.model_store import save_model
from sigsieve.sources.tables import materialize_table, table_path, write_records

log = logging.getLogger(__name__)

METRICS_SCHEMA = "run_name string, step_no int, metric string, value double"
SUMMARY_SCHEMA = "run_name string, run_dir string, settings map<string, string>, results map<string, double>"


@dataclass(frozen=True)
class RunFolder:
    """The directory of a new run, at `<output_dir>/<kind>/<date>/<time>`.

    Runs with the same output directory also share `metrics.parquet`, `run_summaries.parquet` and `logs`. Each run
    writes its own file to them.
    """

    spark: SparkSession
    output_dir: str
    path: str
    name: str

    @classmethod
    def create(
        cls, spark: SparkSession, output_dir: str | None, kind: str = "runs"
    ) -> RunFolder:
        output_dir = resolve_output_dir(spark, output_dir)
        now = datetime.now(UTC)
        day = f"{now:%Y-%m-%d}"
        time = f"{now:%H_%M_%S}_{uuid.uuid4().hex[:6]}"
        return cls(
            spark, output_dir, f"{output_dir}/{kind}/{day}/{time}", f"{day}_{time}"
        )

    def save_trained(
        self,
        predictor: Predictor,
        scaler: Scaler,
        config: Config,
        previous_model: Classifier | None = None,
    ) -> Classifier:
        """Save a newly trained model with its scaler and configuration."""
        model = Classifier(
            self.name,
            self.path,
            scaler,
            config.model_classes,
            predictor,
            previous_model,
        )
        self.save(model, config)
        return model

    def save(self, model: Classifier, config: Config) -> None:
        save_model(self.spark, self.path, model)
        files.write_text(self.spark, f"{self.path}/config.json", config.to_json())

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table to the run directory and read it back."""
        return materialize_table(df, table_path(self.path, name))

    def record_metrics(
        self, metrics_by_step: Mapping[int, Mapping[str, float | None]]
    ) -> None:
        records = [
            {
                "run_name": self.name,
                "step_no": step_no,
                "metric": metric,
                "value": _nan_to_none(value),
            }
            for step_no, metrics in metrics_by_step.items()
            for metric, value in metrics.items()
        ]
        write_records(
            self.spark, table_path(self.path, "metrics"), records, METRICS_SCHEMA
        )
        self._add_to("metrics", records, METRICS_SCHEMA)

    def record_summary(
        self, settings: Mapping[str, object], results: Mapping[str, float | None]
    ) -> None:
        """Append the run's hyperparameters and evaluation metrics to the shared table used to compare runs."""
        setting_pairs = [(name, str(value)) for name, value in settings.items()]
        record = {
            "run_name": self.name,
            "run_dir": self.path,
            "settings": setting_pairs,
            "results": list(results.items()),
        }
        self._add_to("run_summaries", [record], SUMMARY_SCHEMA)

    def write_results(self, lines: DataFrame) -> None:
        sorted_lines = sorted(
            collect_bounded(
                lines.select("line_no", "line_text"),
                MAX_SAMPLES + 2,
                "lines of results",
            )
        )
        files.write_text(
            self.spark,
            f"{self.path}/{RESULTS_FILE}",
            "".join(f"{row.line_text}\n" for row in sorted_lines),
        )

    def finish(self) -> None:
        """Log the completion line with the run's path, which hyperparameter searches use to find finished runs."""
        files.write_text(
            self.spark,
            f"{self.output_dir}/logs/{self.name}{LOG_SUFFIX}",
            f"{DONE_MESSAGE}{self.path}\n",
        )
        log.info("%s%s", DONE_MESSAGE, self.path)

    def _add_to(self, table: str, records: list[dict], schema: str) -> None:
        write_records(
            self.spark,
            table_path(table_path(self.output_dir, table), self.name),
            records,
            schema,
        )


def list_config_names(spark: SparkSession, config_dir: str) -> list[str]:
    """Return the sorted names of the `.json` run configurations in `config_dir`, without the extension."""
    file_names = files.iter_names_descending(spark, config_dir)
    names = sorted(
        name.removesuffix(".json") for name in file_names if name.endswith(".json")
    )
    require(names, f"{config_dir} is missing or holds no configuration")
    return names


def _nan_to_none(value: float | None) -> float | None:
    return None if value is None or math.isnan(value) else value


def append_results(lines: DataFrame, output_dir: str) -> None:
    """Add `line_text` to the results of each `run_name`: text files under `results/run_name=<name>`."""
    sorted_lines = (
        lines.repartition("run_name")
        .sortWithinPartitions("run_name", "line_no")
        .select("run_name", "line_text")
    )
    sorted_lines.write.mode("append").partitionBy("run_name").text(
        f"{output_dir}/results"
    )
