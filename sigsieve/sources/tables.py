"""Table I/O. Each table is a Parquet file or directory named `<table>.parquet`; `SCHEMAS` defines the input tables."""

from __future__ import annotations

import io
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from sigsieve.config import WEIGHT_FACTORS, FEATURES, require
from sigsieve.sources import files

SCHEMAS = {
    "collisions": (
        "row_id bigint, file_id bigint, sample_name string, tree_name string, entry_no bigint, event_number bigint, "
        + ", ".join(f"{name} double" for name in FEATURES + WEIGHT_FACTORS)
    ),
    "sample_registry": (
        "sample_name string, sample_no bigint, kind string, nominal_tree string, label int, class_name string"
    ),
    "selection_regions": "region_name string, selection string",
    "ntuple_files": (
        "file_id bigint, file_path string, sample_name string, written_at timestamp_ntz, damaged boolean, "
        "trees array<struct<tree_name: string, added_branches: array<string>>>"
    ),
    "file_lists": "list_id bigint, csv_text string",
    "stored_models": (
        "model_name string, kind string, run_dir string, input_names array<string>, means array<double>, "
        "scales array<double>, class_names array<string>, "
        "layers array<struct<weights: array<array<double>>, bias: array<double>>>"
    ),
    "tree_nodes": (
        "model_name string, round_no int, class_no int, node_no int, feature string, threshold double, "
        "yes_node int, no_node int, missing_node int, leaf_value double, gain double, cover double"
    ),
    "scored_events": (
        "event_id bigint, run_name string, sample_name string, label int, split string, batch_no bigint, "
        "factors array<double>, probs array<float>"
    ),
    "search_members": (
        "member_id bigint, search_id bigint, generation int, member_no int, log_path string, "
        "drop_variables array<string>, lam double, alpha double, max_depth int, gamma double, eta double, "
        "min_child_weight double, colsample_bytree double, n_rounds int"
    ),
    "log_lines": "file_path string, line_no int, line_text string, logged_at timestamp_ntz",
    "loss_history": (
        "training_id bigint, kind string, step_no int, train_loss double, test_loss double, logged_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its schema from `SCHEMAS`. No files are opened until the plan is executed."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def missing_columns(df: DataFrame, required_columns: Iterable[str]) -> list[str]:
    present = {name.lower() for name in df.columns}
    return [name for name in required_columns if name.lower() not in present]


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    missing = missing_columns(df, required_columns)
    require(not missing, f"the events lack these columns: {', '.join(missing)}")
    return df


def read_event_table(
    spark: SparkSession,
    data_dir: str,
    required_columns: Iterable[str] = (),
    name: str = "collisions",
    every_column: bool = False,
) -> DataFrame:
    """Read events with an inferred schema. Raise an error listing any `required_columns` absent from all files.

    Schemas may differ between files. The schema is inferred from one footer, and merged across files only if that
    footer lacks a required column or `every_column` is set. It must be set whenever the events are written back.
    """
    required_columns = list(required_columns)
    path = table_path(data_dir, name)
    events = spark.read.parquet(path, mergeSchema=every_column)
    if missing_columns(events, required_columns):
        events = require_columns(
            spark.read.parquet(path, mergeSchema=True), required_columns
        )
    return events


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new path and read it back to avoid recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few in-memory rows in the plan as a local relation; a plain list would run Python tasks on every use."""
    struct_type = DataType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_records(
    spark: SparkSession, path: str, records: list[dict], schema: str
) -> None:
    """Write in-memory records, such as a model, to a single Parquet file without launching a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(DataType.fromDDL(schema))), buffer
    )
    files.write_bytes(spark, path, buffer.getvalue())
