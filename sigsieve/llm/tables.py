"""Read corpus tables from a data directory and manage operators' intermediate tables in shared storage."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import DataType

from sigsieve.config import require
from sigsieve.runtime import checkpoint_dataframe, resolve_output_dir
from sigsieve.sources import files
from sigsieve.sources.tables import materialize_table, table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}
BROADCAST_THRESHOLD_BYTES = 32 << 20
_MIN_SPLIT_BYTES = 4 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Materialiser = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with all its columns, casting those listed in `SCHEMAS` to their declared types."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = DataType.fromDDL(SCHEMAS[name])
    return df.withColumns(
        {f.name: df[f.name].cast(f.dataType) for f in schema if f.name in df.columns}
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if the files are too small to give every core an input split."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    summary = files.get_content_summary(spark, table_path(data_dir, "documents"))
    return (
        docs.repartition(cores)
        if summary and summary["bytes"] < cores * _MIN_SPLIT_BYTES
        else docs
    )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    require(directory, f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def limit_arrow_batch_bytes(spark: SparkSession, n_bytes: int = 2 << 20) -> None:
    """Limit Arrow batches sent to Python to about `n_bytes`, unless the session already configures a limit.

    By default a batch holds 10,000 rows, or up to 64 MB. The JVM keeps two off-heap copies in buffers that are only
    freed by garbage collection, so memory usage keeps growing on executors that run many Python tasks.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, n_bytes)


def assign_range_sections(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Range-partition `df` into task-sized sections, adding a `section` id that is non-decreasing in `sort_cols`."""
    return checkpoint_dataframe(
        df.repartitionByRange(*sort_cols).withColumn("section", spark_partition_id())
    )


def broadcast_if_small(
    df: DataFrame, n_bytes: int | None, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Hint a broadcast join if the measured size of `df` is within `limit`, and a sort-merge join otherwise."""
    return broadcast(df) if (n_bytes or 0) <= limit else df.hint("merge")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a function that materialises DataFrames in a temporary directory shared by all executors.

    The directory is deleted on exit, so any result needed after the block must be checkpointed inside it.
    """
    scratch_dir = resolve_output_dir(spark)
    table_ids = itertools.count()
    try:
        yield lambda df: materialize_table(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        file_system, path = files.resolve_path(spark, scratch_dir)
        file_system.delete(path, True)
