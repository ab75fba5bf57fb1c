"""Tables bucketed by `row_id`, so that Spark can join them without a shuffle.

Spark reads bucketing metadata only from its catalog. Each table therefore stores its layout in its own directory, and
is registered in the catalog only while writing to it or planning a read. No persistent metastore is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sigsieve.config import require
from sigsieve.functions.numeric import quoted
from sigsieve.sources import files

BUCKET_KEY = "row_id"
# The maximum that Spark allows, unless `spark.sql.sources.bucketing.maxBuckets` is raised.
MAX_BUCKETS = 100_000
_LAYOUT_FILE = "_buckets.json"


def write_bucketed(
    dfs: Iterable[DataFrame], path: str, n_buckets: int, mode: str = "errorifexists"
) -> DataFrame:
    """Write `dfs` sequentially to a new bucketed table, or to an existing one in 'append' mode, and read it back."""
    for df in dfs:
        spark = df.sparkSession
        if mode != "append":
            require(not files.exists(spark, path), f"{path} exists already")
            layout = {
                "n_buckets": n_buckets,
                "schema": df.schema.toNullable().jsonValue(),
            }
            files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(layout))
        with _temp_external_table(spark, path) as name:
            df.select(*map(quoted, spark.table(name).columns)).repartition(
                n_buckets, BUCKET_KEY
            ).write.insertInto(name)
        mode = "append"
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    with _temp_external_table(spark, path) as name:
        return spark.table(name)


def bucket_count(spark: SparkSession, path: str) -> int:
    return _read_layout(spark, path)["n_buckets"]


def _read_layout(spark: SparkSession, path: str) -> dict:
    return json.loads(files.read_text(spark, f"{path}/{_LAYOUT_FILE}"))


@contextmanager
def _temp_external_table(spark: SparkSession, path: str) -> Iterator[str]:
    """Register `path` as an external table and yield its name. Dropping it on exit does not delete the data files."""
    name = f"sigsieve_{uuid.uuid4().hex}"
    layout = _read_layout(spark, path)
    file_system, hadoop_path = files.resolve_path(spark, path)
    location = (
        file_system.makeQualified(hadoop_path)
        .toString()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(
        f"CREATE TABLE {name} ({StructType.fromJson(layout['schema']).toDDL()}) USING parquet "
        f"CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) INTO {int(layout['n_buckets'])} BUCKETS LOCATION '{location}'"
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE {name}")
