"""Cluster runtime helpers: shared scratch space, reliable checkpoints and shipping this package to executors."""

from __future__ import annotations

import gc
import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from sigsieve.config import require
from sigsieve.sources import files

# Just below the upper limit of malloc's dynamic mmap threshold. Allocations under the threshold reuse heap memory.
_REUSED_BYTES = 31 * 2**20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_setup_lock = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may fall back on a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            is_local = re.fullmatch(r"local(\[.*\])?", context.master)
            require(
                configured_dir or is_local,
                "set spark.checkpoint.dir to a folder that all executors share",
            )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="sigsieve-")
            )
    return configured_dir or context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir`, or a unique path under the checkpoint directory if none is given."""
    return (
        output_dir
        or f"{get_checkpoint_dir(spark).rstrip('/')}/sigsieve-{uuid.uuid4().hex}"
    ).rstrip("/")


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Materialise `df` in the shared checkpoint directory, so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of a small DataFrame. Raise an error instead of truncating if it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    require(len(rows) <= limit, f"more than {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run independent Spark actions concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@cache
def settle_worker() -> None:
    """Exclude this Python worker's imported objects from garbage collection, and make its allocator reuse memory.

    A worker runs the garbage collector after every task, and scanning its modules often takes longer than the task.
    Freed arrays are also returned to the OS, causing repeated page faults, until freeing a larger array raises the
    mmap threshold. The array allocated here for that purpose is never written to, so it uses no physical memory.
    """
    np.empty(_REUSED_BYTES, np.uint8)
    gc.collect()
    gc.freeze()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    with _setup_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            archive = io.BytesIO()
            with zipfile.ZipFile(archive, "w") as zip_file:
                for module in sorted(package_dir.rglob("*.py")):
                    zip_file.writestr(
                        str(module.relative_to(package_dir.parent)), module.read_bytes()
                    )
            path = f"{resolve_output_dir(spark)}.zip"
            files.write_bytes(spark, path, archive.getvalue())
            spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)
