"""Crash-safe, append-only outputs that are written incrementally across runs.

Nothing is overwritten or deleted. Each commit writes a new directory, which becomes visible only once its empty marker
file exists. This needs neither renames nor a table format, so it works on object stores. It assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import DataType, StructType

from sigsieve.sources import files

_MARKERS_DIR = "_committed"
_SNAPSHOT = "snapshot"


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so that it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class CommitLog:
    """A log of numbered commit directories under `root`. A snapshot supersedes all earlier commits."""

    spark: SparkSession
    root: str

    def _newest_first(self) -> Iterator[str]:
        return files.iter_names_descending(self.spark, f"{self.root}/{_MARKERS_DIR}")

    def next_number(self) -> int:
        latest_marker = next(self._newest_first(), None)
        return int(latest_marker.partition("-")[0]) + 1 if latest_marker else 0

    def folders(self) -> list[str]:
        """Return the committed directories from the latest snapshot onwards, oldest first."""
        commit_dirs = []
        for name in self._newest_first():
            commit_dirs.append(f"{self.root}/{name}")
            if name.endswith(_SNAPSHOT):
                break
        return commit_dirs[::-1]

    @contextmanager
    def commit(
        self, number: int | None = None, snapshot: bool = False
    ) -> Iterator[str]:
        """Yield a new directory to write to, and commit it if the block succeeds."""
        number = self.next_number() if number is None else number
        name = f"{number:010d}-{uuid.uuid4().hex[:8]}-{_SNAPSHOT if snapshot else 'addition'}"
        yield f"{self.root}/{name}"
        files.write_bytes(self.spark, f"{self.root}/{_MARKERS_DIR}/{name}", b"")

    def append(
        self, df: DataFrame, number: int | None = None, snapshot: bool = False
    ) -> None:
        """Commit `df` unless `number` is already committed, so that replaying a micro-batch is idempotent."""
        if number is not None and number < self.next_number():
            # The batch must still be computed to advance the streaming query's state.
            df.write.format("noop").mode("append").save()
            return
        with self.commit(number, snapshot) as commit_dir:
            df.write.parquet(commit_dir)

    def read(self, schema: StructType | str, subpath: str = "") -> DataFrame:
        """Read the committed rows from each commit directory, or from `subpath` within each if it is set."""
        paths = [f"{commit_dir}/{subpath}" for commit_dir in self.folders()]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def read_latest(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folders()[-1])


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Upserts write only changed rows and are periodically compacted into a snapshot."""

    spark: SparkSession
    root: str
    schema: str
    keys: Sequence[str]
    snapshot_every: int = 20

    @property
    def log(self) -> CommitLog:
        return CommitLog(self.spark, self.root)

    @property
    def columns(self) -> list[str]:
        return DataType.fromDDL(self.schema).fieldNames()

    def read(self) -> DataFrame:
        return self._current(
            self._changes(), is_merged=len(self.log.folders()) <= 1
        ).select(*self.columns)

    def upsert(
        self, df: DataFrame, removed: Column | None = None, number: int | None = None
    ) -> None:
        """Insert or update the rows of `df` by key, or delete them where `removed` is true. Other keys are kept."""
        number = self.log.next_number() if number is None else number
        removed = lit(False) if removed is None else removed
        changes = df.select(
            *self.columns,
            removed.alias("_removed"),
            lit(number).cast("bigint").alias("_commit"),
        )
        if len(self.log.folders()) < self.snapshot_every:
            self.log.append(changes, number)
        else:
            self.log.append(
                self._current(self._changes().unionByName(changes)),
                number,
                snapshot=True,
            )

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only the rows of `df` that are new or differ from the stored rows."""
        self.upsert(
            df.select(*self.columns).exceptAll(self.read())
            if self.log.folders()
            else df
        )

    def _changes(self) -> DataFrame:
        return self.log.read(f"{self.schema}, _removed boolean, _commit bigint")

    def _current(self, changes: DataFrame, is_merged: bool = False) -> DataFrame:
        if not is_merged:
            value_columns = [name for name in changes.columns if name not in self.keys]
            latest = changes.groupBy(*self.keys).agg(
                max_by(struct(*value_columns), "_commit").alias("latest")
            )
            changes = latest.select(*self.keys, "latest.*")
        return changes.filter("NOT _removed")
