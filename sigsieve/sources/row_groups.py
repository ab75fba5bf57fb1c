"""Build a manifest of the Parquet row groups in a directory: the trees each contains and whether it is readable.

Spark scans can ignore corrupt files, but they do so silently, keep the rows read before the corruption, never report
zero-byte files, and don't expose per-file schemas. Executors therefore list the directory and read footers directly.
After that the row group is the unit of work, so a large file can be split across as many tasks as it has row groups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from sigsieve.config import require
from sigsieve.runtime import ship_library
from sigsieve.sources import files
from sigsieve.sources.tables import create_literal_table

# Maximum number of file ID ranges sent to tasks. Extra IDs covered by a range affect only performance.
MAX_ID_RANGES = 65_536
_BYTES_PER_TASK = 16 << 20
_CORRUPT_FILE_ERRORS = (OSError, pa.ArrowInvalid)

_ENTRY_SCHEMA = pa.schema({"name": pa.string(), "is_file": pa.bool_()})
_TREE_KEY_TYPE = pa.struct({"file_id": pa.int64(), "tree_name": pa.string()})
_ROW_GROUP_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "column_names": pa.list_(pa.string()),
        "group_no": pa.int32(),
        "contents": pa.list_(pa.struct({"tree": _TREE_KEY_TYPE, "n_rows": pa.int64()})),
        "is_damaged": pa.bool_(),
        "is_decoded": pa.bool_(),
    }
)


@dataclass(frozen=True)
class RowGroupReader:
    """Finds and reads the row groups under `folder` that may contain a `file_id` within `id_ranges`."""

    folder: str
    uri: str
    n_tasks: int
    is_partitioned: bool
    id_ranges: np.ndarray | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, is_partitioned: bool = False
    ) -> RowGroupReader:
        """Create a reader. If `is_partitioned`, partition values come from directories like `tree_name=Nominal`."""
        require(
            summary := files.get_content_summary(spark, folder),
            f"{folder} doesn't exist",
        )
        ship_library(spark)
        desired_tasks = max(summary["files"], summary["bytes"] // _BYTES_PER_TASK, 1)
        n_tasks = min(desired_tasks, 4 * spark.sparkContext.defaultParallelism)
        return cls(
            folder.rstrip("/"),
            files.qualify_path(spark, folder),
            n_tasks,
            is_partitioned,
        )

    def holding(self, file_ids: DataFrame) -> RowGroupReader:
        """Return a reader limited to row groups that may contain the `file_id` values in `file_ids`."""
        min_id, max_id = file_ids.agg(F.min("file_id"), F.max("file_id")).first()
        width = 1 if min_id is None else (max_id - min_id) // MAX_ID_RANGES + 1
        ranges = (
            file_ids.groupBy(expr(f"file_id DIV {width}"))
            .agg(F.min("file_id"), F.max("file_id"))
            .collect()
        )
        return replace(
            self,
            id_ranges=np.array(sorted(row[1:] for row in ranges), np.int64)
            .reshape(-1, 2)
            .T,
        )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return one row per row group, with per-tree row counts in `contents`.

        Only `file_id` and `tree_name` are decoded, and only when footer statistics don't show them to be constant. A
        file with no row groups, such as one with a corrupt footer, gets a single row with a null `group_no`.
        """
        entries = create_literal_table(
            spark, [("", False)], "name string, is_file boolean"
        )
        # List the top level first, then list the subdirectories recursively in parallel.
        for recursive in (False, True):
            entries = entries.mapInArrow(
                partial(self._list, recursive=recursive), entries.schema
            )
            entries = entries.repartition(self.n_tasks)
        groups = entries.where("is_file").mapInArrow(
            self._footers, from_arrow_schema(_ROW_GROUP_SCHEMA)
        )
        return groups.repartition(self.n_tasks).mapInArrow(
            partial(self._read, in_full=False), groups.schema
        )

    def decoded(self, groups: DataFrame) -> DataFrame:
        """Decode every column of the given row groups to detect corruption, and return the updated manifest rows."""
        n_tasks = max(self.n_tasks, groups.sparkSession.sparkContext.defaultParallelism)
        return groups.repartition(n_tasks).mapInArrow(
            partial(self._read, in_full=True), from_arrow_schema(_ROW_GROUP_SCHEMA)
        )

    def _list(
        self, batches: Iterable[pa.RecordBatch], recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        """Expand directories into their entries, skipping those Spark treats as hidden. Paths are relative."""
        file_system, root = FileSystem.from_uri(self.uri)
        for batch in batches:
            yield batch.filter(batch["is_file"])
            for name in (
                entry["name"] for entry in batch.to_pylist() if not entry["is_file"]
            ):
                file_infos = [file_system.get_file_info(root + name)]
                if file_infos[0].type == FileType.Directory:
                    file_infos = file_system.get_file_info(
                        FileSelector(root + name, recursive=recursive)
                    )
                entries = (
                    {"name": info.path.removeprefix(root), "is_file": info.is_file}
                    for info in file_infos
                )
                visible = [
                    entry
                    for entry in entries
                    if "/_" not in entry["name"] and "/." not in entry["name"]
                ]
                yield pa.RecordBatch.from_pylist(visible, _ENTRY_SCHEMA)

    def _footers(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(self.uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            file = {
                "file_path": self.folder + name,
                "column_names": [],
                "is_damaged": False,
                "is_decoded": False,
            }
            groups = [{"contents": [], "is_decoded": True}]
            try:
                with pq.ParquetFile(root + name, filesystem=file_system) as parquet:
                    file["column_names"] = parquet.schema_arrow.names
                    groups = (
                        list(self._wanted_groups(parquet.metadata))
                        if parquet.metadata.num_rows
                        else groups
                    )
            except _CORRUPT_FILE_ERRORS:
                file["is_damaged"] = True
            yield pa.RecordBatch.from_pylist(
                [file | group for group in groups], _ROW_GROUP_SCHEMA
            )

    def _wanted_groups(self, footer: pq.FileMetaData) -> Iterator[dict]:
        key_indices = {
            key: footer.schema.names.index(key)
            for key in _TREE_KEY_TYPE.names
            if key in footer.schema.names
        }
        for group_no, group in enumerate(
            map(footer.row_group, range(footer.num_row_groups))
        ):
            key_stats = {
                key: group.column(index).statistics
                for key, index in key_indices.items()
            }
            key_stats = {
                key: stats
                for key, stats in key_stats.items()
                if stats and stats.has_min_max
            }
            if "file_id" in key_stats and not self._overlaps(
                key_stats["file_id"].min, key_stats["file_id"].max
            ):
                continue
            tree = {
                key: stats.min
                for key, stats in key_stats.items()
                if stats.min == stats.max and stats.null_count == 0
            }
            contents = (
                [{"tree": tree, "n_rows": group.num_rows}]
                if len(tree) == len(_TREE_KEY_TYPE)
                else None
            )
            yield {"group_no": group_no, "contents": contents}

    def _overlaps(self, min_id: int, max_id: int) -> bool:
        if self.id_ranges is None:
            return True
        starts, ends = self.id_ranges
        return starts.searchsorted(max_id, "right") > ends.searchsorted(min_id)

    def _read(
        self, batches: Iterable[pa.RecordBatch], in_full: bool
    ) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(self.uri)
        open_parquet = lru_cache(1)(
            partial(
                pq.ParquetFile, filesystem=file_system, page_checksum_verification=True
            )
        )

        def read_group(group: dict) -> dict:
            if group["contents"] is not None and not in_full:
                return group
            name = group["file_path"].removeprefix(self.folder)
            counts = Counter()
            try:
                parquet = open_parquet(root + name)
                keys = [
                    key for key in _TREE_KEY_TYPE.names if key in group["column_names"]
                ]
                columns = None if in_full else keys
                partition_values = self._implied_by(name)
                for batch in parquet.iter_batches(
                    row_groups=[group["group_no"]], columns=columns, use_threads=False
                ):
                    for row in (
                        pa.table(batch)
                        .group_by(keys, False)
                        .aggregate([([], "count_all")])
                        .to_pylist()
                    ):
                        counts[
                            tuple(
                                (row | partition_values).get(key)
                                for key in _TREE_KEY_TYPE.names
                            )
                        ] += row["count_all"]
            except _CORRUPT_FILE_ERRORS:
                return group | {"is_damaged": True, "is_decoded": True}
            contents = [
                {"tree": dict(zip(_TREE_KEY_TYPE.names, tree)), "n_rows": n_rows}
                for tree, n_rows in counts.items()
            ]
            return group | {"contents": contents, "is_decoded": in_full}

        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [read_group(group) for group in batch.sort_by("file_path").to_pylist()],
                _ROW_GROUP_SCHEMA,
            )

    def _implied_by(self, path: str) -> dict:
        matches = (
            re.findall("/(file_id|tree_name)=([^/]*)(?=/)", path)
            if self.is_partitioned
            else []
        )
        partition_values = {
            key: unquote(value)
            for key, value in matches
            if value != "__HIVE_DEFAULT_PARTITION__"
        }
        return {
            key: int(value) if key == "file_id" else value
            for key, value in partition_values.items()
        }
