"""Write event files partitioned by tree, and read them with schema merging and corrupt file handling."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    flatten,
    inline,
    inline_outer,
    lit,
    struct,
)

from sigsieve.operators.joins import lookup_join
from sigsieve.runtime import checkpoint_dataframe
from sigsieve.sources import files
from sigsieve.sources.row_groups import RowGroupReader
from sigsieve.sources.tables import SCHEMAS, table_path

# Maximum number of file paths passed explicitly to a scan. Above this, the scan reads the folder and relies on pruning.
NAMED_FILES = 10_000

# Writes DataFrames to a table with a save mode ('errorifexists' or 'append') and returns the full table, read back.
Sink = Callable[[Iterable[DataFrame], str], DataFrame]
Transform = Callable[[DataFrame], Iterable[DataFrame]]


def write_by_tree(
    batches: DataFrame | Iterable[DataFrame], path: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write batches of events sequentially to a new folder partitioned by tree, and return the table read back.

    Events are not repartitioned by tree: the data is skewed, so all nominal events (the majority) would go to one task.
    `tree_name` is also kept as a data column, so that each file can be read on its own.
    """
    for events in [batches] if isinstance(batches, DataFrame) else batches:
        events.withColumn("tree", col("tree_name")).write.mode(mode).partitionBy(
            "tree"
        ).parquet(path)
        mode = "append"
    return events.sparkSession.read.schema(events.schema).parquet(
        path, recursiveFileLookup=True
    )


def make_tree_sink(path: str) -> Sink:
    return lambda batches, mode: write_by_tree(batches, path, mode)


def append_problem_files(paths: DataFrame, output_dir: str) -> None:
    """Append the distinct `file_path` values to the output directory's table of unreadable files."""
    paths.select("file_path").distinct().write.mode("append").parquet(
        table_path(output_dir, "problem_files")
    )


class EventFiles:
    """Reader for the Parquet files under `folder`. Corrupt files are skipped entirely and logged to `problem_files`.

    The `manifest` is built from the footers and also indexes row groups by file_id: if `file_ids` is given, only the
    files that contain those IDs are read. Corrupt data pages are only detected on decoding, so `copy` doesn't check
    for them up front. It reconciles written row counts with the manifest and repairs the output if rows are missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output_dir: str,
        file_ids: DataFrame | None = None,
        is_partitioned: bool = False,
    ):
        group_reader = RowGroupReader.under(spark, folder, is_partitioned)
        self.spark = spark
        self.folder = folder
        self._output_dir = output_dir
        self._groups = (
            group_reader if file_ids is None else group_reader.holding(file_ids)
        )
        self.manifest = checkpoint_dataframe(self._groups.manifest(spark))
        self._has_damage = self._log_damage(self.manifest)

    def files(self) -> DataFrame:
        """Return per file: `file_path`, `status` ('read' or 'unreadable'), `n_rows`, `n_trees`, `trees`, `column_names`."""
        per_file = self.manifest.groupBy("file_path", "column_names").agg(
            F.max("is_damaged").alias("is_damaged"),
            flatten(collect_list("contents")).alias("contents"),
        )
        return per_file.withColumn(
            "contents", expr("IF(is_damaged, array(), contents)")
        ).selectExpr(
            "file_path",
            "IF(is_damaged, 'unreadable', 'read') AS status",
            "aggregate(contents.n_rows, 0L, (a, b) -> a + b) AS n_rows",
            "size(array_distinct(array_compact(contents.tree.tree_name))) AS n_trees",
            "array_distinct(contents.tree) AS trees",
            "column_names",
        )

    def entries(self) -> DataFrame:
        """Return `n_entries` per `file_id` and `tree_name`, excluding files known to be corrupt."""
        group_trees = self._sound_groups().select(inline("contents"))
        return group_trees.groupBy("tree.file_id", "tree.tree_name").agg(
            F.sum("n_rows").alias("n_entries")
        )

    def events(self) -> DataFrame:
        """Return the events with their `_file_path`, excluding files known to be corrupt.

        The schema is merged across all files. Unlike `copy`, this scan silently ignores corruption not yet detected.
        """
        return self._events_of(
            None if self._groups.id_ranges is None else self._sound_groups()
        )

    def check(self, row_groups: DataFrame | None = None) -> None:
        """Detect corrupt files by decoding the given row groups (keyed by `file_path` and `group_no`), or all of them."""
        join_keys = ["file_path", "group_no"]
        unchecked = self.manifest.filter("NOT is_decoded")
        decoded = checkpoint_dataframe(
            self._groups.decoded(
                unchecked
                if row_groups is None
                else unchecked.join(row_groups, join_keys)
            )
        )
        self.manifest = checkpoint_dataframe(
            self.manifest.join(decoded, join_keys, "left_anti").unionByName(decoded)
        )
        self._has_damage |= self._log_damage(decoded)

    def copy(
        self,
        sink: Sink,
        transform: Transform | None = None,
        trees: DataFrame | None = None,
    ) -> DataFrame:
        """Write the `events`, or the batches that `transform` derives from them, to a new table and return it.

        The output must contain every event of `trees` (all trees by default) exactly once, and no others. A row group
        whose events were all written is known to be valid. Only the remaining row groups are decoded again, and if
        that reveals a corrupt file, only that file's trees are rewritten.
        """

        def to_batches(events: DataFrame) -> Iterable[DataFrame]:
            return (
                batch.drop("_file_path")
                for batch in (transform(events) if transform else [events])
            )

        written = sink(to_batches(self.events()), "errorifexists")
        tree_status = checkpoint_dataframe(self._outcomes(written, trees))
        group_trees = self._sound_groups().select(
            "file_path", "group_no", "is_decoded", inline_outer("contents")
        )
        group_trees = group_trees.join(tree_status, "tree", "left")
        group_status = group_trees.groupBy("file_path", "group_no", "is_decoded").agg(
            F.min("is_whole").alias("is_whole")
        )
        group_status = group_status.withColumn(
            "n_used", count("is_whole").over(Window.partitionBy("file_path"))
        )
        unverified_groups = group_status.filter(
            "n_used > 0 AND NOT ifnull(is_whole, is_decoded)"
        ).select("file_path", "group_no")
        if unverified_groups.isEmpty():
            return written

        self.check(unverified_groups)
        in_corrupt_files = group_trees.filter("is_whole").join(
            self.manifest.filter("is_damaged"), "file_path", "left_semi"
        )
        corrupt_trees = checkpoint_dataframe(
            tree_status.filter("NOT is_whole")
            .select("tree")
            .union(in_corrupt_files.select("tree"))
            .distinct()
        )
        if corrupt_trees.isEmpty():
            return written
        retry_files = (
            self._sound_groups()
            .select("file_path", inline("contents"))
            .join(corrupt_trees, "tree", "left_semi")
        )
        retry_batches = to_batches(
            _flag_corrupt_trees(self._events_of(retry_files), corrupt_trees)
            .filter("_is_spoilt")
            .drop("_is_spoilt")
        )
        written = _replace_trees(written, sink, corrupt_trees, retry_batches)
        if not self._outcomes(written, trees).filter("NOT is_whole").isEmpty():
            raise OSError(
                f"some events under {self.folder} can't be read, although their files seem sound"
            )
        return written

    def _outcomes(self, written: DataFrame, trees: DataFrame | None) -> DataFrame:
        """Reconcile row counts per `tree`: `is_whole` is true if the written count matches the expected count."""
        expected = (
            self.entries()
            if trees is None
            else self.entries().join(trees, ["file_id", "tree_name"], "left_semi")
        )
        count_deltas = expected.select(_tree(expected), "n_entries").union(
            written.select(_tree(written), lit(-1))
        )
        return count_deltas.groupBy("tree").agg(
            (F.sum("n_entries") == 0).alias("is_whole")
        )

    def _log_damage(self, row_groups: DataFrame) -> bool:
        if (corrupt_groups := row_groups.filter("is_damaged")).isEmpty():
            return False
        append_problem_files(corrupt_groups, self._output_dir)
        return True

    def _sound_groups(self) -> DataFrame:
        corrupt_files = self.manifest.filter("is_damaged").select("file_path")
        return (
            self.manifest.join(corrupt_files, "file_path", "left_anti")
            if self._has_damage
            else self.manifest
        )

    def _reader(self) -> DataFrameReader:
        options = {
            "ignoreCorruptFiles": True,
            "parquet.page.verify-checksum.enabled": True,
        }
        return self.spark.read.options(
            recursiveFileLookup=not self._groups.is_partitioned, **options
        )

    @cached_property
    def _all_files(self) -> DataFrame:
        reader = (
            self._reader().schema(SCHEMAS["collisions"])
            if self._sound_groups().isEmpty()
            else self._reader()
        )
        return reader.parquet(self.folder, mergeSchema=True)

    def _events_of(self, selected_files: DataFrame | None) -> DataFrame:
        """Read events from valid files, covering at least every `file_path` in `selected_files`."""
        path_col = files.input_file_path(self.spark, self.folder)
        if selected_files is not None:
            paths = [
                row.file_path
                for row in selected_files.select("file_path")
                .distinct()
                .take(NAMED_FILES + 1)
            ]
            if not paths:
                return self._all_files.withColumn("_file_path", path_col).limit(0)
            if len(paths) <= NAMED_FILES and paths != [self._groups.folder]:
                reader = (
                    self._reader()
                    .schema(self._all_files.schema)
                    .option("basePath", self.folder)
                )
                return _read_literal_paths(reader, paths).withColumn(
                    "_file_path", path_col
                )
        events = self._all_files.withColumn("_file_path", path_col)
        if not self._has_damage:
            return events
        corrupt_files = (
            self.manifest.filter("is_damaged")
            .selectExpr("file_path AS _file_path", "true AS _damaged")
            .distinct()
        )
        return (
            lookup_join(events, corrupt_files, ["_file_path"], "row_id", "left")
            .filter("_damaged IS NULL")
            .drop("_damaged")
        )


def _read_literal_paths(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read exactly these files, escaping any glob characters in their paths."""
    return reader.parquet(
        *(re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths)
    )


def _tree(df: DataFrame) -> Column:
    """Combine file_id and tree_name into a struct that serves as a null-safe join key."""
    key_types = {"file_id": "bigint", "tree_name": "string"}
    key_cols = (
        (col(key) if key in df.columns else lit(None)).cast(dtype).alias(key)
        for key, dtype in key_types.items()
    )
    return struct(*key_cols).alias("tree")


def _flag_corrupt_trees(events: DataFrame, corrupt_trees: DataFrame) -> DataFrame:
    """Add `_is_spoilt`, which is true for events whose tree is in `corrupt_trees` and null otherwise."""
    flags = corrupt_trees.selectExpr("tree AS _tree", "true AS _is_spoilt")
    return lookup_join(
        events.withColumn("_tree", _tree(events)), flags, ["_tree"], "row_id", "left"
    ).drop("_tree")


def _replace_trees(
    written: DataFrame,
    sink: Sink,
    corrupt_trees: DataFrame,
    batches: Iterable[DataFrame],
) -> DataFrame:
    """Replace the corrupt trees in a newly written table with `batches`, and return the updated table.

    Only files that contain a corrupt tree are rewritten; the originals are then deleted.
    """
    spark = written.sparkSession
    with_paths = written.withColumn("_written_to", col("_metadata.file_path"))
    affected_files = (
        _flag_corrupt_trees(with_paths, corrupt_trees)
        .filter("_is_spoilt")
        .select("_written_to")
        .distinct()
    )
    paths = [unquote(row[0]) for row in affected_files.toLocalIterator()]
    valid_events = _flag_corrupt_trees(
        _read_literal_paths(spark.read.schema(written.schema), paths), corrupt_trees
    ).filter("_is_spoilt IS NULL")
    sink([valid_events.drop("_is_spoilt"), *batches], "append")
    for path in paths:
        file_system, hadoop_path = files.resolve_path(spark, path)
        file_system.delete(hadoop_path, False)
    return sink([written.limit(0)], "append")
