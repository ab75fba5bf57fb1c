"""Cross-document line deduplication, computed from line hashes alone and returned as keep bitmaps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    asc,
    col,
    collect_set,
    concat,
    crc32,
    desc,
    flatten,
    get,
    isnull,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from sigsieve.config import require
from sigsieve.llm.arrays import key_change_mask, runs, split_batches, spans
from sigsieve.llm.expressions import let, null_to_empty
from sigsieve.llm.tables import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    scratch_tables,
)
from sigsieve.runtime import checkpoint_dataframe, ship_library

_LINE_LOCATION_SCHEMA = "doc_id bigint, text_crc bigint, line_no int"
_LINE_LOCATION_COLUMNS = ["doc_id", "text_crc", "line_no"]


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. A line's key is the line with ASCII whitespace trimmed and A-Z lowercased.

    A key of at least `min_chars` code points that occurs in at least `min_documents` documents is kept only in the one
    with the smallest doc_id or, with `keep_last`, the largest. All occurrences within that document are kept.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_last: bool = False

    def __post_init__(self):
        require(self.min_documents >= 2, "a shared line needs at least two documents")

    @property
    def order(self) -> list[tuple[str, str]]:
        doc_order = ("doc_id", "descending" if self.keep_last else "ascending")
        return [
            ("high", "ascending"),
            ("low", "ascending"),
            doc_order,
            ("line_no", "ascending"),
        ]

    def hashed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the location and 128-bit key hash of each line whose key has at least `min_chars` code points."""
        lines = pc.split_pattern(batch["text"].fill_null(""), "\n")
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        is_long = pc.utf8_length(keys).to_numpy() >= self.min_chars
        digests = map(
            xxhash.xxh3_128_digest,
            keys.filter(is_long).cast(pa.binary()).to_numpy(zero_copy_only=False),
        )
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        row_indices = pc.list_parent_indices(lines).filter(is_long)
        line_no = spans(0, lines.value_lengths().to_numpy())[is_long].astype(np.int32)
        doc_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "text_crc")
        }
        return pa.record_batch(
            {"high": high, "low": low, **doc_columns, "line_no": line_no}
        )

    def judged(self, lines: pa.RecordBatch) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return a drop mask for the sorted `lines`, and the rows of the last key to carry over to the next batch."""
        starts, lengths = runs(lines["high"].to_numpy(), lines["low"].to_numpy())
        rank = _document_ranks(lines)
        n_documents = np.repeat(rank[starts + lengths - 1] + 1, lengths)
        last_start = starts.max(initial=0)
        return (rank > 0) & (n_documents >= self.min_documents), lines[
            last_start:
        ].filter(rank[last_start:] < self.min_documents)


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return (doc_id, text_crc, keep_runs) for each document with lines to drop. No text is shuffled.

    `keep_runs` is the run-length encoded bitmap: alternating counts of kept and dropped lines, starting with kept. Any
    remaining lines are kept. `text_crc` identifies the text that the bitmap was built for.

    Hashes are range-partitioned, sorted by document and position within each key, and streamed; the first document for
    a key keeps its lines. To limit skew, each input batch is ranked the same way first and lines already known to be
    duplicates bypass the sort, so even a hot key sends the lines of at most `min_documents` documents per batch.

    A null or empty text is treated as one empty line. Rows that share a doc_id count as one document, and rows with a
    null doc_id are skipped. Other columns are ignored, and an empty table produces no bitmaps.
    """
    ship_library(docs.sparkSession)

    def hash_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 32 << 20):
            lines = rule.hashed(batch).sort_by(rule.order)
            yield lines.append_column(
                "condemned", pa.array(_document_ranks(lines) >= rule.min_documents)
            )

    def find_duplicate_lines(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            lines = pa.concat_batches([*carryover, batch])
            drop_mask, pending = rule.judged(lines)
            carryover = [pending]
            yield lines.filter(drop_mask).select(_LINE_LOCATION_COLUMNS)

    texts = docs.select(
        col("doc_id").cast("long"), "text", _text_crc().alias("text_crc")
    ).dropna(subset="doc_id")
    with scratch_tables(docs.sparkSession) as materialise:
        lines = materialise(
            texts.mapInArrow(
                hash_lines,
                f"high bigint, low bigint, {_LINE_LOCATION_SCHEMA}, condemned boolean",
            )
        )
        sort_cols = [
            desc(name) if direction == "descending" else asc(name)
            for name, direction in rule.order
        ]
        sorted_lines = (
            lines.filter(~col("condemned"))
            .repartitionByRange("high", "low")
            .sortWithinPartitions(*sort_cols)
        )
        dropped = sorted_lines.mapInArrow(
            find_duplicate_lines, _LINE_LOCATION_SCHEMA
        ).union(lines.filter("condemned").select(*_LINE_LOCATION_COLUMNS))
        dropped_by_doc = dropped.groupBy("doc_id", "text_crc").agg(
            collect_set("line_no").alias("dropped")
        )
        return checkpoint_dataframe(
            dropped_by_doc.select(
                "doc_id",
                "text_crc",
                _run_length_encode(col("dropped")).alias("keep_runs"),
            )
        )


def apply_keep_bitmaps(
    docs: DataFrame,
    bitmaps: DataFrame,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return `docs` with only the kept lines in `text`, plus n_lines (before dropping) and n_dropped.

    The text is unchanged for rows without a bitmap, including null texts. Existing `n_lines` and `n_dropped` columns
    are replaced; all others are preserved.
    """
    estimated_bytes = bitmaps.agg(F.sum(80 + 4 * size("keep_runs"))).first()[0]
    # Alias the bitmap struct to the output column that later replaces it, to avoid column name collisions.
    packed = bitmaps.select(
        struct("doc_id", "text_crc", "keep_runs").alias("n_dropped")
    )
    join_condition = (col("doc_id") == col("n_dropped.doc_id")) & (
        _text_crc() == col("n_dropped.text_crc")
    )
    joined = docs.drop("n_dropped").join(
        broadcast_if_small(packed, estimated_bytes, broadcast_bytes),
        join_condition,
        "left",
    )

    keep_runs = col("n_dropped.keep_runs")
    lines = split(null_to_empty("text"), "\n")
    drop_mask = flatten(
        transform(keep_runs, lambda length, i: array_repeat(i % 2 == 1, length))
    )
    deduped_text = array_join(
        zip_with(
            lines,
            drop_mask,
            lambda line, is_dropped: when(~is_dropped.eqNullSafe(True), line),
        ),
        "\n",
    )
    return joined.withColumns(
        {
            "text": when(keep_runs.isNull() | isnull("text"), col("text")).otherwise(
                deduped_text
            ),
            "n_dropped": zeroifnull(array_size(array_remove(drop_mask, False))).cast(
                "long"
            ),
            "n_lines": size(lines).cast("long"),
        }
    )


def _text_crc() -> Column:
    return crc32(null_to_empty("text"))


def _document_ranks(lines: pa.RecordBatch) -> np.ndarray:
    """For each of the sorted `lines`, return the zero-based dense rank of its document within its key."""
    high, low, doc_ids = (lines[name].to_numpy() for name in ("high", "low", "doc_id"))
    starts, lengths = runs(high, low)
    group_ids = np.cumsum(key_change_mask(high, low, doc_ids))
    return group_ids - np.repeat(group_ids[starts], lengths)


def _run_length_encode(dropped_line_nos: Column) -> Column:
    next_line_nos = transform(dropped_line_nos, lambda line_no: line_no + 1)
    boundaries = sort_array(
        concat(
            array_except(dropped_line_nos, next_line_nos),
            array_except(next_line_nos, dropped_line_nos),
        )
    )
    return let(
        boundaries,
        lambda ends: transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1))),
    )
