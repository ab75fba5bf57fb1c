"""Remove long repeated passages using longest previous factors (LPF) computed from suffix arrays.

Building one suffix array for the whole corpus would take many cluster-wide sorts. However, suffixes only need to be
compared if they start with the same `min_bytes` window, and those share an anchor (see `fragments`). The steps are:

1. Split texts into fragments and shuffle only their digests. Deduplicate the fragments, keeping a count of each.
2. Fetch the text only for fragments that share an anchor, and partition them by anchor into groups of bounded size.
3. Build a suffix array per group to find the windows that have an earlier match, and the sources of those matches.
4. Split skewed anchors (too many fragments for one group) by repeating these steps on them with longer anchors.

The runs of unique windows, meaning those that trigger no removal, are then joined back to the documents as `fresh`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    substr,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from sigsieve.config import require
from sigsieve.llm.arrays import (
    to_flat_bytes,
    release_memory,
    runs,
    split_batches,
    spans,
)
from sigsieve.llm.expressions import let, evaluate_once, null_to_empty
from sigsieve.llm.fragments import split_into_fragments
from sigsieve.llm.suffix_array import longest_previous_factors
from sigsieve.llm.tables import (
    BROADCAST_THRESHOLD_BYTES,
    Materialiser,
    broadcast_if_small,
    scratch_tables,
)
from sigsieve.operators.joins import lookup_join
from sigsieve.runtime import checkpoint_dataframe, ship_library

_MAX_DOC_ID = 2**63 - 1
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]
# A piece is a whole document or a fragment that needs further splitting. `origin` is its offset in the document.
_PIECE_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "origin"]
_FRAGMENTS_SCHEMA = (
    "doc_id bigint, text_key bigint, origin int, copies bigint, "
    "start int, n_windows int, anchor bigint, recurs boolean, high bigint, low bigint"
)
_UNIQUE_RUNS_SCHEMA = "doc_id bigint, text_key bigint, start int, end int"


@dataclass(frozen=True)
class PassageDedupRule:
    """Settings for passage deduplication.

    A byte is removed if it lies in a `min_bytes` substring that also occurs earlier, ordered by doc_id and position.
    If `keep_first` is false, any other occurrence counts, so all copies are removed. `group_bytes` is the approximate
    amount of text per suffix array. Memory use is about 200 times that value, and it doesn't affect the result.
    """

    min_bytes: int = 400
    keep_first: bool = True
    group_bytes: int = 256 << 10

    def __post_init__(self):
        require(
            1 <= self.min_bytes <= 1 << 20, "min_bytes must lie between 1 and 2 ** 20"
        )
        require(self.group_bytes > 0, "group_bytes must be positive")

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor length per pass, up to the full window. Longer anchors are more selective but yield more fragments."""
        return sorted(
            {math.ceil(self.min_bytes * fraction) for fraction in (1 / 3, 15 / 16, 1)}
        )


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageDedupRule = PassageDedupRule(),
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove repeated passages from `docs` (doc_id, text), and add n_bytes, removed_spans and kept_bytes.

    Texts are compared as UTF-8 bytes, in their original form. Matches may overlap and occur within one text, but never
    cross text boundaries. `removed_spans` lists the maximal removed ranges as zero-based `start` and `end` offsets.
    `kept_bytes` holds the exact remaining bytes; `text` also drops any partial characters left at span boundaries.

    A null text stays null and has zero bytes. Each text is loaded in full by one task at a time, and the cost is
    linear in its length. A null doc_id sorts last, and ties on doc_id are broken by a hash of the text. Rows with the
    same doc_id and text are duplicates and get the same result, so with `keep_first` they all count as the first
    occurrence. Other columns are preserved, but existing columns with any of the three new names are overwritten.
    Empty input produces empty output.
    """
    ship_library(docs.sparkSession)
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    text_bytes = null_to_empty("text").cast("binary")
    pieces = docs.select(
        doc_id, xxhash64(text_bytes), lit(0), lit(1).cast("long"), text_bytes
    )
    pieces = pieces.toDF(*_PIECE_KEY_COLUMNS, "copies", "text")
    runs_per_pass = []
    with scratch_tables(docs.sparkSession) as materialise:
        for anchor_bytes in rule.anchor_lengths:
            unique_runs, pieces = _find_unique_windows(
                pieces, rule, anchor_bytes, materialise, broadcast_bytes
            )
            runs_per_pass.append(unique_runs)
            if pieces is None:
                break
        by_document = (
            reduce(DataFrame.union, runs_per_pass)
            .groupBy(*_DOCUMENT_KEY_COLUMNS)
            .agg(_merge_adjacent_runs(lit(True)).alias("fresh"))
        )
        # Nest the runs under an output column name that is overwritten later, to avoid collisions with input columns.
        unique_runs = checkpoint_dataframe(
            by_document.select(struct("*").alias("removed_spans"))
        )

    estimated_bytes = unique_runs.agg(
        F.sum(80 + 32 * F.size("removed_spans.fresh"))
    ).first()[0]
    join_condition = (doc_id == col("removed_spans.doc_id")) & (
        xxhash64(text_bytes) == col("removed_spans.text_key")
    )
    joined = docs.drop("removed_spans").join(
        broadcast_if_small(unique_runs, estimated_bytes, broadcast_bytes),
        join_condition,
        "left",
    )
    kept_spans_expr = _compute_kept_spans(
        col("removed_spans.fresh"), col("n_bytes"), rule.min_bytes
    )
    joined = joined.withColumn(
        "n_bytes", octet_length(null_to_empty("text"))
    ).withColumn("removed_spans", evaluate_once(kept_spans_expr))

    # Inside a lambda, an unqualified name would resolve to the new column of that name rather than the existing one.
    kept_spans = joined["removed_spans"]
    size = joined["n_bytes"]
    gaps = zip_with(
        array_prepend(kept_spans["end"], 0),
        array_append(kept_spans["start"], size),
        _make_span,
    )
    kept_slices = let(
        text_bytes,
        lambda text: transform(
            kept_spans, lambda span: _slice_bytes(text, span["start"], span["end"])
        ),
    )
    kept_slices = kept_slices.cast("array<string>")
    return joined.withColumns(
        {
            "text": when(
                isnotnull("text"),
                array_join(transform(kept_slices, _trim_partial_utf8), ""),
            ),
            "n_bytes": size.cast("long"),
            "removed_spans": F.filter(gaps, _is_non_empty_span),
            "kept_bytes": array_join(kept_slices, "").cast("binary"),
        }
    )


def _find_unique_windows(
    pieces: DataFrame,
    rule: PassageDedupRule,
    anchor_bytes: int,
    materialise: Materialiser,
    broadcast_bytes: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the unique runs resolved at this anchor length, and any fragments of skewed anchors as new pieces."""
    overlap = rule.min_bytes - 1
    end = col("start") + col("n_windows")
    hashed_fragments = pieces.mapInArrow(
        partial(
            _hash_fragments, window_bytes=rule.min_bytes, anchor_bytes=anchor_bytes
        ),
        _FRAGMENTS_SCHEMA,
    )
    first_occurrence = F.min(
        struct(
            *_DOCUMENT_KEY_COLUMNS,
            "start",
            end.alias("end"),
            "origin",
            "anchor",
            "recurs",
        )
    ).alias("first")
    deduplicated = materialise(
        hashed_fragments.groupBy("high", "low")
        .agg(first_occurrence, F.sum("copies").alias("copies"))
        .select("first.*", "copies")
    )

    load_bytes = F.sum(col("end") - col("start") + overlap).alias("load")
    anchors = deduplicated.groupBy("anchor").agg(
        load_bytes, ((count("*") > 1) | F.max("recurs")).alias("is_shared")
    )
    is_skewed = (col("load") > rule.group_bytes) & lit(anchor_bytes < rule.min_bytes)
    anchors = materialise(
        anchors.filter("is_shared").select(
            "anchor", "load", is_skewed.alias("is_crowded")
        )
    )
    total_load_bytes, has_skew = anchors.agg(
        zeroifnull(F.sum("load")), F.max("is_crowded")
    ).first()

    flagged = lookup_join(
        deduplicated,
        anchors.drop("load"),
        ["anchor"],
        "text_key",
        "left",
        broadcast_bytes // 64,
    )
    is_unshared = isnull("is_crowded")
    may_be_unique = (col("copies") == 1) | lit(rule.keep_first)
    shared_fragments = collect_list(
        when(~is_unshared, struct("start", "end", "copies", "anchor", "is_crowded"))
    )
    by_piece = flagged.groupBy(*_PIECE_KEY_COLUMNS).agg(
        _merge_adjacent_runs(is_unshared & may_be_unique).alias("fresh"),
        shared_fragments.alias("wanted"),
    )
    by_piece = materialise(by_piece)

    def extract_fragments(text: Column) -> Column:
        def with_text(fragment: Column) -> Column:
            start = fragment["start"] - col("origin")
            end = fragment["end"] - col("origin")
            return fragment.withField("text", _slice_bytes(text, start, end + overlap))

        return transform("wanted", with_text)

    fetch_requests = by_piece.filter(F.size("wanted") > 0).drop("fresh")
    fetch_requests = broadcast_if_small(
        fetch_requests,
        fetch_requests.agg(F.sum(80 + 56 * F.size("wanted"))).first()[0],
        broadcast_bytes,
    )
    fragments = (
        pieces.join(fetch_requests, _PIECE_KEY_COLUMNS)
        .select(*_DOCUMENT_KEY_COLUMNS, inline(let(col("text"), extract_fragments)))
        .distinct()
    )
    fragments = materialise(fragments) if has_skew else fragments

    group_id = pmod("anchor", lit(total_load_bytes // rule.group_bytes + 1))
    groups = (
        fragments.filter("NOT is_crowded")
        .withColumn("group", group_id)
        .groupBy("group")
    )
    group_runs = groups.applyInArrow(
        lambda table: _fresh_in_group(table, rule), _UNIQUE_RUNS_SCHEMA
    )
    skewed_pieces = fragments.filter("is_crowded").select(
        *_DOCUMENT_KEY_COLUMNS, col("start").alias("origin"), "copies", "text"
    )
    return by_piece.select(*_DOCUMENT_KEY_COLUMNS, inline("fresh")).union(group_runs), (
        skewed_pieces if has_skew else None
    )


def _hash_fragments(
    batches: Iterable[pa.RecordBatch], window_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split pieces into fragments and replace each fragment's text with a 128-bit digest."""
    for batch in split_batches(batches, 4096 * (window_bytes - anchor_bytes + 64)):
        data, offsets = to_flat_bytes(batch["text"])
        fragments, view = (
            split_into_fragments(data, offsets, window_bytes, anchor_bytes),
            data.data,
        )
        starts = offsets[fragments.row] + fragments.start
        bounds = zip(
            starts.tolist(),
            (starts + fragments.n_windows + window_bytes - 1).tolist(),
            strict=True,
        )
        digests = b"".join(
            [xxhash.xxh3_128_digest(view[start:end]) for start, end in bounds]
        )
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(fragments.row)
                    for name in (*_PIECE_KEY_COLUMNS, "copies")
                },
                "start": (
                    batch["origin"].to_numpy()[fragments.row] + fragments.start
                ).astype(np.int32),
                "n_windows": fragments.n_windows.astype(np.int32),
                "anchor": fragments.anchor,
                "recurs": fragments.recurs,
                "high": high,
                "low": low,
            }
        )


def _fresh_in_group(fragments: pa.Table, rule: PassageDedupRule) -> pa.Table:
    """Return the runs of unique windows in a group of deduplicated fragments.

    The group must include every fragment that contains a copy of any of its windows.
    """
    fragments = fragments.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY_COLUMNS, "start")]
    )
    data, offsets = to_flat_bytes(fragments["text"].combine_chunks())
    n_windows = np.diff(offsets) - rule.min_bytes + 1
    fragment_idx = np.repeat(np.arange(len(fragments)), n_windows)
    positions = spans(offsets[:-1], n_windows)

    match_lengths, sources = longest_previous_factors(data, offsets, positions)
    is_repeated = match_lengths >= rule.min_bytes
    if not rule.keep_first:
        # The source of a window's second occurrence is always its first, so this flags every first occurrence.
        is_repeated[sources[is_repeated]] = True
        is_repeated |= fragments["copies"].to_numpy()[fragment_idx] > 1

    run_starts, run_lengths = runs(fragment_idx, is_repeated)
    run_starts, run_lengths = (
        run_starts[~is_repeated[run_starts]],
        run_lengths[~is_repeated[run_starts]],
    )
    unique_runs = fragments.select([*_DOCUMENT_KEY_COLUMNS, "start"]).take(
        fragment_idx[run_starts]
    )
    start = (
        unique_runs["start"].to_numpy()
        + positions[run_starts]
        - offsets[fragment_idx[run_starts]]
    ).astype(np.int32)
    release_memory()
    return pa.table(
        {name: unique_runs[name] for name in _DOCUMENT_KEY_COLUMNS}
        | {"start": start, "end": start + run_lengths.astype(np.int32)}
    )


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _is_non_empty_span(span: Column) -> Column:
    return span["start"] < span["end"]


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return substr(text, start + 1, end - start)


def _merge_adjacent_runs(condition: Column) -> Column:
    """Aggregate the disjoint (`start`, `end`) runs of rows matching `condition`, sorted and merged where adjacent."""

    def merge(intervals: Column) -> Column:
        starts = intervals["start"]
        ends = intervals["end"]
        return zip_with(
            sort_array(array_except(starts, ends)),
            sort_array(array_except(ends, starts)),
            _make_span,
        )

    return let(collect_list(when(condition, struct("start", "end"))), merge)


def _compute_kept_spans(unique_runs: Column, size: Column, window_bytes: int) -> Column:
    """Return the byte spans of a text that are covered only by unique windows."""

    def to_kept_span(run: Column) -> Column:
        start = when(run["start"] > 0, run["start"] + window_bytes - 1).otherwise(0)
        return _make_span(
            start, when(run["end"] + window_bytes <= size, run["end"]).otherwise(size)
        )

    kept_spans = F.filter(transform(unique_runs, to_kept_span), _is_non_empty_span)
    return when(size < window_bytes, array(_make_span(lit(0), size))).otherwise(
        coalesce(kept_spans, array())
    )


def _trim_partial_utf8(rest: Column) -> Column:
    return coalesce(try_validate_utf8(rest), btrim(make_valid_utf8(rest), lit("�")))
