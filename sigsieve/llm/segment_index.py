"""Generate candidate pairs for the Jaccard join using the pigeonhole principle over segments of the shingle universe.

Each segment of a set gets an allowance of 0, 1 or 2, such that the total exceeds the set's maximum distance to a
similar set. Any similar set must then differ in some segment by less than that segment's allowance: its subset there is
either identical or differs by one shingle. Allowances are allocated to minimise the number of candidates (Deng, Li, Wen
and Feng, "An efficient partition based method for exact set similarity joins", 2015).

Most sets have enough segments with short posting lists to give only those an allowance of 1; `aggregate_posting_lists`
handles these. Only the remaining, skewed sets need allowances of 2, so only they are indexed in `SkewedSetIndex` with
their one-deletion neighbourhoods, which are several times larger than the subsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sigsieve.llm.arrays import (
    to_binary_array,
    to_flat_bytes,
    runs,
    splitmix64,
    split_batches,
    spans,
)
from sigsieve.llm.expressions import integer_divide
from sigsieve.llm.segments import SKETCH_LONGS, SimilarityRule
from sigsieve.llm.tables import Materialiser
from sigsieve.operators.joins import lookup_join

MAX_SHORT_LIST_SIZE = 8
ENTRIES_PER_BUCKET = 1 << 20
MEMBERS_PER_TILE = 512
_MIN_BUCKETS = 512


class _IndexEntries(NamedTuple):
    """Entries in one bucket of the subset index. A negative band flags an entry in a known long posting list."""

    key: np.ndarray
    doc_id: np.ndarray
    band: np.ndarray

    def take(self, rows: np.ndarray) -> _IndexEntries:
        return _IndexEntries(*(column[rows] for column in self))


_ENTRY_TYPES = _IndexEntries(np.uint32, np.int64, np.int8)


def max_pair_distance(similarity: SimilarityRule) -> Column:
    """Return the maximum number of shingles by which similar sets of `left_size` and `right_size` can differ."""
    total_size = col("left_size") + col("right_size")
    return integer_divide(
        total_size * (100 - similarity.percent), 100 + similarity.percent
    )


def prefix_columns(df: DataFrame, side: str) -> DataFrame:
    """Prefix document columns with one side of a pair, e.g. doc_id becomes left_id and size becomes left_size."""
    return df.toDF(*(f"{side}_{name.removeprefix('doc_')}" for name in df.columns))


def aggregate_posting_lists(
    docs: DataFrame, similarity: SimilarityRule, total_shingles: int
) -> DataFrame:
    """Index all documents' segment subsets and aggregate the posting lists to (left_id, right_id, band, n_segments, n).

    If right_id is set, `n` counts the lists of at most `MAX_SHORT_LIST_SIZE` entries that contain both documents. If it
    is null, `n` counts the longer lists that contain the left document. Entries are packed by bucket for the shuffle,
    with signatures truncated to 32 bits; a hash collision can only add candidates.
    """
    n_entries = 3 * total_shingles * (100 - similarity.percent) // similarity.percent
    n_buckets = max(_MIN_BUCKETS, n_entries // ENTRIES_PER_BUCKET)

    def pack_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            signatures = similarity.signatures(similarity.hashed_sets(batch["text"]))
            entries = _IndexEntries(
                signatures.value,
                batch["doc_id"].to_numpy()[signatures.row],
                signatures.band,
            )
            # A few entries are enough to identify a long list. Flag and salt the rest to avoid bucket skew.
            redundant_rows = _find_redundant_rows(entries.key)
            entries.key[redundant_rows] += splitmix64(redundant_rows)
            entries.band[redundant_rows] ^= -1
            bucket = ((entries.key >> np.uint64(32)) % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(bucket, kind="stable")
            starts, _ = runs(bucket[order])
            packed = {
                name: to_binary_array(
                    column.astype(dtype)[order], np.append(starts, len(order))
                ).cast(pa.binary())
                for name, column, dtype in zip(
                    _IndexEntries._fields, entries, _ENTRY_TYPES, strict=True
                )
            }
            yield pa.record_batch(
                {"bucket": bucket[order[starts]].astype(np.int64), **packed}
            )

    def to_record_batch(
        entries: _IndexEntries, right_ids: np.ndarray | None = None
    ) -> pa.RecordBatch:
        band = np.maximum(entries.band, ~entries.band)
        return pa.record_batch(
            {
                "left_id": entries.doc_id,
                "right_id": (
                    pa.nulls(len(band), pa.int64()) if right_ids is None else right_ids
                ),
                "band": band,
                "n_segments": similarity.band_segments[band],
            }
        )

    def scan_posting_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = _IndexEntries(*(np.empty(0, dtype) for dtype in _ENTRY_TYPES))
        buffer_limit = 2 * ENTRIES_PER_BUCKET
        for batch in batches:
            incoming = _IndexEntries(
                *(
                    to_flat_bytes(batch[name])[0].view(dtype)
                    for name, dtype in _ENTRY_TYPES._asdict().items()
                )
            )
            yield to_record_batch(incoming.take(incoming.band < 0))
            buffered = _IndexEntries(
                *map(
                    np.concatenate,
                    zip(buffered, incoming.take(incoming.band >= 0), strict=True),
                )
            )
            if len(buffered.key) > buffer_limit:
                redundant_rows = _find_redundant_rows(buffered.key)
                yield to_record_batch(buffered.take(redundant_rows))
                buffered = _IndexEntries(
                    *(np.delete(column, redundant_rows) for column in buffered)
                )
                buffer_limit = max(buffer_limit, 2 * len(buffered.key))
        buffered = buffered.take(np.argsort(buffered.key))
        starts, lengths = runs(buffered.key)
        is_long = lengths > MAX_SHORT_LIST_SIZE
        is_short = (lengths > 1) & (lengths <= MAX_SHORT_LIST_SIZE)
        yield to_record_batch(buffered.take(spans(starts[is_long], lengths[is_long])))
        member_rows = spans(starts[is_short], lengths[is_short])
        n_following = (
            np.repeat(starts[is_short] + lengths[is_short], lengths[is_short])
            - member_rows
            - 1
        )
        first = buffered.take(np.repeat(member_rows, n_following))
        second = buffered.take(spans(member_rows + 1, n_following))
        is_pair = (first.band == second.band) & (first.doc_id != second.doc_id)
        left = first._replace(doc_id=np.minimum(first.doc_id, second.doc_id))
        yield to_record_batch(
            left.take(is_pair), np.maximum(first.doc_id, second.doc_id)[is_pair]
        )

    # Which entries are flagged depends on the batch contents, so sort to keep batches deterministic on task retries.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    buckets = sorted_docs.mapInArrow(
        pack_entries, "bucket bigint, key binary, doc_id binary, band binary"
    ).groupBy("bucket")
    matches = buckets.applyInArrow(
        scan_posting_lists,
        "left_id bigint, right_id bigint, band tinyint, n_segments bigint",
    )
    return matches.groupBy(*matches.columns).agg(count("*").alias("n"))


def _find_redundant_rows(keys: np.ndarray) -> np.ndarray:
    """Return the row indices that can be dropped while keeping every long list above `MAX_SHORT_LIST_SIZE` entries."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    n_keep = MAX_SHORT_LIST_SIZE + 1
    return order[n_keep:][sorted_keys[n_keep:] == sorted_keys[:-n_keep]]


class SkewedSetIndex:
    """Inverted index of skewed sets' subsets and one-deletion neighbourhoods, with the lists each set must probe.

    `crowded` holds the skewed sets, with columns doc_id, text, size and `quiet` (the number of segments in which the
    set is not in a long posting list). A posting list is keyed by a signature and by whether its members have that
    subset as is or after a deletion.
    """

    _LIST = ("signature", "deleted")

    def __init__(
        self, crowded: DataFrame, similarity: SimilarityRule, materialise: Materialiser
    ):
        self._similarity = similarity
        self._store = materialise
        subset_postings = self._signatures(crowded, False)
        # Deletion variants are never matched to each other, so keep only those that equal some set's full subset.
        subset_signatures = materialise(subset_postings.select("signature").distinct())
        deletion_postings = lookup_join(
            self._signatures(crowded, True), subset_signatures, ["signature"], "doc_id"
        )
        self._postings = materialise(subset_postings.unionByName(deletion_postings))
        pivot = F.min(struct("quiet", "doc_id"))["doc_id"].alias("pivot")
        self._lists = materialise(
            self._postings.groupBy(*self._LIST).agg(count("*").alias("length"), pivot)
        )
        self._probes = materialise(self._allocate())
        self._sets = materialise(self._sketches(crowded))

    def _signatures(self, crowded: DataFrame, one_deleted: bool) -> DataFrame:
        similarity = self._similarity

        def compute_signatures(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, 1 << 20):
                signatures = similarity.signatures(
                    similarity.hashed_sets(batch["text"]), one_deleted
                )
                doc_columns = {
                    name: batch[name].take(signatures.row)
                    for name in ("doc_id", "size", "quiet")
                }
                signature_columns = {
                    "band": signatures.band,
                    "segment": signatures.segment,
                    "signature": signatures.value.view(np.int64),
                }
                yield pa.record_batch(doc_columns | signature_columns)

        schema = "doc_id bigint, size bigint, quiet bigint, band bigint, segment bigint, signature bigint"
        return crowded.mapInArrow(compute_signatures, schema).withColumn(
            "deleted", lit(one_deleted)
        )

    def _sketches(self, crowded: DataFrame) -> DataFrame:
        similarity = self._similarity

        def compute_sketches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                sketches = list(similarity.hashed_sets(batch["text"]).sketches())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "size": batch["size"],
                        "sketch": sketches,
                    }
                )

        return crowded.mapInArrow(
            compute_sketches, "doc_id bigint, size bigint, sketch array<bigint>"
        )

    def _allocate(self) -> DataFrame:
        """Greedily increment each set's allowances, cheapest first, until their sum exceeds its maximum distance."""

        def make_probe(allowance: int, deleted: bool) -> Column:
            return struct(
                lit(allowance).alias("allowance"), lit(deleted).alias("deleted")
            )

        probe_options = when(col("deleted"), array(make_probe(2, False))).otherwise(
            array(make_probe(1, False), make_probe(2, True))
        )
        probes = self._postings.select(
            "doc_id", "size", "band", "segment", "signature", inline(probe_options)
        )
        probes = lookup_join(
            probes, self._lists, self._LIST, "doc_id", "left"
        ).repartition("doc_id", "band")
        n_candidates = coalesce("length", lit(0)) - (col("allowance") == 1).cast("long")
        allowance_window = Window.partitionBy("doc_id", "band", "segment").orderBy(
            "allowance"
        )
        cost_window = Window.partitionBy("doc_id", "band").orderBy(
            "cost", "allowance", "segment"
        )
        max_distance = integer_divide(
            col("size") * (100 - self._similarity.percent), self._similarity.percent
        )
        return (
            probes.withColumn("cost", F.sum(n_candidates).over(allowance_window))
            .withColumn("raised", dense_rank().over(cost_window))
            .filter((col("raised") <= max_distance + 1) & (n_candidates > 0))
            .select("doc_id", *self._LIST, "length", "pivot")
        )

    def _may_be_similar(self) -> Column:
        hamming_distance = sum(
            bit_count(col("left_sketch")[i].bitwiseXOR(col("right_sketch")[i]))
            for i in range(SKETCH_LONGS)
        )
        return greatest(
            hamming_distance, F.abs(col("left_size") - col("right_size"))
        ) <= max_pair_distance(self._similarity)

    def pivot_pairs(self) -> DataFrame:
        """Pair each set with the pivot (most representative member) of every posting list it probes.

        These pairs are enough to connect most near-duplicates.
        """
        pairs = self._probes.select(
            col("pivot").alias("left_id"), col("doc_id").alias("right_id")
        )
        pairs = pairs.filter("left_id != right_id").distinct()
        pairs = pairs.join(prefix_columns(self._sets, "right"), "right_id").join(
            prefix_columns(self._sets, "left"), "left_id"
        )
        return pairs.filter(self._may_be_similar()).select("left_id", "right_id")

    def open_pairs(self, components: DataFrame | None = None) -> DataFrame:
        """Return all candidate pairs, except those already connected in `components` (doc_id, component_id).

        Within a posting list, members of the pivot's component are never joined to each other. Long lists are split
        into tiles to limit skew.
        """
        sets = self._sets.withColumn("group", col("doc_id"))
        if components is not None:
            sets = self._sets.join(components, "doc_id", "left")
            sets = self._store(
                sets.withColumn("group", coalesce("component_id", "doc_id")).drop(
                    "component_id"
                )
            )
        pivots = sets.select(
            col("doc_id").alias("pivot"), col("group").alias("pivot_group")
        )
        probed_lists = self._probes.drop("doc_id").distinct().join(pivots, "pivot")
        n_tiles = ceil(col("length") / MEMBERS_PER_TILE).alias("tiles")
        probed_lists = self._store(
            probed_lists.select(*self._LIST, "pivot_group", n_tiles)
        )

        def join_metadata(df: DataFrame, side: str) -> DataFrame:
            df = lookup_join(
                df.select("doc_id", *self._LIST), probed_lists, self._LIST, "doc_id"
            )
            return df.withColumnRenamed("doc_id", f"{side}_id").join(
                prefix_columns(sets, side), f"{side}_id"
            )

        members = join_metadata(self._postings, "left").withColumns(
            {
                "with_pivot": col("left_group") == col("pivot_group"),
                "tile": pmod(xxhash64("left_id"), "tiles"),
            }
        )
        in_pivot_component = col("right_group") == col("pivot_group")
        probes = (
            join_metadata(self._probes, "right")
            .withColumn(
                "with_pivot",
                explode(
                    when(in_pivot_component, lit([False])).otherwise(lit([False, True]))
                ),
            )
            .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        )
        candidates = probes.join(
            members.hint("merge"), [*self._LIST, "with_pivot", "tile"]
        )
        is_unconnected_pair = (col("left_id") < col("right_id")) & (
            col("left_group") != col("right_group")
        )
        return (
            candidates.filter(is_unconnected_pair & self._may_be_similar())
            .select("left_id", "right_id")
            .distinct()
        )
