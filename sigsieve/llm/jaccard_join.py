"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, represented by its smallest doc_id. `segment_index`
generates candidate pairs of classes with no false negatives, and each candidate is then verified on the actual words.

All functions read only `doc_id` and `text`. A text that is null or has no words has an empty set and matches nothing.
Rows that share a doc_id are treated as one document, with one of their texts chosen deterministically. Rows with a null
doc_id are ignored. The similarity threshold is inclusive, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from sigsieve.llm.arrays import iter_releasing_memory, split_batches
from sigsieve.llm.components import find_connected_components
from sigsieve.llm.segment_index import (
    SkewedSetIndex,
    max_pair_distance,
    aggregate_posting_lists,
    prefix_columns,
)
from sigsieve.llm.segments import SimilarityRule
from sigsieve.llm.tables import Materialiser, broadcast_if_small, scratch_tables
from sigsieve.operators.joins import lookup_join
from sigsieve.runtime import checkpoint_dataframe, ship_library


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of classes, and the class membership of every document.

    Pairs are (left_id, right_id, n_shared, n_union) with left_id < right_id, and members are (doc_id, n_shingles,
    class_id). A cluster of near-duplicates has quadratically many pairs; `find_similarity_components` avoids them.
    """
    with scratch_tables(docs.sparkSession) as materialise:
        inputs = _JoinInputs(docs, similarity, materialise)
        pairs = (
            inputs.pairs.union(inputs.index.open_pairs()).distinct()
            if inputs.index
            else inputs.pairs
        )
        members = inputs.members.select(
            "doc_id", col("size").alias("n_shingles"), "class_id"
        )
        return checkpoint_dataframe(inputs.verified(pairs)), checkpoint_dataframe(
            members
        )


def find_similarity_components(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return doc_id, n_shingles, component_id (smallest doc_id in the connected component) and class_id per document.

    Skewed sets are first compared with the pivots of their posting lists. Pairs that are already connected after that
    need no verification, so the cost of a cluster of near-duplicates is linear in its size.
    """
    with scratch_tables(docs.sparkSession) as materialise:
        inputs = _JoinInputs(docs, similarity, materialise)
        pairs = (
            inputs.pairs.union(inputs.index.pivot_pairs())
            if inputs.index
            else inputs.pairs
        )
        components = find_connected_components(inputs.verified(pairs), materialise)
        if inputs.index:
            extra_edges = materialise(
                inputs.verified(inputs.index.open_pairs(components)).select(
                    "left_id", "right_id"
                )
            )
            if not extra_edges.isEmpty():
                components = find_connected_components(
                    extra_edges.union(components), materialise
                )
        assigned = lookup_join(
            inputs.members,
            components.toDF("class_id", "component_id"),
            ["class_id"],
            "doc_id",
            "left",
        )
        component_id = coalesce("component_id", "class_id").alias("component_id")
        return checkpoint_dataframe(
            assigned.select(
                "doc_id", col("size").alias("n_shingles"), component_id, "class_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows of `docs` whose doc_id is null or the smallest in its component, preserving all columns."""
    duplicate_ids = (
        find_similarity_components(docs, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicate_ids, 16 * duplicate_ids.count()),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )


class _JoinInputs:
    """Inputs shared by `find_similar_pairs` and `find_similarity_components`.

    `members` maps each document to its class, `pairs` holds the candidate pairs from short posting lists, and `index`
    holds the skewed sets, or is None if there are none.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityRule, materialise: Materialiser
    ):
        ship_library(docs.sparkSession)
        self._similarity = similarity
        docs = docs.select(col("doc_id").cast("long"), "text").filter(
            col("doc_id").isNotNull()
        )
        hashed = docs.withColumn("text_hash", xxhash64("text"))
        self.members = _assign_classes(hashed, similarity, materialise)
        representatives = self.members.filter("doc_id = class_id")

        postings = materialise(
            aggregate_posting_lists(
                docs, similarity, self.members.agg(F.sum("size")).first()[0] or 0
            )
        )
        long_postings = postings.filter(col("right_id").isNull()).withColumnRenamed(
            "left_id", "doc_id"
        )
        self.pairs = materialise(
            self._promising(
                postings, long_postings, representatives.select("doc_id", "size")
            )
        )

        unskewed_counts = long_postings.groupBy("doc_id").agg(
            F.min(col("n_segments") - col("n")).alias("quiet")
        )
        is_skewed = col("quiet") * similarity.percent <= col("size") * (
            100 - similarity.percent
        )
        paired_ids = self.pairs.select(
            explode(array("left_id", "right_id")).alias("doc_id")
        ).distinct()
        candidates = representatives.join(unskewed_counts, "doc_id", "left").join(
            paired_ids.withColumn("paired", lit(True)), "doc_id", "left"
        )
        candidates = materialise(
            candidates.filter(col("paired") | is_skewed).select(
                "doc_id", "text_hash", "size", "quiet"
            )
        )
        texts = hashed.join(
            broadcast_if_small(candidates, 64 * candidates.count()),
            ["doc_id", "text_hash"],
        )
        self._texts = materialise(texts.drop("text_hash").dropDuplicates(["doc_id"]))
        skewed_docs = self._texts.filter(is_skewed)
        self.index = (
            None
            if skewed_docs.isEmpty()
            else SkewedSetIndex(skewed_docs, similarity, materialise)
        )

    def _promising(
        self, postings: DataFrame, long_postings: DataFrame, sizes: DataFrame
    ) -> DataFrame:
        """Return the class pairs from short posting lists that could share enough segments, counting long lists too."""
        pairs = postings.filter(col("right_id").isNotNull())
        for side in ("left", "right"):
            long_counts = long_postings.select(
                col("doc_id").alias(f"{side}_id"),
                "band",
                col("n").alias(f"{side}_long"),
            )
            pairs = pairs.join(prefix_columns(sizes, side), f"{side}_id").join(
                long_counts, [f"{side}_id", "band"], "left"
            )
        min_mismatches = (
            col("n_segments")
            - col("n")
            - least(zeroifnull("left_long"), zeroifnull("right_long"))
        )
        min_distance = greatest(
            min_mismatches, F.abs(col("left_size") - col("right_size"))
        )
        return (
            pairs.filter(min_distance <= max_pair_distance(self._similarity))
            .select("left_id", "right_id")
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the similarity threshold, with their exact intersection and union sizes."""
        similarity = self._similarity

        def compare_pairs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            get_shingles = lru_cache(maxsize=2)(similarity.exact_set)
            for batch in iter_releasing_memory(batches):
                n_shared, n_union = [], []
                for texts in zip(batch["left_text"], batch["right_text"], strict=True):
                    left, right = (get_shingles(text.as_py()) for text in texts)
                    n_shared.append(len(left & right))
                    n_union.append(len(left) + len(right) - n_shared[-1])
                counts = {
                    "n_shared": pa.array(n_shared, pa.int64()),
                    "n_union": pa.array(n_union, pa.int64()),
                }
                yield pa.record_batch(
                    {
                        "left_id": batch["left_id"],
                        "right_id": batch["right_id"],
                        **counts,
                    }
                )

        texts = self._texts.select("doc_id", col("text").cast("binary"))
        # Pivots are on the left. Joining them last lets Spark split their skewed partitions by the right texts' size.
        text_pairs = pairs.join(prefix_columns(texts, "right"), "right_id").join(
            prefix_columns(texts, "left"), "left_id"
        )
        compared = text_pairs.mapInArrow(
            compare_pairs,
            "left_id bigint, right_id bigint, n_shared bigint, n_union bigint",
        )
        return compared.filter(
            100 * col("n_shared") >= similarity.percent * col("n_union")
        )


def _assign_classes(
    docs: DataFrame, similarity: SimilarityRule, materialise: Materialiser
) -> DataFrame:
    """Return (doc_id, text_hash, size, class_id) for every distinct doc_id."""

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = similarity.hashed_sets(batch["text"])
            key_columns = {name: batch[name] for name in ("doc_id", "text_hash")}
            yield pa.record_batch(
                key_columns | {"size": sets.sizes, "digest": sets.digests()}
            )

    sets = docs.mapInArrow(
        compute_digests, "doc_id bigint, text_hash bigint, size bigint, digest binary"
    )
    sets = sets.groupBy("doc_id").agg(
        F.max(struct("size", "text_hash", "digest")).alias("set")
    )
    sets = materialise(sets.select("doc_id", "set.*"))
    classes = (
        sets.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("class_id"), count("*").alias("n"))
    )
    assigned = lookup_join(
        sets,
        materialise(classes.filter("n > 1").drop("n")),
        ["digest"],
        "doc_id",
        "left",
    )
    return materialise(
        assigned.select(
            "doc_id",
            "text_hash",
            "size",
            coalesce("class_id", "doc_id").alias("class_id"),
        )
    )
