"""Audit what each document filter removes under every filter order, updating incrementally as new files arrive.

A document's mask has one bit per filter that it fails, and the whole audit is derived from counts by part and mask.
All filters but the last are stateless. The last is the duplicate filter: it fails a document if one with a smaller
doc_id has the same text, and that document may arrive later. The stream therefore keeps the smallest id seen for each
text as keyed state. When a smaller id arrives, the previous document's mask is retracted from its part's counters and
the document is counted again as a duplicate.

Texts are read once and never shuffled; only digests and masks are.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    conv,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    substring,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sigsieve.config import require
from sigsieve.llm.arrays import runs
from sigsieve.llm.expressions import let, evaluate_once, null_to_empty
from sigsieve.runtime import settle_worker, ship_library
from sigsieve.session import clone_session
from sigsieve.sources import files
from sigsieve.sources.commits import CommitLog

# A predicate on a text and its array of words; true if the text fails the filter.
Rule = Callable[[Column, Column], Column]

DEFAULT_RULES: Mapping[str, Rule] = {
    "A": lambda text, words: size(words) < 100,
    "B": lambda text, words: 100.0 * size(array_distinct(words)) < 80.0 * size(words),
    "C": lambda text, words: 100.0 * regexp_count(text, lit("[A-Z]"))
    > 10.0 * length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
}

_MAX_DOC_ID = 2**63 - 1
_COUNTER_KEY_COLUMNS = ["part", "mask", "good", "toxic"]
_COUNTERS_SCHEMA = "part string, mask int, good boolean, toxic boolean, n bigint"
_CANDIDATES_SCHEMA = f"high bigint, low bigint, doc_id bigint, {_COUNTERS_SCHEMA}"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Otherwise each partition's state store preallocates 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Filters:
    """The filters to audit: `rules` keyed by letter, and the letter of the `duplicate` filter.

    The duplicate filter fails a document if one with a smaller doc_id has the same text.
    """

    rules: Mapping[str, Rule] = field(default_factory=lambda: DEFAULT_RULES)
    duplicate: str = "E"

    def __post_init__(self):
        require(
            len(set(self.letters)) == len(self.letters) == len(self.rules) + 1,
            "each filter needs its own letter",
        )
        require(
            len(self.letters) <= 7,
            "more than seven filters have too many orders to list",
        )

    @property
    def letters(self) -> str:
        return "".join(self.rules) + self.duplicate

    def bits(self, letters: str) -> int:
        return sum(1 << self.letters.index(letter) for letter in letters)

    def mask(self, text: Column) -> Column:
        """Return the bitmask of the rules that a text fails. Words are split on ASCII whitespace."""

        def build_mask(words: Column) -> Column:
            bits = (
                when(rule(text, words), self.bits(letter)).otherwise(0)
                for letter, rule in self.rules.items()
            )
            return sum(bits, lit(0))

        return let(regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0), build_mask)


def update_mask_counts(
    spark: SparkSession,
    path: str,
    labels: DataFrame,
    output_dir: str,
    filters: Filters = Filters(),
    n_batches: int = 4,
    bytes_per_key: int = 1 << 20,
) -> DataFrame:
    """Update the counters in `output_dir` from the Parquet files at `path` and return (part, mask, good, toxic, n).

    Documents have doc_id, text and lang, which becomes their `part`; `labels` (doc_id, quality, toxic) flags them as
    `good` or `toxic` on arrival. All files not seen by an earlier call are processed, in micro-batches of up to
    1/`n_batches` of the table. Counters are committed with each batch, so an interrupted run resumes where it stopped.

    One Python call per text would cost more than the filtering itself, so texts are bucketed into shared state keys:
    one key per `bytes_per_key` of the table's size at the first call. Lower it if the table will grow many times over.

    A null text or lang is treated as empty, and each text is evaluated in full by a single task, whatever its length.
    A null doc_id sorts last. Repeated rows are each counted, and all rows that tie for a text's smallest id pass the
    duplicate filter. A document is good or toxic if any of its corresponding labels is 1. Other columns are ignored,
    and an empty table produces no counters.
    """
    require(summary := files.get_content_summary(spark, path), f"{path} doesn't exist")
    require(
        min(n_batches, bytes_per_key) >= 1,
        "n_batches and bytes_per_key must be positive",
    )
    ship_library(spark)
    if not files.exists(spark, keys_file := f"{output_dir}/state_keys.txt"):
        files.write_text(spark, keys_file, str(summary["bytes"] // bytes_per_key + 64))
    n_keys = int(files.read_text(spark, keys_file))
    duplicate = filters.bits(filters.duplicate)

    docs = _read_document_stream(
        clone_session(spark, _STATE_STORE_CONF), path, summary["bytes"] // n_batches + 1
    )
    candidates = _build_dedup_candidates(docs, labels, filters).mapInPandas(
        partial(_deduplicate_within_batches, duplicate=duplicate), _CANDIDATES_SCHEMA
    )
    deltas = (
        candidates.withColumn("key", pmod("high", lit(n_keys)))
        .groupBy("key")
        .applyInPandasWithState(
            lambda _, batches, state: _update_dedup_state(batches, state, duplicate),
            _COUNTERS_SCHEMA,
            "holders binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        counters = CommitLog(batch_df.sparkSession, f"{output_dir}/counters")
        totals = (
            batch_df.union(counters.read(_COUNTERS_SCHEMA))
            .groupBy(*_COUNTER_KEY_COLUMNS)
            .agg(F.sum("n").alias("n"))
        )
        counters.append(totals.where("n != 0"), batch_id, snapshot=True)

    writer = deltas.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    writer.foreachBatch(commit_batch).trigger(
        availableNow=True
    ).start().awaitTermination()
    return CommitLog(spark, f"{output_dir}/counters").read(_COUNTERS_SCHEMA)


def audit_filter_orders(counters: DataFrame, filters: Filters = Filters()) -> DataFrame:
    """Aggregate the output of `update_mask_counts` into document counts per part, filter_order and step (1-based).

    `kept` counts documents that pass this step and all earlier ones, and `removed` those that first fail at this step;
    `good_lost` and `toxic_lost` are subsets of `removed`. `redundant` counts documents that fail this step but were
    already removed, and `unique_fails` those that fail only this filter. `shapley` is the filter's `removed` summed
    over all orders, i.e. its Shapley value times the number of orders.
    """
    steps = [
        f"('{order}', {i + 1}, {filters.bits(letter)}, {filters.bits(order[:i])})"
        for order in map("".join, itertools.permutations(filters.letters))
        for i, letter in enumerate(order)
    ]
    exploded = counters.selectExpr(
        "*", f"inline(array({', '.join(steps)})) AS (filter_order, step, own, earlier)"
    )
    fails_step, fails_earlier = (
        col("mask").bitwiseAND(col(name)) != 0 for name in ("own", "earlier")
    )
    conditions = {
        "kept": ~fails_step & ~fails_earlier,
        "removed": fails_step & ~fails_earlier,
        "redundant": fails_step & fails_earlier,
        "unique_fails": col("mask") == col("own"),
        "good_lost": fails_step & ~fails_earlier & col("good"),
        "toxic_lost": fails_step & ~fails_earlier & col("toxic"),
    }
    sums = [
        F.sum(when(condition, col("n")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    audit = exploded.groupBy("part", "filter_order", "step", "own").agg(*sums)
    return audit.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", "own"))
    ).drop("own")


def _read_document_stream(
    spark: SparkSession, path: str, batch_bytes: int
) -> DataFrame:
    file_system, location = files.resolve_path(spark, path)
    # A file stream source accepts a directory or a glob pattern, but not a plain file path.
    source = (
        f"{path[:-1]}[{path[-1]}]"
        if file_system.getFileStatus(location).isFile()
        else path
    )
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    # By default Spark skips files whose timestamp is more than a week older than the newest file's.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        source
    )


def _build_dedup_candidates(
    docs: DataFrame, labels: DataFrame, filters: Filters
) -> DataFrame:
    """Build one deduplication candidate per document: 128 bits of its text digest, its id and its counter columns."""
    text = null_to_empty("text")
    evaluated = docs.select(
        col("doc_id").cast("long"),
        null_to_empty(col("lang").cast("string")).alias("part"),
        filters.mask(text).alias("mask"),
        evaluate_once(sha2(text, 256)).alias("digest"),
    )
    is_good = col("quality") == 1
    is_toxic = col("toxic") == 1
    flags = (
        labels.where(is_good | is_toxic)
        .groupBy("doc_id")
        .agg(F.max(is_good).alias("good"), F.max(is_toxic).alias("toxic"))
    )
    high, low = (
        conv(substring("digest", start, 16), 16, -10).cast("long") for start in (1, 17)
    )
    return evaluated.join(flags, "doc_id", "left").select(
        high.alias("high"),
        low.alias("low"),
        coalesce("doc_id", lit(_MAX_DOC_ID)).alias("doc_id"),
        "part",
        "mask",
        *(col(flag).eqNullSafe(True).alias(flag) for flag in ("good", "toxic")),
        lit(1).cast("long").alias("n"),
    )


def _split_first_and_duplicates(
    candidates: pd.DataFrame,
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split candidates into canonical rows, which have the smallest doc_id for their text, and duplicates."""
    high, low, doc_id = (
        candidates[name].to_numpy() for name in ("high", "low", "doc_id")
    )
    order = np.lexsort([doc_id, low, high])
    starts, lengths = runs(high[order], low[order])
    is_canonical = doc_id[order] == np.repeat(doc_id[order[starts]], lengths)
    return candidates.take(order[is_canonical]), candidates.take(order[~is_canonical])


def _deduplicate_within_batches(
    batches: Iterable[pd.DataFrame], duplicate: int
) -> Iterator[pd.DataFrame]:
    """Deduplicate each batch before the shuffle, so even a hot text sends one candidate per batch to its state key.

    Duplicates found here are final. They are emitted as one count per counter, under a key that varies by batch.
    """
    settle_worker()
    for batch in filter(len, batches):
        canonical, duplicates = _split_first_and_duplicates(batch)
        yield canonical.groupby(
            ["high", "low", "doc_id", *_COUNTER_KEY_COLUMNS], as_index=False
        ).sum()
        if len(duplicates):
            counts = (
                duplicates.assign(mask=duplicates["mask"] | duplicate)
                .groupby(_COUNTER_KEY_COLUMNS, as_index=False)["n"]
                .sum()
            )
            yield counts.assign(high=duplicates["doc_id"].min(), low=0, doc_id=0)[
                batch.columns
            ]


def _update_dedup_state(
    batches: Iterable[pd.DataFrame], state: GroupState, duplicate: int
) -> Iterator[pd.DataFrame]:
    """Emit counts for a state key's new rows, then retract superseded candidates and recount them as duplicates."""
    canonical = (
        pa.ipc.deserialize_pandas(pa.py_buffer(state.get[0]), use_threads=False)
        if state.exists
        else None
    )
    for batch in batches:
        canonical, superseded = _split_first_and_duplicates(
            pd.concat([canonical, batch[batch["mask"] < duplicate]])
        )
        retracted = superseded.assign(n=-superseded["n"])
        recounted = superseded.assign(mask=superseded["mask"] | duplicate)
        yield pd.concat([batch, retracted, recounted])[[*_COUNTER_KEY_COLUMNS, "n"]]
    state.update(
        (
            pa.ipc.serialize_pandas(
                canonical, nthreads=1, preserve_index=False
            ).to_pybytes(),
        )
    )
