"""Training events as NumPy blocks cached on the executors.

Training reads the same events hundreds of times, so they are converted once into an RDD of dense blocks. Every later
pass is a plain map over the cached blocks followed by a tree aggregation. A shard is a partition of blocks.
"""

from __future__ import annotations

import math
import operator
import pickle
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, AccumulatorParam, StorageLevel
from pyspark.rdd import portable_hash
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, shiftrightunsigned, when

from sigsieve.functions.draws import random_bits
from sigsieve.models.arrays import to_matrix
from sigsieve.runtime import settle_worker, get_checkpoint_dir, ship_library
from sigsieve.sources import files

# A batch of events: the arrays "features", "label", "weight" and "key" (random), plus the events' "fold".
Block = dict[str, np.ndarray]
# Named statistics that can be summed across blocks.
Sums = dict[str | int, np.ndarray]

# Maximum events per block. Every Python worker that processes a block holds a few copies and retains that memory.
BLOCK_ROWS = 20_000
# Maximum number of partial sums merged at one node of the aggregation tree.
FAN_IN = 64
CHECKPOINT_INTERVAL = 10
# For data read at every level. It is already pickled, so serialising it in the JVM would only add another copy.
HOT_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

NO_FOLD, TRAIN_FOLD, TEST_FOLD = -1, 0, 1

# PySpark assigns accumulator IDs without locking.
_accumulator_lock = threading.Lock()


class PartialResult(NamedTuple):
    """A task's output: `sums` by (key, shard index), to be aggregated across shards, and optional state in `kept`."""

    sums: dict[tuple[Any, int], Any]
    kept: Any = None


def fold_from_split() -> Column:
    return when(col("split") == "test", TEST_FOLD).otherwise(TRAIN_FOLD)


def choose_shard_count(
    n_events: int, n_cores: int, min_rows: int, max_rows: int
) -> int:
    """Choose one shard per core, unless shards would be too small to justify a task or too large for one."""
    return max(min(n_cores, n_events // min_rows), math.ceil(n_events / max_rows), 1)


def select_block_columns(events: DataFrame, seed: int, precision: str) -> DataFrame:
    """Select the block columns, casting features to 'float' or 'double' and deriving a random key from `row_id`."""
    key = shiftrightunsigned(random_bits(seed, "training", "row_id"), 1)
    return events.select(
        col("features").cast(f"array<{precision}>"),
        "label",
        "weight",
        "fold",
        key.alias("key"),
    )


@contextmanager
def cached_blocks(
    events: DataFrame, storage: StorageLevel, convert: Callable[[Block], Block] = dict
) -> Iterator[RDD[Block]]:
    """Split the output of `select_block_columns` into blocks, apply `convert`, and persist them within the context."""
    ship_library(events.sparkSession)
    packed = events.mapInArrow(
        partial(_pack_blocks, convert=convert), "block binary"
    ).rdd
    blocks = unbatch_rdd(packed.map(lambda row: pickle.loads(row.block))).persist(
        storage
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()


def only(rdd: RDD, partition_indices: Iterable[int]) -> RDD:
    """Prune `rdd` to the given partitions, so that no tasks are launched for the others."""
    jvm = rdd.context._jvm
    selected = jvm.PythonUtils.toSeq(list(partition_indices)).toSet()
    pruned = getattr(jvm, "org.apache.spark.rdd.PartitionPruningRDD").create(
        rdd._jrdd.rdd(), selected
    )
    return RDD(pruned.toJavaRDD(), rdd.context, rdd._jrdd_deserializer)


def select_shards(blocks: RDD[Block], shard_indices: range) -> RDD[Block]:
    """Select whole shards of the cached `blocks`, coalesced to at most one partition per core."""
    return only(blocks, shard_indices).coalesce(blocks.context.defaultParallelism)


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], convert: Callable[[Block], Block]
) -> Iterator[pa.RecordBatch]:
    settle_worker()
    for fold, events in _rebatch_by_fold(batches):
        block = {
            name: np.concatenate(list(map(_to_numpy, events[name].chunks)))
            for name in events.column_names
        }
        yield pa.record_batch(
            {"block": [pickle.dumps(convert(block | {"fold": fold}))]}
        )


def _rebatch_by_fold(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each fold's events in order, in tables of `BLOCK_ROWS` rows, followed by the remainder."""
    buffers = defaultdict(list)
    for batch in batches:
        folds = batch["fold"].to_numpy(zero_copy_only=False)
        for fold in np.unique(folds).tolist():
            events = batch.drop_columns("fold").filter(folds == fold)
            while len(events) >= (
                capacity := BLOCK_ROWS - sum(map(len, buffers.get(fold, ())))
            ):
                yield fold, pa.Table.from_batches(
                    [*buffers.pop(fold, ()), events[:capacity]]
                )
                events = events[capacity:]
            if len(events):
                buffers[fold].append(events)
    yield from (
        (fold, pa.Table.from_batches(buffers[fold])) for fold in sorted(buffers)
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    return (
        to_matrix(column, len(column[0]))
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def add(a: Sums, b: Sums) -> Sums:
    return a | b | {name: a[name] + b[name] for name in a.keys() & b.keys()}


def tree_depth(rdd: RDD) -> int:
    """Return the tree depth needed to merge the partitions `FAN_IN` at a time."""
    return math.ceil(math.log(max(rdd.getNumPartitions(), 2), FAN_IN))


def total(partials: RDD[Sums]) -> Sums:
    """Sum all elements, aggregating on the executors until at most `FAN_IN` partial sums remain."""
    return partials.treeAggregate({}, add, add, tree_depth(partials))


def tree_sum_by_key(
    partials: RDD[PartialResult],
    n_shards: int,
    n_partitions: int,
    combine: Callable = operator.add,
    fan_in: int = FAN_IN,
    key_indices: Mapping[Any, int] | None = None,
    state_rdd: RDD | None = None,
) -> RDD[PartialResult]:
    """Aggregate each key's sums across all shards, leaving one result per partition with everything under shard 0.

    There are few keys and their values are large, so the shard index acts as a salt that is coarsened at each stage.
    No task merges more than `fan_in` shards' values for one key, and each key ends up in a single partition.
    Hash partitioning is skewed with so few keys; if `key_indices` is given, keys are assigned round-robin instead.

    `state_rdd` is the output of `map_with_summaries` on an earlier result of this function. Each result then carries
    the element from the matching partition in `kept`, without an extra shuffle or pass.
    """
    partitioner = (
        (lambda key: key_indices[key[0]] + len(key_indices) * key[1])
        if key_indices
        else portable_hash
    )

    def combine_by_target(
        partials: Iterable[PartialResult], n_targets: int
    ) -> Iterable[tuple[int, PartialResult]]:
        by_target = defaultdict(lambda: PartialResult({}))
        for result in partials:
            for (key, salt), sums in result.sums.items():
                _add_to(
                    by_target[partitioner((key, salt // fan_in)) % n_targets].sums,
                    (key, salt // fan_in),
                    sums,
                    combine,
                )
        return by_target.items()

    def merge(records: Iterable) -> list[PartialResult]:
        totals, state = {}, None
        for record in records:
            match record:
                case (int(), PartialResult(sums=task_sums)):
                    for key, sums in task_sums.items():
                        _add_to(totals, key, sums, combine)
                case _:
                    state = record
        return [PartialResult(totals, state)]

    if n_shards == 1:
        pairs = (
            partials.map(lambda result: (result, None))
            if state_rdd is None
            else partials.zip(state_rdd)
        )
        return pairs.map(lambda pair: PartialResult(pair[0].sums, pair[1]))
    while n_shards > 1:
        n_shards = math.ceil(n_shards / fan_in)
        n_targets = n_partitions * n_shards
        shuffled = partials.mapPartitions(
            partial(combine_by_target, n_targets=n_targets)
        ).partitionBy(n_targets)
        if n_shards == 1 and state_rdd is not None:
            # A union of RDDs that share a partitioner merges them partition by partition.
            shuffled = shuffled.union(state_rdd)
        partials = shuffled.mapPartitions(merge, preservesPartitioning=True)
    return partials


def _add_to(totals: dict, key: Any, value: Any, combine: Callable) -> None:
    totals[key] = combine(totals[key], value) if key in totals else value


def map_with_summaries(
    rdd: RDD, func: Callable, summarise: Callable, checkpoint: bool = False
) -> tuple[RDD, list[list]]:
    """Map `func` over `rdd` and return the cached results with a small summary of each, grouped by partition.

    Summaries are computed as the results are produced, which avoids passing the results through Python a second time.
    """
    with _accumulator_lock:
        accumulator = rdd.context.accumulator({}, _PerPartitionAccumulatorParam())

    def map_partition(partition_index: int, elements: Iterable) -> Iterator:
        settle_worker()
        summaries = []
        for result in map(func, elements):
            summaries.append(summarise(result))
            yield result
        accumulator.add({partition_index: summaries})

    results = rdd.mapPartitionsWithIndex(map_partition, preservesPartitioning=True)
    # Keep shuffled rows in the shuffle's serialisation format, so a union with the next shuffle's output needs no copy.
    results = (
        results._reserialize(BatchedSerializer(CPickleSerializer()))
        if rdd.partitioner
        else unbatch_rdd(results)
    )
    results.persist(HOT_STORAGE_LEVEL)
    if checkpoint:
        results.checkpoint()
    try:
        results._jrdd.count()
    except BaseException:
        results.unpersist()
        raise
    by_partition, accumulator.value = accumulator.value, {}
    if len(by_partition) < results.getNumPartitions():
        # A retried task may read its results from the cache, in which case it reports no summaries.
        return results, results.map(summarise).glom().collect()
    return results, [by_partition[index] for index in sorted(by_partition)]


class _PerPartitionAccumulatorParam(AccumulatorParam):
    """Keeps one value per partition, even if the partition is recomputed."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


def unbatch_rdd(rdd: RDD) -> RDD:
    """Reserialise `rdd` with a batch size of 1. PySpark zips such RDDs directly, but copies any others first."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def copied(blocks: RDD[Block], n_copies: int) -> RDD[Block]:
    """Replicate every shard `n_copies` times.

    Data locality makes tasks that read a cached shard queue on the executor holding it, even while others are idle.
    The replicas go through a shuffle, so they land on whichever executors have a free core.
    """
    if n_copies == 1:
        return blocks
    n_shards = blocks.getNumPartitions()

    def replicate(
        shard_index: int, shard: Iterable[Block]
    ) -> Iterator[tuple[int, tuple[int, Block]]]:
        return (
            (i * n_shards + shard_index, indexed)
            for indexed in enumerate(shard)
            for i in range(n_copies)
        )

    replicas = (
        blocks.mapPartitionsWithIndex(replicate)
        .partitionBy(n_copies * n_shards)
        .values()
    )
    return replicas.mapPartitions(
        lambda indexed: (
            block for _, block in sorted(indexed, key=operator.itemgetter(0))
        )
    )


def pad_blocks(blocks: RDD[Block], n_states: Sequence[int]) -> RDD[Block | None]:
    """Pad each block with None so that it zips with its partition's `n_states`. `with_forward_fill` fills the gaps."""

    def pad_partition(
        partition_index: int, shard: Iterable[Block]
    ) -> Iterator[Block | None]:
        for block in shard:
            yield from [block, *[None] * (n_states[partition_index] - 1)]

    return unbatch_rdd(blocks.mapPartitionsWithIndex(pad_partition))


def with_forward_fill(func: Callable) -> Callable:
    """Wrap `func` to forward-fill the gaps from `pad_blocks`. Call it on a partition's (block, state) pairs in order."""
    block = None

    def wrapper(pair: tuple, *args):
        nonlocal block
        block = pair[0] or block
        return func((block, pair[1]), *args)

    return wrapper


class IterativeState:
    """Context manager holding a state per element of `static_rdd`, cached separately and replaced at each iteration.

    The states are periodically checkpointed to the shared directory, which bounds both their lineage and the work
    recomputed after an executor is lost. This object owns its checkpoints and deletes each once a newer one exists.
    """

    def __init__(self, spark: SparkSession, static_rdd: RDD, states: RDD):
        get_checkpoint_dir(spark)
        self.spark = spark
        self._fixed = static_rdd
        self.rdd = unbatch_rdd(states).persist(HOT_STORAGE_LEVEL)
        self._n_steps, self._checkpoint = 0, None

    @property
    def pairs(self) -> RDD[tuple]:
        return self._fixed.zip(self.rdd)

    def __enter__(self) -> IterativeState:
        return self

    def __exit__(self, *_) -> None:
        self.rdd.unpersist()
        self._replace_checkpoint(None)

    def advance(self, update: Callable, summarise: Callable[..., Sums]) -> Sums:
        """Apply `update` to each (element, state) pair and return the sum of `summarise` over the new states."""
        self._n_steps += 1
        previous = self.rdd
        should_checkpoint = self._n_steps % CHECKPOINT_INTERVAL == 0
        self.rdd, summaries = map_with_summaries(
            self.pairs, update, summarise, should_checkpoint
        )
        previous.unpersist()
        if should_checkpoint:
            self._replace_checkpoint(self.rdd.getCheckpointFile())
        return reduce(
            add, (reduce(add, partition_sums, {}) for partition_sums in summaries), {}
        )

    def _replace_checkpoint(self, path: str | None) -> None:
        if self._checkpoint:
            file_system, old_path = files.resolve_path(self.spark, self._checkpoint)
            file_system.delete(old_path, True)
        self._checkpoint = path
