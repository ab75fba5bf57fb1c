"""Train/test splitting, shuffling, batching and sampling, made deterministic by hashing `row_id` with a seed."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    log2,
    shiftright,
    shiftrightunsigned,
    when,
)

from sigsieve.config import SEED, Config, require
from sigsieve.functions.draws import random_bits, uniform
from sigsieve.operators.ordering import running_sum, with_running_aggregates
from sigsieve.runtime import checkpoint_dataframe

SPLITS = ("train", "test")
TRAIN_SHARE = 0.8
_SECTIONS_PER_PARTITION = 16


def event_number_split() -> Column:
    """Assign every fifth event number to 'test', which keeps an event's copies and variations in the same split."""
    return expr("IF(event_number % 5 = 0, 'test', 'train')")


def stable_split(train_share: float = TRAIN_SHARE, seed: int = SEED) -> Column:
    """Assign 'train' with probability `train_share`. Adding or removing other events never changes an event's split."""
    return when(uniform(seed, "split", "row_id") < train_share, "train").otherwise(
        "test"
    )


def configured_split(config: Config) -> Column:
    return (
        event_number_split()
        if config.train_share is None
        else stable_split(config.train_share)
    )


def _random_sort_key(seed: int) -> Column:
    return random_bits(seed, "order", "row_id")


def with_random_positions(
    events: DataFrame, keys: list[str], seed: int = SEED
) -> DataFrame:
    """Add `place`, an event's zero-based index in a uniformly random permutation of its group, and the group's `size`.

    The high bits of the random sort key split each group into equal sections, several per shuffle partition.
    The events are checkpointed because they are read twice, to count and to rank, so pass only the required columns.
    """
    sort_key = _random_sort_key(seed)
    n_sections = (
        int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SECTIONS_PER_PARTITION
    )
    section = shiftright(sort_key, 64 - n_sections.bit_length())
    ranked = with_running_aggregates(
        checkpoint_dataframe(events),
        keys,
        [sort_key],
        section,
        {"events": running_sum(lit(1))},
    )
    return ranked.withColumnsRenamed({"events_before": "place", "events_total": "size"})


def with_exact_split(
    events: DataFrame, train_share: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Set `split` so that exactly floor(train_share * N) randomly chosen events are 'train'.

    Only the row IDs are ranked, to find the sort key of the last train event. The full rows are then split by
    comparing against that cutoff, which avoids shuffling them.
    """
    require(0 <= train_share <= 1, "the train share must lie in [0, 1]")
    is_last_train = (
        col("place") == floor(col("size") * lit(Decimal(str(train_share)))) - 1
    )
    cutoff_rows = (
        with_random_positions(events.select("row_id"), [], seed)
        .filter(is_last_train)
        .select(_random_sort_key(seed))
        .collect()
    )
    is_train = (
        _random_sort_key(seed) <= cutoff_rows[0][0] if cutoff_rows else lit(False)
    )
    return events.withColumn("split", when(is_train, "train").otherwise("test"))


def with_batches(events: DataFrame, batch_size: int, seed: int = SEED) -> DataFrame:
    """Assign each split's events to random batches. Events in an incomplete final 'train' batch get a null `batch_no`."""
    require(batch_size >= 1, "a batch must hold at least one event")
    batch_no = expr(f"place DIV {batch_size:d}")
    is_batched = (col("split") != "train") | (
        (batch_no + 1) * batch_size <= col("size")
    )
    return with_random_positions(events, ["split"], seed).withColumn(
        "batch_no", when(is_batched, batch_no)
    )


def sample_per_split(events: DataFrame, n_events: int, seed: int = SEED) -> DataFrame:
    """Sample up to `n_events` events from each split, uniformly and without replacement.

    Events with the lowest random keys are selected. The keys are first counted in log2 buckets to find a cutoff, so
    only about 2 * `n_events` events per split are shuffled, regardless of input size.
    """
    random_key = random_bits(seed, "subset", "row_id")
    events = events.withColumn(
        "_magnitude", floor(log2(shiftrightunsigned(random_key, 1).cast("double") + 1))
    )
    bucket_counts = events.groupBy("split", "_magnitude").count()
    selected_buckets = (
        with_running_aggregates(
            bucket_counts,
            ["split"],
            ["_magnitude"],
            None,
            {"events": running_sum(col("count"))},
        )
        .filter(col("events_before") < n_events)
        .select("split", "_magnitude")
    )
    # Safe to broadcast: there are at most 64 buckets per split.
    candidates = events.join(
        broadcast(selected_buckets), ["split", "_magnitude"], "left_semi"
    )
    sampled = with_random_positions(candidates, ["split"], seed).filter(
        col("place") < n_events
    )
    return sampled.drop("_magnitude", "place", "size")


def shuffle_events(events: DataFrame, *sort_cols: str, seed: int = SEED) -> DataFrame:
    """Randomly repartition the events, then sort each partition by `sort_cols`, breaking ties at random."""
    random_key = random_bits(seed, "shuffle", "row_id")
    return events.repartition(random_key).sortWithinPartitions(*sort_cols, random_key)
