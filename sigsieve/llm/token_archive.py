"""Token archives: a corpus's token ids in document order, stored as range-coded, checksummed blocks.

An archive is a directory with two tables. `blocks` has one row per block (see `range_coder`), with the ids and lengths
of its documents; `shards` has the starting token offset of each write task's output. Both use Spark's built-in writers,
so an archive can be stored on any file system and task retries don't produce duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit

from sigsieve.config import require
from sigsieve.llm.arrays import (
    coalesce_batches,
    lengths_to_offsets,
    release_memory,
    iter_releasing_memory,
    split_batches,
)
from sigsieve.llm.range_coder import decode_block, encode_block, ids_checksum
from sigsieve.llm.tables import broadcast_if_small
from sigsieve.llm.tokenizing import SharedTokenizer
from sigsieve.runtime import ship_library

_BLOCKS_SCHEMA = "shard int, shard_offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"
_SHARDS_SCHEMA = "shard int, shard_start bigint"
# Blocks are large and already compressed; small row groups let readers load only a few at a time.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_archive(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int = 0,
    block_text_bytes: int = 8 << 20,
) -> None:
    """Tokenize each row's full `text`, append `eos_id`, and write the token ids to a new directory in `doc_id` order.

    A block holds whole documents totalling up to about `block_text_bytes` of text; a longer document produces a larger
    block. Null or empty text is encoded as just `eos_id`. Rows are not deduplicated: duplicate ids are ordered by text,
    and null ids sort last. Other columns are ignored, and empty input produces an empty archive.
    """
    require(block_text_bytes > 0, "block_text_bytes must be positive")
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        SharedTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    )

    def encode_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
        ids, offsets = broadcast_tokenizer.value.tokenizer.encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        release_memory()
        return encode_block(ids), np.diff(offsets) + 1

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_offset = 0
        for batch in split_batches(
            coalesce_batches(batches, block_text_bytes), block_text_bytes
        ):
            block, lengths = encode_texts(batch["text"])
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "shard_offset": [shard_offset],
                    "n_ids": [lengths.sum()],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [lengths],
                    "block": [block],
                }
            )
            shard_offset += lengths.sum()

    sort_key = asc_nulls_last("doc_id")
    partitioned_docs = docs.select(
        col("doc_id").cast("long"), "text"
    ).repartitionByRange(sort_key)
    blocks = partitioned_docs.sortWithinPartitions(sort_key, "text").mapInArrow(
        encode_partition, _BLOCKS_SCHEMA
    )
    blocks.write.options(**_WRITE_OPTIONS).parquet(f"{path}/blocks")

    shard_sizes = (
        spark.read.schema(_BLOCKS_SCHEMA)
        .parquet(f"{path}/blocks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    # A single-partition window is safe here: there is only one row per write task.
    running_total = F.sum("n_ids").over(Window.partitionBy(lit(0)).orderBy("shard"))
    shard_sizes.select(
        "shard", (running_total - col("n_ids")).alias("shard_start")
    ).write.parquet(f"{path}/shards")


def read_token_archive(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode an archive to one row per document: doc_id, start, n_tokens, ids_crc32 and, optionally, ids.

    `start` is the document's token offset in the corpus, and `n_tokens` includes the EOS token. `ids_crc32` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers. A corrupt block fails the job with `DamagedBlockError`.
    """
    ship_library(spark)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            for block_start, doc_ids, lengths, block in zip(
                *batch.columns, strict=True
            ):
                ids, offsets = decode_block(block.as_py()), lengths_to_offsets(
                    lengths.values.to_numpy()
                )
                columns = {
                    "doc_id": doc_ids.values,
                    "start": block_start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids_crc32": [
                        ids_checksum(ids[start:end])
                        for start, end in pairwise(offsets.tolist())
                    ],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        offsets, ids.view(np.int32)
                    )
                yield pa.record_batch(columns)

    shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    blocks_with_offsets = blocks.join(
        broadcast_if_small(shards, 32 * shards.count()), "shard"
    )
    blocks_with_offsets = blocks_with_offsets.select(
        (col("shard_start") + col("shard_offset")).alias("start"),
        "doc_ids",
        "lengths",
        "block",
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return blocks_with_offsets.mapInArrow(
        decode_partition, f"{schema}, ids array<int>" if with_ids else schema
    )
