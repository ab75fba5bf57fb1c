import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sigsieve.llm import jobs, tokenizing
from sigsieve.llm.range_coder import (
    MAX_ALPHABET_SIZE,
    DamagedBlockError,
    decode_block,
    encode_block,
)
from sigsieve.llm.tables import resolve_tokenizer_path
from sigsieve.llm.token_archive import read_token_archive, write_token_archive
from sigsieve.llm.tokenizing import BatchTokenizer
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RANDOM = np.random.default_rng(0)


def reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_rows(sorted_docs):
    tokenize = reference_tokenizer(jobs.TOKENIZER_FILE)
    start = 0
    rows = []
    for doc_id, text in sorted_docs:
        ids = [*tokenize(text), 0]
        rows.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    return rows


@pytest.mark.parametrize(
    "ids",
    [
        np.empty(0, int),
        np.array([0]),
        np.full(5_000, MAX_ALPHABET_SIZE - 1),
        RANDOM.integers(0, 2, 513),
        RANDOM.integers(0, MAX_ALPHABET_SIZE, 30_000),
        RANDOM.zipf(1.3, 200_001) % 50_257,
    ],
    ids=lambda ids: str(len(ids)),
)
def test_blocks_round_trip(ids):
    assert np.array_equal(decode_block(encode_block(ids)), ids)


def bits_per_id(ids):
    return 8 * len(encode_block(np.array(ids))) / len(ids)


def test_order_0_compression_approaches_entropy():
    assert bits_per_id(RANDOM.choice([7, 900, 20_000, 50_000], 200_000)) < 2.4


@pytest.mark.parametrize("order", [1, 2])
def test_ids_predictable_from_context_compress_well(order):
    """Each 64-id run starts randomly, then the last `order` ids determine the next. Without context, an id needs 6 bits."""
    successor, ids = RANDOM.permutation(64), []
    for _ in range(4_000):
        ids += RANDOM.integers(64, size=2).tolist()
        for _ in range(62):
            ids.append(successor[sum(ids[-order:]) % 64])
    assert bits_per_id(ids) < 1.5


def test_detects_truncated_and_bit_flipped_blocks():
    block = encode_block(RANDOM.integers(0, 100, 50))
    for pos in range(len(block)):
        for corrupted in (
            block[:pos],
            block[:pos] + bytes([block[pos] ^ 1]) + block[pos + 1 :],
        ):
            with pytest.raises(DamagedBlockError):
                decode_block(corrupted)


def test_rejects_ids_outside_alphabet():
    for invalid_id in (-1, MAX_ALPHABET_SIZE):
        with pytest.raises(ValueError, match="ids must lie"):
            encode_block(np.array([invalid_id]))


@pytest.mark.parametrize("cut_bytes", [3, 1 << 20])
@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name, cut_bytes, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CUT_BYTES", cut_bytes)
    tokenizer = BatchTokenizer(
        Path(resolve_tokenizer_path(name)).read_text(), memo_bytes=2_000
    )
    reference_encode = reference_tokenizer(name)
    parts = [
        *" \n\t\r\x1c\x85  　'.!1éZ漢😀",
        "  ",
        "the",
        "'s",
        "'re",
        "ll",
        "<|endoftext|>",
    ]

    @given(
        st.lists(
            st.none() | st.text() | st.lists(st.sampled_from(parts)).map("".join),
            max_size=5,
        )
    )
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def assert_matches_reference(texts):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_archive_contains_all_rows_in_id_order(spark, out):
    sorted_docs = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        (20, generate_text(0, 30_000)),
        (21, "a"),
        (21, "a"),
        (21, "b"),
    ]
    sorted_docs += [
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(30, 90)),
        (None, "no id"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, reversed(sorted_docs)), "shard", "start", "block"
    )
    write_token_archive(
        docs_df,
        out,
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
        block_text_bytes=1_500,
    )
    assert len(read_records(f"{out}/blocks")) > len(read_records(f"{out}/shards"))
    assert_rows_equal(read_token_archive(spark, out), expected_rows(sorted_docs))


def test_empty_table_produces_empty_archive(spark, out):
    write_token_archive(
        documents(spark, []), out, resolve_tokenizer_path(jobs.TOKENIZER_FILE)
    )
    assert read_token_archive(spark, out).collect() == []


def test_reading_corrupted_archive_fails(spark, out, tmp_path):
    write_token_archive(
        documents(spark, [(1, "some text")]),
        out,
        resolve_tokenizer_path(jobs.TOKENIZER_FILE),
    )
    blocks = pq.read_table(f"{out}/blocks")
    corrupted_dir = tmp_path / "copy"
    corrupted_dir.mkdir()
    # Truncate the block to simulate corruption.
    pq.write_table(
        blocks.drop("block").append_column(
            "block", [[blocks["block"][0].as_py()[:-4]]]
        ),
        corrupted_dir / "blocks",
    )
    (corrupted_dir / "shards").symlink_to(f"{out}/shards")
    with pytest.raises(Exception, match="DamagedBlockError"):
        read_token_archive(spark, str(corrupted_dir)).collect()


def test_job_assigns_global_token_offsets_across_shards(spark, small, out):
    sorted_docs = sorted(
        (row["doc_id"], row["text"])
        for row in read_records(f"{small}/documents.parquet")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_rows_equal(
            jobs.token_archive(spark, small, out),
            [row[:4] for row in expected_rows(sorted_docs)],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(read_records(f"{out}/tokens/shards")) == 8
