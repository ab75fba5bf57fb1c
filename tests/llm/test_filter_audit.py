import itertools
import os
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sigsieve.config import ConfigError
from sigsieve.llm import jobs, sql
from sigsieve.llm.filter_audit import Filters, audit_filter_orders, update_mask_counts
from sigsieve.sources.commits import CommitLog
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

SHORT, SHORT_DUPLICATE = 1, 17
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "mask": pa.string(),
    }
)


def write_input_file(input_dir, rows):
    """Write a Parquet file with a later mtime than earlier files and a column that collides with an audit column."""
    input_dir.mkdir(exist_ok=True)
    file_index = len(os.listdir(input_dir))
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, "clutter"), strict=True)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA),
        input_dir / f"{file_index}.parquet",
    )
    os.utime(input_dir / f"{file_index}.parquet", (file_index * 10**7 + 1,) * 2)
    return str(input_dir)


def make_labels_df(spark, rows=()):
    return create_literal_table(spark, rows, "doc_id bigint, quality int, toxic int")


def get_failed_filters(doc_id, text, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails_by_filter = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            other_id < doc_id and (other_text or "") == text
            for other_id, other_text, _ in rows
        ),
    }
    return {letter for letter, fails in fails_by_filter.items() if fails}


def brute_force_audit(rows, labels):
    """Compute the expected audit rows by applying the filters in every possible order."""
    failed_filters = {
        doc_id: get_failed_filters(doc_id, text or "", rows) for doc_id, text, _ in rows
    }
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[index] == 1} for index in (1, 2)
    )
    for partition in {lang or "" for *_, lang in rows}:
        ids, steps, shapley = (
            {doc_id for doc_id, _, lang in rows if (lang or "") == partition},
            [],
            Counter(),
        )
        for order in map("".join, itertools.permutations("ABCDE")):
            remaining = ids
            for step, letter in enumerate(order, 1):
                failing = {doc_id for doc_id in ids if letter in failed_filters[doc_id]}
                removed = remaining & failing
                remaining = remaining - failing
                unique_failures = [
                    doc_id for doc_id in failing if len(failed_filters[doc_id]) == 1
                ]
                id_groups = (
                    remaining,
                    removed,
                    failing - removed,
                    unique_failures,
                    removed & good_ids,
                    removed & toxic_ids,
                )
                steps.append((letter, (partition, order, step, *map(len, id_groups))))
                shapley[letter] += len(removed)
        yield from ((*row, shapley[letter]) for letter, row in steps)


def test_audit_matches_brute_force_regardless_of_arrival_order(spark, tmp_path, out):
    rng = random.Random(0)
    distinct_text = generate_text(0, 80)
    boundary_texts = [
        generate_text(1, 99),
        generate_text(1, 100),
        "Abcdefghi😀",
        "Abcdefgh😀",
        f"{distinct_text} {generate_text(0, 20)}",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        f"{distinct_text}\v{generate_text(0, 21)}",
        generate_text(2, 100_000),
    ]
    for seed in range(60):
        text = generate_text(
            seed, rng.choice([20, 150]), rng.choice([40, 10**6])
        ) + rng.choice(["", "", " a|b", " 5%"])
        texts.append(rng.choice([text, text, text.upper()]))
    texts += rng.choices(texts, k=100) + [generate_text("much copied", 120)] * 90
    ids = rng.sample(range(-100, 2**62), len(texts))
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in zip(ids, texts, strict=True)
    ]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None]))
        for doc_id in [*ids[::2], *ids[::6], 5]
    ]
    for offset in range(4):
        input_dir = write_input_file(tmp_path / "documents", rows[offset::4])

    counts_df = update_mask_counts(
        spark, input_dir, make_labels_df(spark, labels), out, n_batches=10**6
    )
    assert len(list(Path(out, "checkpoint/commits").glob("[0-9]*"))) == 4
    assert_rows_equal(audit_filter_orders(counts_df), brute_force_audit(rows, labels))


def test_late_smaller_id_retracts_canonical_document_without_rereading_it(
    spark, tmp_path, out
):
    input_dir = write_input_file(
        tmp_path / "documents", [(5, "a", "en"), (6, "b", "en")]
    )
    labels_df = make_labels_df(spark, [(5, 1, 0)])
    assert_rows_equal(
        update_mask_counts(spark, input_dir, labels_df, out),
        [("en", SHORT, is_good, False, 1) for is_good in (True, False)],
    )

    pq.write_table(DOCUMENT_SCHEMA.empty_table(), f"{input_dir}/0.parquet")
    write_input_file(tmp_path / "documents", [(2, "a", "de"), (9, "b", "de")])
    expected = [
        ("en", SHORT_DUPLICATE, True),
        ("en", SHORT, False),
        ("de", SHORT, False),
        ("de", SHORT_DUPLICATE, False),
    ]
    for _ in range(2):
        assert_rows_equal(
            update_mask_counts(spark, input_dir, labels_df, out, bytes_per_key=1),
            [(*row, False, 1) for row in expected],
        )


@pytest.mark.parametrize("is_committed", [False, True])
def test_batch_replayed_after_crash_is_counted_exactly_once(
    spark, tmp_path, out, monkeypatch, is_committed
):
    for doc_id in (2, 1):
        input_dir, original_append = (
            write_input_file(tmp_path / "documents", [(doc_id, "a", "en")]),
            CommitLog.append,
        )

    def crash_on_second_batch(log, df, batch_id, snapshot):
        if batch_id == 0 or is_committed:
            original_append(log, df, batch_id, snapshot)
        if batch_id == 1:
            raise OSError("stopped")

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patcher.setattr(CommitLog, "append", crash_on_second_batch)
        update_mask_counts(spark, input_dir, make_labels_df(spark), out)
    counts_df = update_mask_counts(spark, input_dir, make_labels_df(spark), out)
    assert_rows_equal(counts_df.select("mask", "n"), [(SHORT, 1), (SHORT_DUPLICATE, 1)])


def test_custom_filters_duplicate_rows_and_null_ids(spark, tmp_path, out):
    write_input_file(
        tmp_path / "documents",
        [
            (3, "a", "x"),
            (3, "a", "x"),
            (None, "b", "x"),
            (None, "b!", "x"),
            (4, "c", "x"),
        ],
    )
    input_dir = write_input_file(
        tmp_path / "documents", [(1, "a", "x"), (8, "b", "x"), (4, "c", "x")]
    )
    filters = Filters({"!": lambda text, words: text.contains("!")}, duplicate="=")
    audit_df = audit_filter_orders(
        update_mask_counts(spark, input_dir, make_labels_df(spark), out, filters),
        filters,
    )
    expected = [("!=", 1, 7, 1), ("!=", 2, 4, 3), ("=!", 1, 5, 3), ("=!", 2, 4, 1)]
    assert_rows_equal(
        audit_df.select("filter_order", "step", "kept", "removed"), expected
    )
    with pytest.raises(ConfigError, match="own letter"):
        Filters(duplicate="A")


def test_empty_table(spark, tmp_path, out):
    assert audit_filter_orders(
        update_mask_counts(
            spark,
            write_input_file(tmp_path / "documents", []),
            make_labels_df(spark),
            out,
        )
    ).isEmpty()


def test_job_matches_reference_sql(spark, small):
    assert_matches_sql(
        jobs.filter_interactions(spark, small), sql.FILTER_INTERACTIONS, small
    )
