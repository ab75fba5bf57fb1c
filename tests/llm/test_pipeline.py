import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sigsieve.llm import jobs
from sigsieve.llm.mixing import plan_mix
from sigsieve.llm.token_archive import read_token_archive
from tests.helpers import read_records
from tests.llm.corpus import with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, tiny, tmp_path, out):
    records, benchmark_text = (
        read_records(f"{tiny}/documents.parquet"),
        read_records(f"{tiny}/benchmark.parquet")[0]["text"],
    )
    # Synthetic rows: a new text, its exact and near duplicates, a benchmark leak, and texts without letters.
    new_text = " ".join(
        max(
            (row["text"] for row in records), key=lambda text: len(set(text.split()))
        ).split()[::-1]
    )
    injected = {
        1000: new_text,
        1001: new_text,
        1002: f"{new_text} and more",
        1003: benchmark_text.upper(),
        1004: "12 34",
        1005: None,
    }
    records += [{"doc_id": doc_id, "text": text} for doc_id, text in injected.items()]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{tiny}/benchmark.parquet")

    manifest = corpus_pipeline.run(spark, str(tmp_path), out).collect()
    stage_outputs = [
        read_records(f"{out}/{name}.parquet") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_ids = [{row["doc_id"] for row in rows} for rows in stage_outputs]
    assert all(list(rows[0]) == list(records[0]) for rows in stage_outputs)
    assert [sorted(ids & injected.keys()) for ids in stage_ids[:3]] == [
        [1000, 1001, 1002, 1003],
        [1000, 1003],
        [1000],
    ]
    assert stage_ids[0] >= stage_ids[1] >= stage_ids[2] >= stage_ids[3] and len(
        stage_ids[2]
    ) > 0.75 * len(records)
    words_before_mix, words_after_mix = (
        sum(len(row["text"].split()) for row in rows) for rows in stage_outputs[2:]
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, rel=0.1)
    assert Counter(row.doc_id for row in manifest) == Counter(
        row["doc_id"] for row in stage_outputs[3]
    )
    assert read_token_archive(spark, manifest[0].archive).count() == len(manifest)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_accept_empty_tables_with_extra_columns(spark, tiny, name, stage):
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{tiny}/documents.parquet").filter("doc_id < 0"),
        "score",
        "size",
        "start",
    )
    result_df = stage(spark, docs_df, tiny)
    assert result_df.collect() == [] and (
        name == "tokens" or result_df.columns == docs_df.columns
    )


def test_pipeline_handles_duplicates_long_text_nulls_and_conflicting_columns(
    spark, tiny, tmp_path, out
):
    records = read_records(f"{tiny}/documents.parquet")
    words = " ".join(
        row["text"] for row in records if row["lang"] == records[0]["lang"]
    ).split()
    # Synthetic row: a 100,000-word text with null language and source.
    long_doc = {
        "doc_id": 1000,
        "text": " ".join(random.Random(0).choices(words, k=100_000)),
    }
    extra_columns = dict.fromkeys(
        ["score", "size", "row_key", "copies", "start", "id", "section", "name"],
        "clutter",
    )
    rows = [
        row | extra_columns for row in [*records, *records[::2] * 4, long_doc, long_doc]
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    (tmp_path / "benchmark.parquet").symlink_to(f"{tiny}/benchmark.parquet")

    manifest = corpus_pipeline.run(spark, str(tmp_path), out).collect()
    decontaminated, mixed = (
        read_records(f"{out}/{name}.parquet") for name in ("decontamination", "mixing")
    )
    word_counts = {row["doc_id"]: len(row["text"].split()) for row in decontaminated}
    assert (
        word_counts[1000] == 100_000
        and len(decontaminated) > 2 * len(word_counts)
        and all(row | extra_columns == row for row in mixed)
    )
    assert max(Counter(row.doc_id for row in manifest).values()) == 2 and len(
        manifest
    ) == len(mixed)
    plan_df = plan_mix(
        spark.read.parquet(f"{out}/decontamination.parquet"), jobs.MIX_RECIPE
    ).documents
    for source, target, max_size in (
        plan_df.groupBy("source", "target").max("size").collect()
    ):
        assert (
            abs(
                sum(
                    word_counts[row["doc_id"]]
                    for row in mixed
                    if row["source"] == source
                )
                - target
            )
            <= 2 * max_size
        )
