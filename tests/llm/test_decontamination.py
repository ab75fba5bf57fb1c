import itertools
import random
import re
from functools import partial

import pytest

from sigsieve.config import ConfigError
from sigsieve.llm import decontamination, jobs
from sigsieve.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    summarise_contamination,
    drop_contaminated,
    apply_bloom_filter,
)
from sigsieve.operators.joins import lookup_join
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def benchmark(spark, rows):
    return create_literal_table(spark, rows, "item_id bigint, text string")


def tokens(text):
    return re.findall(r"[^\W_㐀-鿿]+|[^\W_]", (text or "").lower())


def brute_force_overlaps(texts, items):
    for (doc_id, doc), (item_id, item) in itertools.product(
        *(enumerate(map(tokens, side)) for side in (texts, items))
    ):
        for shift in range(-len(item), len(doc)):
            matches = [
                word == doc[pos]
                for pos, word in enumerate(item, shift)
                if 0 <= pos < len(doc)
            ]
            is_short_item_match = 0 < len(matches) == len(item) < 13 and sum(
                matches
            ) >= len(item) - (len(item) >= 7)
            if is_short_item_match or any(
                sum(matches[pos : pos + 13]) >= 11 for pos in range(len(matches) - 12)
            ):
                yield doc_id, item_id, shift, sum(matches)


def test_tolerates_two_substitutions_but_not_three(spark):
    item = words(0, 13)
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    texts = [
        " ".join("other" if pos in positions else word for pos, word in enumerate(item))
        for positions in substitutions
    ]
    report_df = summarise_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(0, " ".join(item))])
    )
    assert_rows_equal(
        report_df.select("doc_id", "contaminated"),
        enumerate(len(positions) == 2 for positions in substitutions),
    )
    assert_native_plan(report_df)


@pytest.mark.parametrize("broadcast_bytes", [10**9, 0])
def test_overlaps_match_brute_force(spark, broadcast_bytes):
    rng = random.Random(0)
    items = [generate_text(n, n) for n in (1, 5, 7, 8, 12, 13, 30, 60)] + [
        generate_text("repetitive", 20, vocabulary=2),
        None,
        "",
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(k, 40, vocabulary=2) for k in range(10))]
    for k in range(200):
        excerpt = tokens(rng.choice(items))[
            rng.choice([0, 0, 5]) : rng.choice([99, 99, 20])
        ]
        excerpt = [
            rng.choices([word, f"{word.upper()},", "other"], [7, 2, 1])[0]
            for word in excerpt
        ]
        texts.append(
            " ".join(
                words((k, 0), rng.choice([0, 9]))
                + excerpt
                + words((k, 1), rng.choice([0, 9]))
            )
        )
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    assert_rows_equal(
        find_benchmark_overlaps(docs_df, benchmark_df, broadcast_bytes=broadcast_bytes),
        brute_force_overlaps(texts, items),
    )


@pytest.mark.parametrize(("cells", "most_others"), [(1, 100_000), (1024, 500)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, cells, most_others
):
    seeds_df = spark.range(102_000).selectExpr("id", "xxhash64(id) AS seed")
    filtered_df = apply_bloom_filter(seeds_df, seeds_df.filter("id < 2000"), cells)
    ids = [row.id for row in filtered_df.collect()]
    assert sorted(ids)[:2000] == list(range(2000)) and len(ids) <= 2000 + most_others
    assert_native_plan(filtered_df)


def test_salted_join_finds_all_overlaps_of_skewed_item(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "lookup_join", partial(lookup_join, rows_per_salt=10)
    )
    items = [generate_text(("item", k), 20) for k in range(3)]
    texts = [
        f"{generate_text(k, 7)} {items[0] if k % 3 == 0 else ''}" for k in range(300)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(items)),
        OverlapRule(),
        0,
    )
    assert_rows_equal(overlaps_df, [(doc_id, 0, 7, 20) for doc_id in range(0, 300, 3)])


def test_short_items_and_scripts_without_spaces(spark):
    # Synthetic test data.
    items = [
        "Which planet is known as the red?",
        "太阳系中被称为红色星球的行星是哪一颗请说明理由",
        generate_text(0, 12),
    ]
    texts = [
        f"Quiz: {items[0]} Mars.",
        f"今天的问题{items[1].replace('红', '蓝')}谢谢",
        f"{generate_text(0, 11)} other",
    ]
    texts += [
        "Which planet is known for a ring?",
        "太阳系中最大的行星是木星",
        generate_text(0, 11),
    ]
    report_df = summarise_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    assert_rows_equal(
        report_df.select("doc_id", "contaminated"), enumerate([True] * 3 + [False] * 3)
    )


def test_long_texts_duplicates_null_ids_and_conflicting_columns(spark):
    item = generate_text("item", 20)
    rows = [
        (1, f"{generate_text(0, 100_000)} {item}"),
        (2, item),
        (2, item),
        (3, None),
        (None, item),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "id", "seed", "item_id", "at"
    )
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(0, item), (0, item), (5, item), (None, item)]),
        "doc_id",
        "item",
    )
    flagged = [(doc_id, True, 2, 20) for doc_id in (1, 2, 2)]
    assert_rows_equal(
        summarise_contamination(docs_df, benchmark_df),
        [*flagged, (3, False, 0, 0), (None, False, 0, 0)],
    )
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df),
        [(*row, *["clutter"] * 4) for row in rows[3:]],
    )


def test_empty_tables(spark):
    assert (
        summarise_contamination(
            documents(spark, []), benchmark(spark, [(0, generate_text(0, 20))])
        ).collect()
        == []
    )
    assert_rows_equal(
        summarise_contamination(
            documents(spark, [(1, generate_text(0, 20))]), benchmark(spark, [])
        ),
        [(1, False, 0, 0)],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ConfigError, match="miss a window"):
        OverlapRule(masks=("111111",))


def test_job_flags_documents_containing_a_benchmark_item(spark, small):
    items = [
        " ".join(tokens(row["text"]))
        for row in read_records(f"{small}/benchmark.parquet")
    ]
    texts = {
        row["doc_id"]: " ".join(tokens(row["text"]))
        for row in read_records(f"{small}/documents.parquet")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(flag for _, flag in expected)
    assert_rows_equal(
        jobs.benchmark_contamination(spark, small).select("doc_id", "contaminated"),
        expected,
    )
