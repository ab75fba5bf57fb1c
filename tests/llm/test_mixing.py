import itertools
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from sigsieve.llm import jobs
from sigsieve.llm.mixing import (
    Recipe,
    build_mixed_blocks,
    build_mixed_documents,
    permute_index,
    plan_mix,
    count_sampled_words,
)
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_rows_equal, read_records
from tests.llm.corpus import assert_native_plan, with_conflicting_columns

RECIPE = Recipe((5, 2, 1), volume=1.5, max_epochs=2, block_words=16, shard_blocks=200)
SOURCES = ["big", "big", "big", "Z", "é", None]
# Each word encodes its document ID and position as "<doc_id>:<position>".
ROWS = [
    (k, " \n"[k % 2].join(f"{k}:{pos}" for pos in range(k % 47)), SOURCES[k % 6])
    for k in range(900)
]
ROWS += [
    (900, " ".join(f"900:{pos}" for pos in range(9_000)), "big"),
    (901, None, "wordless"),
]


def make_corpus_df(spark, rows=ROWS):
    return create_literal_table(
        spark, rows, "doc_id bigint, text string, source string"
    ).repartition(3)


def reference_targets(sizes):
    """Compute per-source targets for `RECIPE` by redistributing the excess until no source exceeds its epoch cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            itertools.cycle(RECIPE.weights),
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        ) / sum(uncapped.values())
        newly_capped = {
            source: 2 * sizes[source]
            for source, w in uncapped.items()
            if w * words_per_weight > 2 * sizes[source]
        }
        if not newly_capped:
            return {
                source: float(capped.get(source, weight * words_per_weight))
                for source, weight in weights.items()
            }
        capped |= newly_capped


@pytest.mark.parametrize(
    ("recipe", "sizes", "targets"),
    [
        (RECIPE, {None: 70, "a": 20, "B": 10}, {"B": 20, "a": 40, None: 90}),
        (RECIPE, {"a": 10, "b": 50, "c": 40}, {"a": 20, "b": 260 / 3, "c": 130 / 3}),
        (
            Recipe({"a": 1, None: 1}, volume=3),
            {"a": 10, "b": 5, None: 1},
            {"a": 10, "b": 0, None: 1},
        ),
    ],
)
def test_excess_over_source_cap_is_iteratively_redistributed_by_weight(
    spark, recipe, sizes, targets
):
    mix = plan_mix(
        make_corpus_df(
            spark, [(0, "w " * size, source) for source, size in sizes.items()]
        ),
        recipe,
    )
    assert dict(mix.documents.select("source", "target").collect()) == pytest.approx(
        targets
    )


def test_50_000_sources_meet_their_targets(spark):
    sizes = {f"host{i}.example": 1 + i * i % 11 for i in range(50_000)}
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "w " * size, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    report = (
        count_sampled_words(plan_mix(docs_df, RECIPE))
        .select("source", "target", "taken")
        .collect()
    )
    assert set(map(tuple, report)) == {
        (source, target, round(target))
        for source, target in reference_targets(sizes).items()
    }


@pytest.mark.parametrize("size", [1, 2, 97, 1_000])
def test_permute_index_is_a_bijection_for_any_size(spark, size):
    permuted_rows = (
        spark.range(size)
        .select(*(permute_index(col("id"), lit(size), lit(key)) for key in (1, 2)))
        .collect()
    )
    first, second = map(list, zip(*permuted_rows, strict=True))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or first not in (second, sorted(first))


def test_blocks_match_sampled_word_counts(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, ROWS + ROWS[:30]),
        "size",
        "row_key",
        "block",
        "target",
        "name",
    )
    mix = plan_mix(docs_df, RECIPE)
    report = count_sampled_words(mix).collect()
    blocks = build_mixed_blocks(docs_df, mix).collect()
    assert_native_plan(count_sampled_words(mix))
    assert_rows_equal(
        [row[:2] for row in report],
        [(doc_id, len((text or "").split())) for doc_id, text, _ in ROWS],
    )

    sizes, sampled_counts = Counter(), Counter()
    for row in report:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = reference_targets(sizes)
    assert all(
        (row.source_size, row.target) == (sizes[row.source], targets[row.source])
        for row in report
    )
    assert dict(sampled_counts) == {
        source: round(target) for source, target in targets.items()
    }

    word_counts = Counter(word for block in blocks for word in block.words)
    assert max(word_counts.values()) == 2
    assert Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    ) == Counter({r.doc_id: r.taken for r in report})
    assert sum(len(block.words) != RECIPE.block_words for block in blocks) <= 2 * len(
        targets
    )

    shards = defaultdict(dict)
    for block in blocks:
        (shards[block.shard][block.slot],) = {
            ROWS[int(word.split(":")[0])][2] for word in block.words
        }
    for shard_id in range(len(shards) - 1):
        assert sorted(shards[shard_id]) == list(range(RECIPE.shard_blocks))
        share = Counter(shards[shard_id].values())["big"] / RECIPE.shard_blocks
        assert share == pytest.approx(targets["big"] / sum(targets.values()), abs=0.15)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark):
    baseline = sorted(plan_mix(make_corpus_df(spark), RECIPE).pieces.collect())
    assert baseline == sorted(
        plan_mix(
            make_corpus_df(spark, ROWS[::-1]).repartition(7), RECIPE
        ).pieces.collect()
    )
    assert baseline != sorted(
        plan_mix(make_corpus_df(spark), replace(RECIPE, seed=1)).pieces.collect()
    )


def test_whole_documents_are_upsampled_or_dropped_regardless_of_duplicate_rows(spark):
    rows = [
        (1, "a b", "twice"),
        (1, "other text", "twice"),
        (None, "c", "twice"),
        (2, "", "twice"),
        (3, "d", "never"),
    ]
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows + rows[1:] * 4), "row", "row_key"
    )
    mixed_df = build_mixed_documents(
        docs_df, plan_mix(docs_df, Recipe({"twice": 1}, volume=9, max_epochs=2))
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(mixed_df, [(*row, "clutter", "clutter") for row in rows[:3] * 2])


def test_tables_without_rows_or_words(spark):
    assert (
        count_sampled_words(plan_mix(make_corpus_df(spark, []), RECIPE)).collect() == []
    )
    assert_rows_equal(
        count_sampled_words(plan_mix(make_corpus_df(spark, [(1, None, None)]), RECIPE)),
        [(1, 0, 0, 0.0, 0, None)],
    )


def test_job_samples_one_and_a_half_times_the_corpus(spark, small):
    total_words = sum(
        len(row["text"].split()) for row in read_records(f"{small}/documents.parquet")
    )
    report = jobs.source_mix(spark, small).collect()
    assert sum(row.taken for row in report) == pytest.approx(1.5 * total_words, abs=10)
    assert all(0 <= row.taken <= 2 * row.size for row in report)
