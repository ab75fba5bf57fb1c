import itertools
import random
import re

import pyarrow as pa
import pytest

from sigsieve.llm import jobs, segment_index, sql
from sigsieve.llm.components import find_connected_components
from sigsieve.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
)
from sigsieve.llm.segments import SimilarityRule
from sigsieve.llm.tables import scratch_tables
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def shingle_set(text, width):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(tokens[pos : pos + width])
        for pos in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_similar_pairs(texts, similarity):
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    intersections = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in itertools.combinations(range(len(shingle_sets)), 2)
    )
    pairs = (
        (a, b, n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for a, b, n in intersections
        if n
    )
    return shingle_sets, [
        pair for pair in pairs if 100 * pair[2] >= similarity.percent * pair[3]
    ]


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(seed, tokens, n_edits):
    rng, tokens = random.Random(seed), list(tokens)
    for _ in range(n_edits):
        pos = rng.choice([0, len(tokens), rng.randrange(len(tokens) + 1)])
        tokens[pos : pos + rng.randrange(2)] = words(rng.random(), rng.randrange(2), 5)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts():
    """Build near-duplicate clusters of varied sizes around the threshold, a shared passage, a chain and edge cases."""
    corpus = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two WORDS", "É", "é"]
    for length, n_members in (
        (6, 12),
        (14, 25),
        (30, 4),
        (60, 70),
        (150, 40),
        (400, 3),
        (4_000, 2),
    ):
        corpus += [
            apply_random_edits(
                f"{length}/{k}", words(length, length), k % (3 + length // 25)
            )
            for k in range(n_members)
        ]
    corpus += [
        f"{generate_text('passage', 80)} {generate_text(k, k)}" for k in range(40)
    ]
    corpus += [
        " ".join(words("chain", 400)[start : start + 100]) for start in range(0, 300, 4)
    ]
    corpus += [generate_text(k, 25, vocabulary=3) for k in range(40)]
    random.Random(0).shuffle(corpus)
    return corpus


@pytest.mark.parametrize("width", [1, 3, 5])
def test_hashed_set_sizes_match_exact_shingle_sets(texts, width):
    sizes = SimilarityRule(width).hashed_sets(pa.array(texts)).sizes
    assert sizes.tolist() == [len(shingle_set(text, width)) for text in texts]


@pytest.mark.parametrize(
    "similarity", [SimilarityRule(3, 90), SimilarityRule(1, 60)], ids=str
)
def test_pairs_match_brute_force(spark, texts, similarity, monkeypatch):
    monkeypatch.setattr(segment_index, "MEMBERS_PER_TILE", 16)
    shingle_sets, edges = brute_force_similar_pairs(texts, similarity)
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, enumerate(texts)), similarity
    )
    assert_rows_equal(
        members_df, zip(itertools.count(), map(len, shingle_sets), class_ids)
    )
    assert_rows_equal(
        pairs_df,
        [
            edge
            for edge in edges
            if class_ids[edge[0]] == edge[0] and class_ids[edge[1]] == edge[1]
        ],
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityRule(3, 90), SimilarityRule()], ids=str
)
def test_components_match_brute_force(spark, texts, similarity):
    shingle_sets, edges = brute_force_similar_pairs(texts, similarity)
    rows = [*enumerate(texts), *enumerate(texts[:50]), (None, texts[0])]
    components_df = find_similarity_components(
        with_conflicting_columns(documents(spark, rows), "size", "class_id", "band"),
        similarity,
    )
    assert_rows_equal(
        components_df.drop("class_id"),
        zip(
            itertools.count(),
            map(len, shingle_sets),
            label_connected_components(len(texts), edges),
        ),
    )


def test_threshold_is_inclusive_and_one_document_per_component_is_kept(spark):
    rows = [
        (7, generate_text(0, 14)),
        (3, generate_text(0, 12)),
        (4, generate_text(1, 14)),
        (5, generate_text(1, 11)),
        (6, None),
        (8, None),
    ]
    rows += [(None, generate_text(0, 14)), (9, "one text"), (9, "another under its id")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "component_id")
    )
    assert_rows_equal(deduplicated_df, [(*row, "clutter") for row in rows[1:]])


def test_empty_table(spark):
    assert find_similarity_components(documents(spark, [])).collect() == []


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = [
        *itertools.pairwise(path),
        *((300, leaf) for leaf in range(150, 300)),
        (301, 301),
    ]
    edges += [(rng.randrange(302, 600), rng.randrange(302, 600)) for _ in range(200)]
    with scratch_tables(spark) as store:
        components_df = find_connected_components(
            create_literal_table(spark, edges, "left_id bigint, right_id bigint"), store
        )
        assert_rows_equal(
            components_df,
            [
                pair
                for pair in enumerate(label_connected_components(600, edges))
                if pair[0] != pair[1]
            ],
        )


def test_job_matches_reference_sql(spark, small):
    assert_matches_sql(
        jobs.near_duplicate_components(spark, small),
        sql.NEAR_DUPLICATE_COMPONENTS,
        small,
    )
