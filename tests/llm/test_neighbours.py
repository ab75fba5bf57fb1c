import numpy as np
import pytest

from sigsieve.llm import jobs, neighbours
from sigsieve.llm.neighbours import find_nearest_neighbours
from sigsieve.llm.stable_hashing import NormBand, LshSettings, ProbeStage, probe_order
from sigsieve.sources.tables import create_literal_table
from tests.helpers import INF, NAN, assert_rows_equal, read_records
from tests.llm.corpus import with_conflicting_columns

RANDOM = np.random.default_rng(0)
VECTOR_DISTRIBUTIONS = {
    "uniform": RANDOM.normal(size=(8_000, 48)),
    "unequal norms": RANDOM.normal(size=(8_000, 48))
    * RANDOM.lognormal(size=(8_000, 1)),
    "clustered": RANDOM.choice([-1, 1], (200, 48)).repeat(40, 0)
    + 0.1 * RANDOM.normal(size=(8_000, 48)),
}


def embeddings(spark, rows):
    return create_literal_table(spark, rows, "vec_id bigint, embedding array<double>")


def test_probe_order_starts_with_query_bucket_then_nearest_boundaries():
    perturbations = probe_order(4, 81)
    assert [np.flatnonzero(row).tolist() for row in perturbations[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]
    assert (
        len(np.unique(perturbations, axis=0)) == 81
        and not (perturbations * perturbations[:, ::-1]).any()
    )


def assert_neighbour_recall(rows, vectors, query_ids, k):
    recalls = []
    for query_id in query_ids:
        matches = sorted(row[1:] for row in rows if row.query_id == query_id)
        scores = vectors @ vectors[query_id]
        ranks, ids, actual_scores = map(list, zip(*matches, strict=True))
        assert ranks == list(range(1, k + 1)) and query_id not in ids
        assert (
            actual_scores
            == sorted(actual_scores, reverse=True)
            == pytest.approx(scores[ids], rel=1e-12)
        )
        scores[query_id] = -INF
        recalls.append(np.isin(np.argsort(-scores)[:k], ids).mean())
    assert len(rows) == k * len(query_ids) and np.mean(recalls) >= 0.9


@pytest.mark.parametrize(("shape", "most_met"), [("uniform", 0.9), ("clustered", 0.1)])
def test_probed_buckets_contain_neighbours_and_limit_candidates(shape, most_met):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    queries = VECTOR_DISTRIBUTIONS[shape][::80]
    scores = queries @ vectors.T
    norms = np.linalg.norm(vectors, axis=1)
    thresholds = np.sort(scores)[:, -20]
    band = NormBand.fitted(
        LshSettings(), 0, 48, norms.max(), 16, list(thresholds / norms[::80])
    )
    assignments = band.homes(vectors)
    is_candidate = np.zeros(scores.shape, bool)
    for probes in (band.probes(queries, thresholds, stage) for stage in ProbeStage):
        for row in range(len(queries)):
            probed_keys = (8 * probes.buckets + probes.tables)[probes.rows == row]
            is_candidate[
                row,
                assignments.rows[
                    np.isin(8 * assignments.buckets + assignments.tables, probed_keys)
                ],
            ] = True
    assert (
        is_candidate[scores >= thresholds[:, None]].mean() >= 0.9
        and is_candidate.mean() <= most_met
    )


@pytest.mark.parametrize(
    ("shape", "most_scored"), [("unequal norms", 0.25), ("clustered", 0.05)]
)
def test_search_meets_recall_target_and_scores_few_pairs(spark, shape, most_scored):
    vectors = VECTOR_DISTRIBUTIONS[shape]
    n_scored = spark.sparkContext.accumulator(0)
    df = embeddings(spark, enumerate(vectors.tolist()))
    rows = find_nearest_neighbours(
        df, df.filter("vec_id % 80 = 0"), cell_rows=1_000, n_scored=n_scored
    ).collect()
    assert_neighbour_recall(rows, vectors, range(0, 8_000, 80), 20)
    assert 0 < n_scored.value <= most_scored * 100 * len(vectors)


def test_results_are_independent_of_cell_size_salting_and_partitioning(
    spark, monkeypatch
):
    vectors = VECTOR_DISTRIBUTIONS["uniform"][:3_000]
    df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = df.filter("vec_id % 50 = 0")
    rows = find_nearest_neighbours(df, queries_df, k=10).collect()
    assert_neighbour_recall(rows, vectors, range(0, 3_000, 50), 10)
    monkeypatch.setattr(neighbours, "_KEY_BYTES", 1 << 40)
    assert_rows_equal(
        find_nearest_neighbours(df.repartition(5), queries_df, k=10, cell_rows=40), rows
    )


def test_full_recall_matches_brute_force_with_ties_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).choice([-8.0, -1.0, 1.0, 2.0], (600, 5))
    vectors[::3] = vectors[0]
    df = embeddings(spark, enumerate(vectors.tolist()))
    expected = []
    for query_id in range(0, 600, 20):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(vectors @ vectors[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:7], 1)
        ]
    assert_rows_equal(
        find_nearest_neighbours(
            df, df.filter("vec_id % 20 = 0"), 7, LshSettings(recall=1), cell_rows=50
        ),
        expected,
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
        (4, [-5.0, 0.0]),
    ]
    rows += [
        *enumerate(
            [
                None,
                [],
                [0.0, 0.0],
                [1.0, None],
                [1.0, NAN],
                [INF, 1.0],
                [1.0, 1.0, 1.0],
            ],
            5,
        )
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*rows, (None, [9.0, 9.0])]),
        "score",
        "rank",
        "cell",
        "length",
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id NOT IN (2, 4)"))
    expected = [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
        (3, 1, 2, 5.0),
        (3, 2, 1, 2.0),
        (3, 3, 4, -2.0),
    ]
    assert_rows_equal(result_df, expected)


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(2_000)])
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 1"), k=3, cell_rows=500)
    assert_rows_equal(result_df.select("rank", "vec_id"), [(1, 0), (2, 2), (3, 3)])


def test_empty_tables(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(empty_df, single_row_df).collect()
        == find_nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )


def test_job_meets_recall_target(spark, small):
    records = sorted(
        read_records(f"{small}/embeddings.parquet"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in records])
    assert_neighbour_recall(
        jobs.embedding_neighbours(spark, small).collect(),
        vectors,
        range(0, len(vectors), 20),
        20,
    )
