import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigsieve.llm import jobs, sql
from sigsieve.llm.gnat import Gnat
from sigsieve.llm.vector_codes import (
    QuantizationConfig,
    decode_vectors,
    encode_vectors,
    fit_codebooks,
)
from sigsieve.sources.tables import create_literal_table
from tests.helpers import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows_equal,
    plan_of,
    read_records,
)
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows, num_partitions=3):
    return create_literal_table(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(num_partitions)


def reference_nearest_centroid(centroids, subvector):
    return min(
        (sum((a - b) ** 2 for a, b in zip(centroid, subvector)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_quantize(vectors, config):
    """Return the codebooks and each vector's code and squared error, computed with Python integers."""
    width = len(vectors[0]) // config.n_parts
    codebooks = []
    matches = []
    for start in range(0, len(vectors[0]), width):
        subvectors = [
            [math.floor(config.scale * x) for x in vector[start : start + width]]
            for vector in vectors
        ]
        centroids = subvectors[: config.n_entries]
        for _ in range(config.n_rounds):
            assignments = [
                reference_nearest_centroid(centroids, subvector)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                centroids[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(centroids)
        matches.append(
            [
                reference_nearest_centroid(centroids, subvector)
                for subvector in subvectors
            ]
        )
    return codebooks, [
        (
            bytes(index for _, index in row),
            sum(squared_distance for squared_distance, _ in row),
        )
        for row in zip(*matches)
    ]


@pytest.mark.parametrize("degree", [2, 8])
@pytest.mark.parametrize(
    ("n_entries", "width", "reach", "step"),
    [
        (1, 3, 9, 1),
        (40, 1, 30, 1),
        (256, 2, 12, 1),
        (256, 3, 2, 1),
        (256, 16, 500, 1),
        (200, 2, 9, 100_000_007),
    ],
)
def test_gnat_matches_brute_force_with_ties_and_large_distances(
    degree, n_entries, width, reach, step
):
    rng = np.random.default_rng(width)
    centroids, queries = (
        step * rng.integers(-reach, reach + 1, (n, width)) for n in (n_entries, 300)
    )
    queries[::3] += rng.integers(-1, 2, (100, width))
    result = Gnat(centroids, degree).nearest(queries)
    assert list(zip(result.squared, result.index)) == [
        reference_nearest_centroid(centroids.tolist(), q) for q in queries.tolist()
    ]


def test_gnat_preserves_ties_with_tight_triangle_inequality_and_irrational_distances():
    centroids = np.random.default_rng(0).permutation(256)[:, None] * np.array([2, 2, 2])
    queries = np.arange(512)[:, None] * np.array([1, 1, 1])
    expected = [
        reference_nearest_centroid(centroids.tolist(), query)[1]
        for query in queries.tolist()
    ]
    assert Gnat(centroids).nearest(queries).index.tolist() == expected


def test_gnat_prunes_most_centroids_in_clustered_codebook():
    rng = np.random.default_rng(0)
    cluster_centres = rng.integers(-1_000, 1_000, (16, 16))
    centroids, queries = (
        cluster_centres[rng.integers(16, size=n)] + rng.integers(-60, 60, (n, 16))
        for n in (256, 500)
    )
    assert Gnat(centroids).nearest(queries).n_measured.mean() < 256 / 6


def test_codebooks_and_codes_match_reference_kmeans_regardless_of_partitioning(spark):
    config = QuantizationConfig(n_parts=3, n_entries=20, n_rounds=3, scale=8)
    vectors = np.random.default_rng(0).normal(size=(300, 6)).tolist()
    vectors[1] = vectors[0]
    expected_codebooks, expected_codes = reference_quantize(vectors, config)
    invalid_vectors = [None, [NAN] * 6, [0.0] * 5 + [None], [-INF] + [0.0] * 5]
    rows = [*enumerate(invalid_vectors, -4), *enumerate(vectors)]
    for num_partitions in (1, 7):
        df = with_conflicting_columns(
            make_vectors_df(spark, rows[::-1], num_partitions), "code", "error", "cell"
        )
        codebooks = fit_codebooks(df, config)
        assert codebooks.entries.tolist() == expected_codebooks
    assert (
        codebooks.sha256
        == hashlib.sha256(
            ",".join(map(str, np.ravel(expected_codebooks))).encode()
        ).hexdigest()
    )

    encoded_df = encode_vectors(df, codebooks)
    assert_rows_equal(
        encoded_df.select("vec_id", "code", "error", "cell"),
        [
            (vec_id, *code_and_error, "clutter")
            for vec_id, code_and_error in enumerate(expected_codes)
        ],
    )
    for row in decode_vectors(encoded_df, codebooks).collect():
        assert (
            np.square(
                np.floor(8 * np.array(vectors[row.vec_id]))
                - 8 * np.array(row.embedding)
            ).sum()
            == row.error
        )


def test_handles_ragged_vectors_extreme_values_duplicates_and_null_ids(spark):
    rows = [
        (None, [9.0, 9.0, 9.0]),
        (1, []),
        (2, [-0.5, 4.0, 2.0]),
        (2, [-0.5, 4.0, 2.0]),
        (3, [1e300, -1e300]),
    ]
    df = make_vectors_df(spark, rows)
    codebooks = fit_codebooks(df, QuantizationConfig(n_parts=2, scale=1))
    expected = [(None, b"\4\4"), (1, b"\0\0"), (2, b"\1\1"), (2, b"\1\1"), (3, b"\3\0")]
    assert_rows_equal(
        encode_vectors(df, codebooks).drop("embedding"), [(*row, 0) for row in expected]
    )
    assert codebooks.entries[:, 1].tolist() == [[-1, 4], [2, 0]]


@pytest.mark.parametrize(
    ("rows", "wanted"),
    [([], []), ([(1, None)], []), ([(1, [])], [(1, [], bytes(4), 0)])],
)
def test_handles_empty_tables_and_null_or_empty_vectors(spark, rows, wanted):
    df = make_vectors_df(spark, rows)
    assert_rows_equal(encode_vectors(df, fit_codebooks(df)), wanted)


def test_encoding_does_not_shuffle(spark, tiny):
    df = spark.read.parquet(f"{tiny}/embeddings.parquet")
    assert "Exchange" not in plan_of(
        encode_vectors(df, fit_codebooks(df, QuantizationConfig(n_rounds=0)))
    )


def test_job_matches_reference_sql_with_null_labels_and_vectors(spark, small, tmp_path):
    records = read_records(f"{small}/embeddings.parquet")
    for record in records[::7]:
        record["label"] = None
    records[3]["embedding"], records[5]["embedding"][9] = None, NAN
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "embeddings.parquet")
    assert_matches_sql(
        jobs.embedding_codes(spark, str(tmp_path)), sql.EMBEDDING_CODES, str(tmp_path)
    )
