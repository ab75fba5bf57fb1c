import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sigsieve.llm import jobs
from sigsieve.llm.byte_net import ByteNet, NetSettings, Weights
from sigsieve.llm.quality import fit_quality_model, score_quality
from sigsieve.sources.tables import create_literal_table
from tests.helpers import assert_rows_equal, pairwise_auc, read_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_NET = NetSettings(chunk_bytes=32, overlap=4, filters=6, traits=4, steps=200)


def make_labels_df(spark, rows):
    return create_literal_table(spark, rows, "doc_id bigint, quality int")


def test_chunks_cover_every_convolution_window():
    for length in (0, 5, 32, 33, 60, 61, 127):
        text = bytes(range(length))
        chunks, _ = ByteNet.untrained(SMALL_NET).chunks(pa.array([text]))
        unpadded_chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in chunks]
        assert all(
            any(text[pos : pos + 5] in chunk for chunk in unpadded_chunks)
            for pos in range(length + 1)
        )
        assert all(chunk in text for chunk in unpadded_chunks)


def reference_probability(model, text):
    """Compute the model's forward pass with scalar Python arithmetic."""
    settings = model.settings
    weights = Weights(*(values.tolist() for values in model.weights))
    size, width, data = (
        settings.chunk_bytes,
        settings.filter_width,
        list((text or "").encode()),
    )
    data += [256] * (size - len(data))
    chunk_features = []
    for start in [
        *range(0, len(data) - size, size - settings.overlap),
        len(data) - size,
    ]:
        positions = range(start, start + size - width + 1)
        windows = [
            [row[byte] for row in weights.embedding for byte in data[pos : pos + width]]
            for pos in positions
        ]
        max_activations = [
            max(math.sumprod(kernel, window) for window in windows)
            for kernel in weights.filters
        ]
        pooled = [
            activation + bias
            for activation, bias in zip(max_activations, weights.filter_bias)
        ]
        hidden_units = zip(zip(*weights.hidden), weights.hidden_bias)
        chunk_features.append(
            [
                math.tanh(math.sumprod(pooled, column) + bias)
                for column, bias in hidden_units
            ]
        )
    doc_features = [max(feature) for feature in zip(*chunk_features)] + [
        sum(feature) / len(feature) for feature in zip(*chunk_features)
    ]
    return 1 / (
        1
        + math.exp(-math.sumprod(doc_features, weights.output) - weights.output_bias[0])
    )


def test_probabilities_match_reference_forward_pass():
    texts = [
        None,
        "",
        "é",
        generate_text(2, 400),
        "日本語" * 40,
        *(generate_text(3, 40)[:length] for length in (31, 32, 33, 60, 61)),
    ]
    rng = np.random.default_rng(1)
    shapes = [values.shape for values in ByteNet.untrained(SMALL_NET).weights]
    model = ByteNet(
        SMALL_NET, Weights(*(0.3 * rng.normal(size=shape) for shape in shapes))
    )
    expected = [reference_probability(model, text) for text in texts]
    assert model.probabilities(pa.array(texts)) == pytest.approx(expected, rel=1e-9)


def test_gradients_match_finite_differences():
    texts = pa.array([generate_text(0, 30), "short", generate_text(1, 9)])
    labels = np.array([1, 0, 1])
    rng = np.random.default_rng(0)
    shapes = [values.shape for values in ByteNet.untrained(SMALL_NET).weights]
    model = ByteNet(
        SMALL_NET, Weights(*(0.3 * rng.normal(size=shape) for shape in shapes))
    )

    def loss(name, step):
        perturbed_weights = model.weights._replace(
            **{name: getattr(model.weights, name) + step}
        )
        return -np.log(
            np.abs(
                1 - labels - ByteNet(SMALL_NET, perturbed_weights).probabilities(texts)
            )
        ).mean()

    for name, gradient in model.gradients(texts, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


@pytest.fixture(scope="module")
def marked(spark):
    """Return synthetic documents and labels, where texts containing a run of symbols are low quality."""
    texts = [
        f"{generate_text(i, i % 23)} {'' if i % 2 else '#$#$#$'} {generate_text(-i, i % 31)}"
        for i in range(300)
    ]
    return documents(spark, enumerate(texts)), make_labels_df(
        spark, [(i, i % 2) for i in range(300)]
    )


def test_scores_edge_case_texts_and_detects_trailing_noise(spark, marked):
    model = fit_quality_model(*marked, SMALL_NET)
    filler = generate_text("filler", 50_000)
    docs_df = documents(
        spark,
        enumerate([filler, f"{filler} #$#$#$", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
    )
    rows = sorted(
        score_quality(
            with_conflicting_columns(docs_df, "score", "predicted"), model
        ).collect()
    )
    scores = [row.score for row in rows]
    assert scores[0] > 0.5 > scores[1] and scores[2] == pytest.approx(
        scores[3], abs=1e-6
    )
    assert scores[2 : 2 + len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[2 + len(EDGE_CASE_TEXTS) :], abs=1e-6
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_training_sample_is_independent_of_partitioning_and_duplicates(spark, marked):
    docs_df, labels_df = marked
    sample_limits = {"sample_documents": 100, "sample_bytes": 10_000}
    noisy_labels_df = labels_df.union(labels_df).union(
        make_labels_df(spark, [(0, 1), (1, None), (3, 7), (None, 0), (999, 0)])
    )
    baseline_model = fit_quality_model(docs_df, labels_df, SMALL_NET, **sample_limits)
    noisy_model = fit_quality_model(
        with_conflicting_columns(docs_df.union(docs_df), "quality").repartition(7),
        noisy_labels_df,
        SMALL_NET,
        **sample_limits,
    )
    assert all(map(np.array_equal, baseline_model.weights, noisy_model.weights))


def test_empty_tables(spark):
    docs_df = documents(spark, [(1, "text")])
    model = fit_quality_model(docs_df, make_labels_df(spark, []))
    assert_rows_equal(score_quality(docs_df, model), [(1, "text", 0.5, 1)])
    assert score_quality(documents(spark, []), model).collect() == []


def test_job_is_accurate_on_held_out_documents(spark, small):
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(f"{small}/labels.parquet")
    }
    rows = jobs.quality_scores(spark, small).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in holdout_rows]) >= 0.93
    )
    assert (
        pairwise_auc(
            [labels[row.doc_id] for row in holdout_rows],
            [row.score for row in holdout_rows],
        )
        >= 0.95
    )
