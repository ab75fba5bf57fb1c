import pickle
from dataclasses import replace
from functools import reduce

import numpy as np
import pytest

from sigsieve.config import BoostingSettings, Config
from sigsieve.learning import shards
from sigsieve.operators.scaling import Scaler
from sigsieve.plans.fitting import prepare_boosting_events
from sigsieve.sources.datasets import Dataset
from sigsieve.sources.tables import create_literal_table

SCHEMA = "row_id bigint, features array<double>, label int, fold int, weight double"
ONE_SHARD, MANY_SHARDS = (10**6, 10**6), (1, 150)
EXHAUSTIVE_SETTINGS = BoostingSettings(
    n_rounds=2, max_depth=3, subsample=1, colsample_bytree=1, patience=None
)


@pytest.fixture(scope="module")
def sample():
    """Generate low-cardinality features so each value gets its own bin. The last feature is constant."""
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [rng.integers(-3, 4, (600, 3)), np.full(600, -99)]
    ).astype(float)
    labels = (features[:, :3] + rng.normal(0, 2, (600, 3))).argmax(axis=1)
    weights = (
        (rng.uniform(0.1, 1, 600) * rng.choice([1, 1, 1, 1, 1, 1, 0, -1], 600))
        .astype(np.float32)
        .astype(float)
    )
    return features, labels, np.arange(600) % 4 == 0, weights


def table(spark, sample):
    features, labels, is_test, weights = sample
    rows = zip(
        range(600),
        features.tolist(),
        labels.tolist(),
        is_test.astype(int).tolist(),
        weights.tolist(),
    )
    return create_literal_table(spark, rows, SCHEMA).repartition(6, "row_id")


def serialize_tree_nodes(result):
    return [tree.nodes.tobytes() for tree in result.trees]


def test_tree_sum_by_key_aggregates_across_multiple_stages(spark):
    partials = [
        shards.PartialResult({(key, shard_id): {"n": shard_id + 1} for key in "ab"})
        for shard_id in range(7)
    ]
    partials[0].sums["a", 0]["m"] = 5
    results = shards.tree_sum_by_key(
        spark.sparkContext.parallelize(partials, 7), 7, 2, shards.add, fan_in=2
    ).collect()
    pairs = [pair for result in results for pair in result.sums.items()]
    assert len(results) == 2 and sorted(pairs) == [
        (("a", 0), {"n": 28, "m": 5}),
        (("b", 0), {"n": 28}),
    ]


def test_balancing_equalizes_signal_and_background_weights(spark):
    rows = [(0, 3.0), (0, -1.0), (1, 2.0), (4, 7.0), (2, -5.0)]
    events = create_literal_table(
        spark,
        [(*row, "train") for row in rows],
        "label int, weight double, split string",
    )
    balanced = prepare_boosting_events(
        Dataset(events, Scaler.identity([])), Config(balance_weights=True)
    ).collect()
    signal, background = (
        sum(max(r.weight, 0) for r in balanced if bool(r.label) == is_background)
        for is_background in (False, True)
    )
    assert signal == pytest.approx(background)
