import numpy as np
import pytest

from sigsieve.models import trees
from sigsieve.models.trees import LEAF, NODE, Tree
from sigsieve.operators.input_shapes import input_densities
from sigsieve.sources.tables import create_literal_table
from tests.helpers import INF, NAN, assert_rows_equal, plan_of


@pytest.mark.parametrize("kind", [np.uint8, np.float64])
@pytest.mark.parametrize("n_splits", [0, 1, 11, 200])
def test_large_batches_traverse_top_tree_levels_without_lookups(
    monkeypatch, kind, n_splits
):
    rng = np.random.default_rng(0)
    nodes = np.zeros(2 * n_splits + 1, NODE)
    splits = np.arange(n_splits)
    nodes["feature"] = [*rng.integers(9, size=n_splits), *[LEAF] * (n_splits + 1)]
    nodes["threshold"], nodes["yes"][splits] = (
        rng.integers(20, 44, len(nodes)),
        2 * splits + 1,
    )
    nodes["no"][splits] = nodes["missing"][splits] = 2 * splits + 2
    tree = Tree(0, 0, nodes)
    columns = rng.integers(64, size=(9, 5000)).astype(kind)
    expected = np.zeros(5000, int)
    for _ in range(tree.depth):
        current = nodes[expected]
        child_ids = np.where(
            columns[current["feature"], np.arange(5000)] < current["threshold"],
            current["yes"],
            current["no"],
        )
        expected = np.where(current["feature"] == LEAF, expected, child_ids)
    lookups = []
    monkeypatch.setattr(
        trees,
        "pick",
        lambda values, indices: lookups.append(indices) or values[indices],
    )
    assert np.array_equal(tree.leaves(columns), expected) and len(
        lookups
    ) <= 1 + 4 * max(tree.depth - 4, 0)


def test_input_densities_counts_values_without_exploding_features(spark):
    features = [
        [0.0, 1.0],
        [-0.0, 0.05],
        [0.999, None],
        [NAN, INF],
        [-0.1, 1.1],
        [0.5],
        [],
        None,
    ]
    rows = [(0, "train", values) for values in features] + [
        (1, "test", [2.0, 0.3]),
        (2, "test", [0.1, 0.1]),
    ]
    events = create_literal_table(
        spark,
        [*rows, (1, "train", [7.0, 7.0])],
        "label int, split string, features array<double>",
    )
    densities = input_densities(events.repartition(2), "ab")
    assert "explode(features" not in plan_of(densities)
    assert_rows_equal(
        densities.filter("n_events > 0").select(
            "feature", "label", "split", "bin", "n_events"
        ),
        [
            ("a", 0, "train", 1, 2),
            ("a", 0, "train", 11, 1),
            ("a", 0, "train", 20, 1),
            ("b", 0, "train", 2, 1),
            ("b", 0, "train", 20, 1),
            ("b", 1, "test", 7, 1),
        ],
    )
