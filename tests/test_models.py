import inspect
import math
from dataclasses import replace

import numpy as np
import pytest

from sigsieve.config import ConfigError
from sigsieve.examples import residual_net
from sigsieve.models.arrays import log_softmax, softmax
from sigsieve.models.classifier import Classifier, ModelError, score_with_models
from sigsieve.models.custom import UserNet
from sigsieve.models.dropout import Dropout
from sigsieve.models.nets import Net
from sigsieve.models.trees import LEAF, NODE, Forest, Tree
from sigsieve.operators.scaling import Scaler
from sigsieve.sources.model_store import load_model, load_models, save_model
from sigsieve.sources.tables import create_literal_table
from tests.helpers import INF, NAN, make_data_dir, read_records


def make_random_tree(rng, class_no, depth):
    """Build a random tree in which about half of the splits have a separate branch for missing values."""
    nodes = []

    def add_subtree(remaining_depth):
        index = len(nodes)
        nodes.append((LEAF, 0, 0, 0, 0, rng.normal(), 0, 1))
        if remaining_depth:
            yes = add_subtree(remaining_depth - 1)
            no = add_subtree(remaining_depth - 1)
            missing = add_subtree(0) if rng.random() < 0.5 else rng.choice([yes, no])
            nodes[index] = (
                rng.integers(3),
                rng.integers(-1, 2),
                yes,
                no,
                missing,
                0,
                1,
                1,
            )
        return index

    add_subtree(depth)
    return Tree(depth, class_no, np.array(nodes, NODE))


def traverse_tree(tree, inputs):
    node = tree.nodes[0]
    while node["feature"] != LEAF:
        x = inputs[node["feature"]]
        node = tree.nodes[
            node[
                (
                    "missing"
                    if not math.isfinite(x)
                    else "yes" if x < node["threshold"] else "no"
                )
            ]
        ]
    return node["value"]


def test_forest_margins_match_per_tree_traversal():
    rng = np.random.default_rng(0)
    forest = Forest(
        tuple(
            make_random_tree(rng, class_no, depth)
            for depth in (0, 1, 5, 9)
            for class_no in (0, 1)
        ),
        2,
    )
    inputs = rng.choice([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, NAN, INF, -INF], (300, 3))
    expected = [
        [
            sum(traverse_tree(tree, row) for tree in forest.trees if tree.class_no == k)
            for k in (0, 1)
        ]
        for row in inputs
    ]
    assert forest(inputs) == pytest.approx(np.array(expected))


@pytest.mark.parametrize(
    "n_outputs, dropout, alpha",
    [(3, 0, False), (1, 0, False), (3, 0.4, False), (1, 0.3, True)],
)
def test_net_gradient_matches_finite_differences(n_outputs, dropout, alpha):
    rng = np.random.default_rng(1)
    net = Net(
        (4, 6, 5, n_outputs),
        rng.normal(size=65 + 6 * n_outputs),
        Dropout(dropout, alpha),
    )
    inputs = rng.normal(size=(20, 4))
    labels = rng.integers(max(n_outputs, 2), size=20)
    weights = rng.normal(size=20)

    def loss(parameters):
        *hidden_layers, (output_weights, output_bias) = net.with_parameters(
            parameters
        ).layers
        values = inputs
        mask_rng = np.random.default_rng(7)
        for layer_weights, bias in hidden_layers:
            values = np.maximum(values @ layer_weights.T + bias, 0)
            mask = mask_rng.random(values.shape, np.float32) >= dropout
            q = 1 - dropout
            saturation = -1.050701 * 1.6732632
            corrected = (
                np.where(mask, values, saturation) - dropout * saturation
            ) / np.sqrt(q + saturation**2 * q * dropout)
            values = corrected if alpha else values * mask / q
        return (
            -weights
            @ log_softmax(values @ output_weights.T + output_bias)[
                np.arange(20), labels
            ]
        )

    steps = 1e-6 * np.eye(len(net.parameters))
    expected = [
        (loss(net.parameters + step) - loss(net.parameters - step)) / 2e-6
        for step in steps
    ]
    assert net.gradient(
        inputs, labels, weights, np.random.default_rng(7)
    ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize("rate", [0.1, 0.3, 0.6])
def test_alpha_dropout_preserves_mean_and_variance_and_is_disabled_at_inference(rate):
    values = np.random.default_rng(0).normal(size=400_000)
    outputs = Dropout(rate, alpha=True)(values, np.random.default_rng(1))
    assert (outputs.mean(), outputs.var()) == pytest.approx((0, 1), abs=0.01)
    assert np.unique(outputs, return_counts=True)[1].max() / len(
        values
    ) == pytest.approx(rate, abs=0.01)
    assert Dropout(rate)(values, np.random.default_rng(1)).var() > 1.1
    assert Dropout(rate, alpha=True)(values, None) is values


ALL_OPERATIONS_SOURCE = """
import numpy as np

def initial_parameters(n_inputs, n_outputs, rng):
    return {"a": rng.normal(size=(n_inputs, 5)), "b": rng.normal(size=(5, n_outputs)), "gain": 0.7, "unused": [1.0]}

def margins(parameters, inputs, rng=None):
    x = inputs @ parameters["a"]
    x -= x.mean(axis=1, keepdims=True)
    x = x / np.sqrt((x**2).sum(1, keepdims=True))
    x = np.where(x > 0.1, np.log(1 + np.exp(-x)), np.tanh(x * parameters["gain"])) + np.maximum(abs(x), 0.3)
    return (x * x.sum(0)) @ parameters["b"]
"""


@pytest.mark.parametrize(
    "source",
    [inspect.getsource(residual_net).replace("6, 140", "3, 4"), ALL_OPERATIONS_SOURCE],
)
def test_user_net_gradient_matches_finite_differences(source):
    rng, net = np.random.default_rng(1), UserNet.random(source, 4, 3, seed=0)
    net = net.with_parameters(net.parameters + rng.normal(0, 0.1, len(net.parameters)))
    inputs = rng.normal(size=(20, 4))
    labels = rng.integers(3, size=20)
    weights = rng.normal(size=20)
    namespace = {}
    exec(source, namespace)

    def loss(parameters):
        margins = namespace["margins"](
            net.with_parameters(parameters).model.parameters,
            inputs,
            np.random.default_rng(7),
        )
        return -weights @ log_softmax(margins)[np.arange(20), labels]

    steps = 1e-6 * np.eye(len(net.parameters))
    expected = [
        (loss(net.parameters + step) - loss(net.parameters - step)) / 2e-6
        for step in steps
    ]
    assert net.gradient(
        inputs, labels, weights, np.random.default_rng(7)
    ) == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    "old, new, problem",
    [
        ("tanh", "sin", "use of sin"),
        ("def margins", "def other", "define margins"),
        ("5, n_outputs", "5, 2", "give 3"),
    ],
)
def test_untrainable_user_net_raises_config_error(old, new, problem):
    with pytest.raises(ConfigError, match=problem):
        UserNet.random(ALL_OPERATIONS_SOURCE.replace(old, new), 4, 3, seed=0)


def test_softmax_handles_extreme_margins_and_single_output():
    assert softmax(np.array([[1e6, 1e6, -1e6]])).tolist() == [[0.5, 0.5, 0.0]]
    assert softmax(np.array([[math.log(3)], [-1e6]])) == pytest.approx(
        np.array([[0.75, 0.25], [0.0, 1.0]])
    )


def test_nets_return_null_scores_for_events_with_missing_features(spark):
    net = Net.from_layers([(np.eye(2), np.zeros(2))])
    model = Classifier(
        "net", "", Scaler(("a", "b"), (1.0, 0.0), (2.0, 1.0)), ("Signal", "other"), net
    )
    mirrored = replace(model, predictor=net.with_parameters(-net.parameters))
    rows = [(1.0, None), (1 + 2 * math.log(3), 0.0), (NAN, 0.0), (1.0, 0.0)]
    events = create_literal_table(spark, rows, "a double, b double").coalesce(1)
    probs = [row[0] for row in events.select(model.probabilities()).collect()]
    assert probs == [None, pytest.approx([0.75, 0.25]), None, [0.5, 0.5]]
    single_pass = score_with_models(
        events, {"plain": model, "mirrored": mirrored}, "model"
    ).collect()
    multi_pass_df = score_with_models(
        events,
        {"plain": model, "mirrored": mirrored},
        "model",
        bytes_per_pass=net.n_bytes,
    )
    assert [row.probs for row in multi_pass_df.collect()] == [
        row.probs for row in single_pass[::2] + single_pass[1::2]
    ]
    assert [row.probs and row.probs[0] for row in single_pass] == pytest.approx(
        [None, None, 0.75, 0.25, None, None, 0.5, 0.5]
    )


def test_model_save_and_load_round_trip(spark, tiny, tmp_path):
    for model in load_models(spark, tiny):
        save_model(spark, str(tmp_path / model.name), model)
        reloaded = load_model(spark, tiny, str(tmp_path / model.name))
        inputs = np.random.default_rng(2).normal(size=(50, len(model.input_names)))
        assert (reloaded.scaler, reloaded.score_columns) == (
            model.scaler,
            model.score_columns,
        )
        assert np.array_equal(reloaded.margins(inputs), model.margins(inputs))


@pytest.mark.parametrize(
    "table, model, change, problem",
    [
        ("tree_nodes", "bdt_shallow", {"threshold": None}, "lacks its threshold"),
        ("tree_nodes", "bdt_shallow", {"yes_node": 0}, "another parent"),
        ("tree_nodes", "bdt_shallow", {"node_no": 77}, "node 0 .* is missing"),
        ("tree_nodes", "bdt_shallow", {"feature": "ptj9"}, "no input"),
        (
            "tree_nodes",
            "bdt_shallow",
            {"leaf_value": None},
            "neither a feature nor a leaf value",
        ),
        (
            "stored_models",
            "bdt_shallow",
            {"class_names": ["Signal", "a", "b"]},
            "names 3 classes",
        ),
        (
            "stored_models",
            "net_linear",
            {"class_names": ["Signal", "a", "b"]},
            "3 classes",
        ),
        ("stored_models", "net_linear", {"scales": [1.0]}, "doesn't match"),
        ("stored_models", "net_linear", {"scales": [0.0] * 30}, "isn't finite"),
        (
            "stored_models",
            "net_linear",
            {"layers": [{"weights": [[1.0]], "bias": [0.0]}]},
            "layer 0 doesn't fit",
        ),
        ("stored_models", "net_linear", {"kind": "forest"}, "unknown"),
    ],
)
def test_malformed_model_raises_model_error(
    spark, tiny, tmp_path, table, model, change, problem
):
    records = [record | change for record in read_records(f"{tiny}/{table}.parquet")]
    with pytest.raises(ModelError, match=problem):
        load_model(spark, make_data_dir(tmp_path, tiny, **{table: records}), model)


@pytest.mark.parametrize("model", [None, "bdt_absent"])
def test_missing_model_raises_model_error(spark, tiny, model):
    with pytest.raises(ModelError, match="no model"):
        load_model(spark, tiny, model)
