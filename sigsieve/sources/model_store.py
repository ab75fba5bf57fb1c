"""Save and load models as two tables: `stored_models` (scalers, class names and network layers) and `tree_nodes`.

Data folders (many models) and run folders (one model) share this format, so either can be read here. The run folder
of a user-defined model also contains its source code, function name and parameters.
"""

from __future__ import annotations

import io
import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from sigsieve.functions.names import score_prefix
from sigsieve.models.arrays import n_margins
from sigsieve.models.classifier import Classifier, ModelMetadata, ModelError
from sigsieve.models.custom import UserModel
from sigsieve.models.nets import Net
from sigsieve.models.trees import LEAF, NODE, Forest, Tree
from sigsieve.operators.scaling import Scaler
from sigsieve.runtime import collect_bounded, run_concurrently
from sigsieve.sources import files
from sigsieve.sources.tables import SCHEMAS, read_table, table_path, write_records

# Models are sent to every executor, so size limits are enforced on load.
MAX_MODELS = 1_000
MAX_TREE_NODES = 2_000_000
MAX_INPUTS = 10_000

_EARLIER_MODEL = "earlier_model"
_SOURCE = "model.py"
_FUNCTION = "function.txt"
_PARAMETERS = "parameters.npz"
_SCALER_SCHEMA = "feature_no int, feature string, mean double, scale double"


def list_models(spark: SparkSession, folder: str) -> list[ModelMetadata]:
    """Return the name, kind and column prefix of each model in a folder, without loading trees or layers."""
    models_df = read_table(spark, folder, "stored_models").select(
        "model_name", "kind", "run_dir"
    )
    rows = collect_bounded(models_df, MAX_MODELS, "models")
    return [
        ModelMetadata(name, kind, score_prefix(run_dir, kind))
        for name, kind, run_dir in rows
    ]


def load_models(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> list[Classifier]:
    """Load the named models in the given order, or all models sorted by name. Raises `ModelError` if one is malformed."""
    name_filter = lit(True) if names is None else col("model_name").isin(list(names))
    records, nodes = run_concurrently(
        spark,
        lambda: collect_bounded(
            read_table(spark, folder, "stored_models").filter(name_filter),
            MAX_MODELS,
            "models",
        ),
        lambda: collect_bounded(
            read_table(spark, folder, "tree_nodes").filter(name_filter),
            MAX_TREE_NODES,
            "tree nodes",
        ),
    )
    nodes_by_model = defaultdict(list)
    for node in nodes:
        nodes_by_model[node.model_name].append(node.asDict())
    user_model_loader = partial(_load_user_model, spark, folder)
    models = {
        record.model_name: _build_classifier(
            record.asDict(), nodes_by_model[record.model_name], user_model_loader
        )
        for record in records
    }
    unknown = [name for name in names or () if name not in models]
    if unknown:
        raise ModelError(f"{folder} holds no model named {', '.join(unknown)}")
    return [models[name] for name in names or sorted(models)]


def load_model(spark: SparkSession, data_dir: str, model: str | None) -> Classifier:
    """Load a model by name from the data folder, or by the path of its run folder."""
    if not model:
        raise ModelError("no model was given")
    if "/" not in model:
        return load_models(spark, data_dir, [model])[0]
    require_parts(
        spark, model, "stored_models.parquet", "tree_nodes.parquet", "scaler.parquet"
    )
    models = load_models(spark, model)
    if len(models) != 1:
        raise ModelError(f"{model} is no run folder: it holds {len(models)} models")
    earlier_path = f"{model}/{_EARLIER_MODEL}"
    return (
        replace(models[0], earlier=load_model(spark, data_dir, earlier_path))
        if files.exists(spark, earlier_path)
        else models[0]
    )


def require_parts(spark: SparkSession, folder: str, *artifacts: str) -> None:
    missing = [
        artifact
        for artifact in artifacts
        if not files.exists(spark, f"{folder}/{artifact}")
    ]
    _check(not missing, f"the run folder {folder} lacks {', '.join(missing)}")


def read_parameters(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the named arrays from a NumPy `.npz` file."""
    return dict(np.load(io.BytesIO(files.read_bytes(spark, path))))


def _load_user_model(spark: SparkSession, folder: str) -> UserModel:
    require_parts(spark, folder, _SOURCE, _FUNCTION, _PARAMETERS)
    source, function_name = (
        files.read_text(spark, f"{folder}/{filename}")
        for filename in (_SOURCE, _FUNCTION)
    )
    return UserModel(
        source, function_name, read_parameters(spark, f"{folder}/{_PARAMETERS}")
    )


def _save_user_model(spark: SparkSession, folder: str, model: UserModel) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **model.parameters)
    files.write_bytes(spark, f"{folder}/{_PARAMETERS}", buffer.getvalue())
    files.write_text(spark, f"{folder}/{_SOURCE}", model.source)
    files.write_text(spark, f"{folder}/{_FUNCTION}", model.function)


def load_model_scaler(spark: SparkSession, data_dir: str, model: str) -> Scaler:
    """Load only a model's scaler. `model` is a name or a run folder path, as in `load_model`."""
    if "/" in model:
        return load_scaler(spark, model)
    record = (
        read_table(spark, data_dir, "stored_models")
        .filter(col("model_name") == model)
        .drop("layers")
        .first()
    )
    if record is None:
        raise ModelError(f"{data_dir} holds no model named {model}")
    return _build_scaler(record.asDict())


def _build_scaler(record: dict) -> Scaler:
    scaler = Scaler(
        tuple(record["input_names"]), tuple(record["means"]), tuple(record["scales"])
    )
    _check(
        len(scaler.names) == len(scaler.means) == len(scaler.scales),
        "the scaler doesn't match the inputs",
    )
    _check(
        all(map(_is_finite, scaler.means + scaler.scales)) and all(scaler.scales),
        "the scaler isn't finite",
    )
    _check(None not in scaler.names, "an input has no name")
    return scaler


def _build_classifier(
    record: dict, nodes: list[dict], user_model_loader: Callable[[], UserModel]
) -> Classifier:
    try:
        scaler = _build_scaler(record)
        class_names = tuple(record["class_names"])
        _check(None not in class_names, "a class has no name")
        _check(
            record["kind"] in (Forest.kind, Net.kind, UserModel.kind),
            f"its kind {record['kind']!r} is unknown",
        )
        if record["kind"] == Forest.kind:
            predictor = _build_forest(nodes, scaler.names, len(class_names))
        elif record["kind"] == Net.kind:
            predictor = _build_net(record["layers"], len(scaler.names))
        else:
            predictor = user_model_loader()
    except ValueError as error:
        raise ModelError(
            f"model {record['model_name']!r} is malformed: {error}"
        ) from error
    return Classifier(
        record["model_name"], record["run_dir"], scaler, class_names, predictor
    )


def _check(condition: object, message: str) -> None:
    if not condition:
        raise ModelError(message)


def _is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def _build_net(records: Sequence, n_inputs: int) -> Net:
    _check(records and None not in records, "it lacks layers")
    layers = [
        (np.array(layer["weights"], np.float64), np.array(layer["bias"], np.float64))
        for layer in records
    ]
    for layer_no, (weights, bias) in enumerate(layers):
        _check(
            bias.ndim == 1 and weights.shape == (len(bias), n_inputs),
            f"layer {layer_no} doesn't fit its input",
        )
        _check(
            np.isfinite(weights).all() and np.isfinite(bias).all(),
            f"layer {layer_no} isn't finite",
        )
        n_inputs = len(bias)
    return Net.from_layers(layers)


def _build_forest(
    nodes: list[dict], input_names: Sequence[str], n_classes: int
) -> Forest:
    nodes_by_tree = defaultdict(dict)
    for node in nodes:
        nodes_by_tree[node["round_no"], node["class_no"]][node["node_no"]] = node
    classes = {class_no for _, class_no in nodes_by_tree}
    _check(
        classes in (set(range(n_classes)), set(range(n_margins(n_classes)))),
        f"it names {n_classes} classes but has trees for classes {sorted(classes)}",
    )
    input_indices = {name: index for index, name in enumerate(input_names)}
    return Forest(
        tuple(
            _tree(*key, nodes_by_tree[key], input_indices)
            for key in sorted(nodes_by_tree)
        ),
        len(classes),
    )


def _tree(
    round_no: int,
    class_no: int,
    nodes_by_id: dict[int, dict],
    input_indices: dict[str, int],
) -> Tree:
    """Build a tree by breadth-first traversal from the root, assigning consecutive node indices."""
    queue, node_indices, rows = [0], {0: 0}, []
    for node_id in queue:
        node_label = f"node {node_id} of round {round_no}, class {class_no}"
        node = nodes_by_id.get(node_id)
        _check(node, f"{node_label} is missing")
        if node["feature"] is None:
            _check(
                _is_finite(node["leaf_value"]),
                f"{node_label} has neither a feature nor a leaf value",
            )
            rows.append((LEAF, 0.0, 0, 0, 0, node["leaf_value"], 0.0, node["cover"]))
            continue
        children = [node["yes_node"], node["no_node"], node["missing_node"]]
        _check(
            node["feature"] in input_indices,
            f"{node_label} splits on {node['feature']!r}, which is no input",
        )
        _check(
            node["threshold"] is not None and None not in children,
            f"{node_label} lacks its threshold or a branch",
        )
        _check(
            node_indices.keys().isdisjoint(children),
            f"{node_label} leads to a node that has another parent",
        )
        for child in dict.fromkeys(children):
            node_indices[child] = len(queue)
            queue.append(child)
        gain = math.nan if node["gain"] is None else node["gain"]
        child_indices = [node_indices[child] for child in children]
        rows.append(
            (
                input_indices[node["feature"]],
                node["threshold"],
                *child_indices,
                0.0,
                gain,
                node["cover"],
            )
        )
    return Tree(round_no, class_no, np.array(rows, NODE))


def save_model(spark: SparkSession, folder: str, model: Classifier) -> None:
    """Save a boosted tree model, neural network or `UserModel`, with its scaler, as the only model in `folder`."""
    layers = model.predictor.layers if model.kind == Net.kind else []
    record = {
        "model_name": model.name,
        "kind": model.kind,
        "run_dir": model.run_dir,
        "input_names": model.input_names,
        "means": model.scaler.means,
        "scales": model.scaler.scales,
        "class_names": model.class_names,
        "layers": [
            {"weights": weights.tolist(), "bias": bias.tolist()}
            for weights, bias in layers
        ],
    }
    trees = model.predictor.trees if model.kind == Forest.kind else ()
    nodes = [node for tree in trees for node in _node_records(model, tree)]
    write_records(spark, table_path(folder, "tree_nodes"), nodes, SCHEMAS["tree_nodes"])
    write_records(
        spark, table_path(folder, "stored_models"), [record], SCHEMAS["stored_models"]
    )
    save_scaler(spark, folder, model.scaler)
    if isinstance(model.predictor, UserModel):
        _save_user_model(spark, folder, model.predictor)
    if model.earlier:
        save_model(spark, f"{folder}/{_EARLIER_MODEL}", model.earlier)


def _node_records(model: Classifier, tree: Tree) -> list[dict]:
    records = []
    for node_no, (
        feature,
        threshold,
        yes_node,
        no_node,
        missing_node,
        value,
        gain,
        cover,
    ) in enumerate(tree.nodes.tolist()):
        record = {
            "model_name": model.name,
            "round_no": tree.round_no,
            "class_no": tree.class_no,
            "node_no": node_no,
        }
        if feature == LEAF:
            record.update(leaf_value=value, cover=cover)
        else:
            record.update(
                feature=model.input_names[feature],
                threshold=threshold,
                gain=gain,
                cover=cover,
            )
            record.update(yes_node=yes_node, no_node=no_node, missing_node=missing_node)
        records.append(record)
    return records


def save_scaler(spark: SparkSession, folder: str, scaler: Scaler) -> None:
    records = [
        {"feature_no": feature_no, "feature": name, "mean": mean, "scale": scale}
        for feature_no, (name, mean, scale) in enumerate(
            zip(scaler.names, scaler.means, scaler.scales)
        )
    ]
    write_records(spark, table_path(folder, "scaler"), records, _SCALER_SCHEMA)


def load_scaler(spark: SparkSession, folder: str) -> Scaler:
    scaler_df = spark.read.schema(_SCALER_SCHEMA).parquet(table_path(folder, "scaler"))
    _, names, means, scales = zip(
        *sorted(collect_bounded(scaler_df, MAX_INPUTS, "features"))
    )
    return Scaler(names, means, scales)
