"""Tests for scoring directories with mixed schemas, existing scores or corrupt files. All corruption is synthetic."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sigsieve.config import ConfigError
from sigsieve.models.arrays import softmax
from sigsieve.operators import application as scoring
from sigsieve.plans import application, preparation
from sigsieve.sources.model_store import load_model
from sigsieve.sources.tables import read_table
from tests.awkward import MAIN_PREFIX
from tests.helpers import (
    NAN,
    assert_rows_equal,
    make_event,
    make_data_dir,
    get_single_run_dir,
    plan_of,
    read_records,
)

NET_PREFIX = "NN_22_03_31_918406"


def write_data_file(
    path: Path, records: list[dict] | pa.Table, *extra_columns: str
) -> Path:
    """Write `records` to a Parquet file, appending each of `extra_columns` with the constant value 0.5."""
    table = pa.Table.from_pylist(records) if isinstance(records, list) else records
    for name in extra_columns:
        table = table.append_column(name, pa.array([0.5] * len(table), pa.float32()))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)
    return path


def truncate_file(path: Path) -> None:
    path.write_bytes(path.read_bytes()[:-20])


def make_mixed_schema_data_dir(
    data_dir: Path, tiny: str, prefix: str, file_names: str
) -> str:
    """Create a data directory whose four event files have mixed schemas.

    File 0 has the base schema, file 1 adds another model's score column, file 2 adds both that
    column and a `prefix` score column, and file 3 is truncated.
    """
    extra_columns = [(), ("earlier",), ("earlier", f"{prefix}Signal"), ()]
    for i, name in enumerate(file_names):
        path = write_data_file(
            data_dir / f"collisions.parquet/{name}.parquet",
            [make_event(i, file_id=i)],
            *extra_columns[i],
        )
    truncate_file(path)
    trees = [{"tree_name": "Nominal", "added_branches": ["none of these"]}]
    listing = [
        {"file_id": i, "file_path": f"/{i}.root", "damaged": False, "trees": trees}
        for i in range(4)
    ]
    write_data_file(data_dir / "ntuple_files.parquet", listing)
    for name in ("stored_models", "tree_nodes"):
        (data_dir / f"{name}.parquet").symlink_to(f"{tiny}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("file_names", ["abcd", "dcba"])
@pytest.mark.parametrize(
    ("job", "prefix"),
    [("apply_boosted_model", MAIN_PREFIX), ("apply_net_model", NET_PREFIX)],
)
def test_preserves_existing_columns_skips_scored_trees_and_logs_corrupt_files(
    spark, tiny, tmp_path, out, job, prefix, file_names
):
    getattr(application, job)(
        spark, make_mixed_schema_data_dir(tmp_path, tiny, prefix, file_names), out
    )
    run_dir = get_single_run_dir(out, "applications")
    output_rows = read_records(run_dir / "scored_collisions.parquet")
    assert sorted((row["file_id"], row["earlier"]) for row in output_rows) == [
        (0, None),
        (1, 0.5),
    ]
    assert all(row[f"{prefix}Signal"] not in (None, 0.5) for row in output_rows)
    assert {
        row["file_id"]: row["status"]
        for row in read_records(run_dir / "tree_status.parquet")
    }[2] == "already_scored"
    assert [
        Path(row["file_path"]).stem
        for row in read_records(f"{out}/problem_files.parquet")
    ] == [file_names[3]]


@pytest.mark.parametrize("file_names", ["abcd", "dcba"])
def test_score_merge_preserves_existing_columns_and_values(
    spark, tiny, tmp_path, file_names
):
    data_dir = make_mixed_schema_data_dir(tmp_path, tiny, MAIN_PREFIX, file_names)
    rows = sorted(application.apply_in_turn(spark, data_dir, ["bdt_main"]).collect())
    assert [row.earlier for row in rows] == [None, 0.5, 0.5]
    assert [row[f"{MAIN_PREFIX}W"] is None for row in rows] == [False, False, True]
    assert rows[2][f"{MAIN_PREFIX}Signal"] == 0.5


@pytest.mark.parametrize("file_names", ["ab", "ba"])
def test_derive_delta_phis_preserves_existing_angles(
    spark, tiny, tmp_path, out, file_names
):
    records = pq.read_table(f"{tiny}/jet_events.parquet")[:2]
    events_dir = tmp_path / "jet_events.parquet"
    write_data_file(events_dir / f"{file_names[0]}.parquet", records[:1])
    write_data_file(
        events_dir / f"{file_names[1]}.parquet", records[1:], "new_phij1_2ls", "earlier"
    )
    preparation.derive_delta_phis(spark, str(tmp_path), out)
    angles = {
        row["earlier"]: row["new_phij1_2ls"]
        for row in read_records(f"{out}/jet_events.parquet")
    }
    assert angles[0.5] == 0.5 and angles[None] not in (None, 0.5)


def test_directory_scoring_derives_status_from_file_contents_only(
    spark, tiny, tmp_path, out
):
    events_dir = tmp_path / "é files"
    write_data_file(
        events_dir / "plain.parquet",
        [make_event(0, file_id=0)] * 2,
        f"{NET_PREFIX}Signal".lower(),
    )
    write_data_file(
        events_dir / "deep/gap.parquet",
        [make_event(1, file_id=0, tree_name="Up", m_t=NAN)],
    )
    write_data_file(
        events_dir / "done.parquet", [make_event(2, file_id=1)], f"old_{NET_PREFIX}"
    )
    write_data_file(
        events_dir / "lone.parquet",
        [make_event(3, file_id=2, tree_name="nominal")],
        f"{NET_PREFIX}Signal",
    )
    truncate_file(
        write_data_file(events_dir / "cut.parquet", [make_event(4, file_id=3)])
    )

    model = load_model(spark, tiny, "net_main")
    inputs = (np.full((1, 35), 200.0) - model.scaler.means) / model.scaler.scales
    expected = [
        (
            "plain",
            0,
            "Nominal",
            "scored",
            2,
            6,
            2 * softmax(model.margins(inputs))[0, 0],
        ),
        ("gap", 0, "Up", "scored", 1, 0, None),
        ("done", 1, "Nominal", "already_scored", 1, 1, None),
        ("lone", 2, "nominal", "no_nominal", 1, 1, 0.5),
        ("cut", None, None, "unreadable", 0, 0, None),
    ]
    report = application.score_event_files(spark, tiny, str(events_dir), out)
    columns = ["file_id", "tree_name", "status", "n_rows", "n_added", "sum_score"]
    actual = [
        (Path(path).stem, *rest)
        for path, *rest in report.select("file_path", *columns).collect()
    ]
    assert_rows_equal(actual, expected, 1e-6)
    application.score_event_files(spark, tiny, str(events_dir), out)
    assert (
        read_records(f"{out}/problem_files.parquet")
        == [{"file_path": f"{events_dir}/cut.parquet"}] * 2
    )


def test_trees_above_broadcast_limit_are_joined_in_ranges_with_predicate_pushdown(
    spark, tiny, monkeypatch
):
    monkeypatch.setattr(scoring, "TREES_PER_RANGE", 15)
    collisions = read_table(spark, tiny, "collisions")
    model = load_model(spark, tiny, "net_linear")
    selected_df = collisions.filter("file_id % 2 = 1")
    trees = selected_df.select(*scoring.TREE_KEY).distinct()
    for range_dfs, expected_df in (
        (list(scoring.scored_trees(collisions, model, trees)), selected_df),
        (list(scoring.with_scores_in(collisions, model, trees)), collisions),
    ):
        assert len(range_dfs) > 1
        assert_rows_equal(
            [row for df in range_dfs for row in df.select("row_id").collect()],
            expected_df.select("row_id").collect(),
        )
        for plan in map(plan_of, range_dfs):
            plan_above_scan, _, scan = plan.partition("FileScan")
            assert "Exchange" not in plan_above_scan
            assert "file_id" in scan.partition("PushedFilters")[2].partition("]")[0]


MODEL_SOURCE_TEMPLATE = "import numpy as np\n\ndef margins(parameters, inputs):\n    return {}(inputs @ parameters['weights_0'].T)\n"


def test_saved_user_model_is_self_contained_and_requires_all_artifacts(
    spark, tiny, tmp_path, out
):
    data_dir = make_data_dir(
        tmp_path / "data", tiny, collisions=[make_event(0), make_event(1, m_t=NAN)]
    )
    source_path, run_dirs = tmp_path / "mine.py", []
    for activation in ("np.tanh", "np.cos"):
        source_path.write_text(MODEL_SOURCE_TEMPLATE.format(activation))
        saved_df = application.save_user_model(
            spark, data_dir, str(source_path), output_dir=out, model="net_linear"
        )
        run_dirs.append(saved_df.first().run_dir)
    source_path.write_text("raise NotImplementedError")
    copied_dir = str(shutil.copytree(run_dirs[0], tmp_path / "copied"))

    base_model = load_model(spark, tiny, "net_linear")
    pre_activations = (
        (200.0 - np.array([base_model.scaler.means]))
        / base_model.scaler.scales
        @ base_model.predictor.layers[0][0].T
    )
    tanh_probs, cos_probs = (
        softmax(activation(pre_activations))[0].tolist()
        for activation in (np.tanh, np.cos)
    )
    scored_df = application.score_with_runs(
        spark, data_dir, [*run_dirs[::-1], copied_dir]
    )
    assert_rows_equal(
        scored_df, [(0, cos_probs, tanh_probs, tanh_probs), (1, None, None, None)]
    )

    for artifact in ("model.py", "parameters.npz", "config.json", "scaler.parquet"):
        incomplete_dir = shutil.copytree(
            copied_dir,
            tmp_path / f"without {artifact[:3]}",
            ignore=shutil.ignore_patterns(artifact),
        )
        with pytest.raises(ConfigError, match=f"lacks {artifact}"):
            application.score_with_runs(spark, data_dir, [str(incomplete_dir)])


def test_small_files_are_coalesced_into_one_task_per_core(spark, tiny, tmp_path, out):
    n_files = 100 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        write_data_file(tmp_path / f"in/{i}.parquet", [make_event(i, file_id=i)])
    result = application.score_event_files(spark, tiny, str(tmp_path / "in"), out)
    assert_rows_equal(
        result.groupBy("status", "n_rows", "n_added").count(),
        [("scored", 1, 5, n_files)],
    )
    output_files = (
        get_single_run_dir(out, "applications") / "scored_collisions.parquet"
    ).rglob("part-*.parquet")
    assert len(list(output_files)) <= spark.sparkContext.defaultParallelism + 1
