from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from sigsieve.config import ConfigError
from sigsieve.models.arrays import softmax
from sigsieve.models.classifier import ModelError
from sigsieve.operators.application import with_scores
from sigsieve.plans import application
from sigsieve.sources import files
from sigsieve.sources.model_store import load_model
from sigsieve.sources.tables import read_table
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    make_data_dir,
    get_single_run_dir,
    plan_of,
    read_records,
    write_table,
)


@pytest.fixture
def data_dir(tiny, tmp_path):
    return make_data_dir(
        tmp_path / "data",
        tiny,
        collisions=awkward.collisions(),
        ntuple_files=awkward.ntuple_files(),
    )


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*.parquet"))


def test_scoring_preserves_input_columns_and_reports_skipped_trees(
    spark, data_dir, out
):
    application.apply_boosted_model(spark, data_dir, out)
    collisions = read_table(spark, data_dir, "collisions")
    run_dir = get_single_run_dir(out, "applications")
    scored_df = spark.read.parquet(f"{run_dir}/scored_collisions.parquet")
    assert scored_df.columns == [
        *collisions.columns,
        *load_model(spark, data_dir, "bdt_main").score_columns,
        "tree",
    ]
    assert scored_df.select(*collisions.columns).exceptAll(collisions).isEmpty()
    status = {
        (r["file_id"], r["tree_name"]): r["status"]
        for r in read_records(f"{run_dir}/tree_status.parquet")
    }
    assert [status[0, "Unfilled"], status[2, "Nominal"]] == ["empty", "already_scored"]
    assert status[3, "Nominal"] == "unreadable"
    assert read_records(f"{out}/problem_files.parquet") == [{"file_path": "/é.root"}]


def test_scores_only_the_requested_tree(spark, data_dir):
    rows = application.apply_boosted_model(
        spark, data_dir, tree="JetScale_up"
    ).collect()
    assert {row.tree_name for row in rows} == {"JetScale_up"}


def test_rescoring_does_not_overwrite_columns_or_files(spark, data_dir, out):
    model = load_model(spark, data_dir, "bdt_main")
    with pytest.raises(ConfigError, match="already have the columns"):
        with_scores(
            with_scores(read_table(spark, data_dir, "collisions"), model), model
        )
    application.apply_boosted_model(spark, data_dir, out)
    original_files = {path: path.read_bytes() for path in list_data_files(out)}
    application.apply_boosted_model(spark, data_dir, out)
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert (
        read_records(f"{out}/problem_files.parquet") == [{"file_path": "/é.root"}] * 2
    )


def test_error_names_the_missing_input_column(spark, tiny, tmp_path):
    read_table(spark, tiny, "collisions").drop("amt2").write.parquet(
        str(tmp_path / "collisions.parquet")
    )
    for name in ("stored_models", "tree_nodes"):
        write_table(tmp_path, name, read_records(f"{tiny}/{name}.parquet"))
    with pytest.raises(ConfigError, match="lack these columns: amt2"):
        application.apply_boosted_model(spark, str(tmp_path))


def test_reads_csv_file_lists_and_writes_each_event_once(
    spark, data_dir, tmp_path, out
):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists/one.csv").write_text(
        "/a.root,/a.root,/nowhere.root\r\n/h.root\r\n"
    )
    (tmp_path / "lists/two.csv").write_text('"/a.root"')
    entries = application.apply_listed_files(
        spark, data_dir, out, csv_path=str(tmp_path / "lists")
    )
    expected_ids = sorted(
        r["row_id"]
        for r in awkward.collisions()
        if (r["file_id"], r["tree_name"]) == (0, "Nominal")
    )
    scored = ("/a.root", "scored", len(expected_ids))
    assert_rows_equal(
        entries.select("file_path", "status", "n_scored"),
        [scored, scored, ("/nowhere.root", "unknown", 0)],
    )
    output_rows = read_records(
        get_single_run_dir(out, "applications") / "scored_collisions.parquet"
    )
    assert sorted(row["row_id"] for row in output_rows) == expected_ids


def test_rejects_constant_inputs_the_model_does_not_use(spark, tiny):
    with pytest.raises(ConfigError, match="no inputs named b1_quantile"):
        application.apply_with_constant_inputs(
            spark, tiny, "bdt_untagged", ["b1_quantile"]
        )


def test_crash_before_commit_does_not_lose_or_duplicate_rows(
    spark, tiny, out, monkeypatch
):
    expected = application.apply_in_instalments(spark, tiny, n_instalments=1).collect()
    partial = application.apply_in_instalments(
        spark, tiny, out, n_instalments=3, stop_after=1
    ).collect()
    assert 0 < len(partial) < len(expected)
    committed_files = list_data_files(out)

    def failing_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(files, "write_bytes", failing_write)
        application.apply_in_instalments(spark, tiny, out, n_instalments=2)
    assert list_data_files(out) > committed_files

    assert_rows_equal(
        application.apply_in_instalments(spark, tiny, out, n_instalments=2), expected
    )
    files_after_resume = list_data_files(out)
    assert_rows_equal(application.apply_in_instalments(spark, tiny, out), expected)
    assert list_data_files(out) == files_after_resume > committed_files


def test_score_merge_is_order_independent_and_backfills_repaired_files(
    spark, data_dir, out
):
    forward_df = application.apply_in_turn(
        spark, data_dir, ["bdt_main", "net_linear"], out
    )
    reversed_df = application.apply_in_turn(spark, data_dir, ["net_linear", "bdt_main"])
    assert_rows_equal(
        forward_df, forward_df.limit(0).unionByName(reversed_df).collect()
    )
    original_files = list_data_files(out)
    application.apply_in_turn(spark, data_dir, ["bdt_main"], out)
    assert list_data_files(out) == original_files

    write_table(
        Path(data_dir),
        "ntuple_files",
        [file | {"damaged": False} for file in awkward.ntuple_files()],
    )
    repaired_df = application.apply_in_turn(spark, data_dir, ["bdt_main"], out)
    assert_rows_equal(
        repaired_df.filter("file_id != 3"), forward_df.filter("file_id != 3").collect()
    )
    is_scored = f"file_id = 3 AND `{awkward.MAIN_PREFIX}Signal` IS NOT NULL"
    assert (
        forward_df.filter(is_scored).isEmpty()
        and not repaired_df.filter(is_scored).isEmpty()
    )


def test_additional_model_writes_only_keys_and_scores_and_joins_without_shuffle(
    spark, data_dir, out
):
    first_df = application.apply_in_turn(
        spark, data_dir, ["bdt_main"], f"{out}/it's here"
    )
    original_files = {path: path.read_bytes() for path in list_data_files(out)}
    merged_df = application.apply_in_turn(
        spark, data_dir, ["net_linear"], f"{out}/it's here"
    )
    score_columns = load_model(spark, data_dir, "net_linear").score_columns
    new_schemas = {
        tuple(pq.read_schema(path).names)
        for path in list_data_files(out) - original_files.keys()
    }
    assert new_schemas == {
        ("row_id", *score_columns),
        ("file_id", "tree_name", "column_name"),
    }
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert (
        merged_df.columns == first_df.columns + score_columns
        and merged_df.count() == len(awkward.collisions())
    )
    assert plan_of(merged_df).count("SortMergeJoin") == 2 and "Exchange" not in plan_of(
        merged_df
    )
    assert not any(
        table.name.startswith("sigsieve") for table in spark.catalog.listTables()
    )


def test_accepts_custom_predictor_function(spark, tiny):
    stored_predictor = load_model(spark, tiny, "net_linear").predictor
    shifted_df = application.apply_custom_model(
        spark, tiny, predictor=lambda inputs: stored_predictor(inputs) + 1000
    )
    assert_rows_equal(shifted_df, application.apply_custom_model(spark, tiny).collect())
    with pytest.raises(ModelError, match="5 classes"):
        application.apply_custom_model(
            spark, tiny, predictor=lambda inputs: inputs[:, :4]
        )


def test_random_inputs_are_scored_without_scaling(spark, tiny):
    rows = application.score_random_inputs(spark, tiny).collect()
    inputs = np.array([row.inputs for row in rows])
    assert (
        inputs.shape == (100, 35)
        and 20 <= inputs.min() < 22
        and 498 < inputs.max() < 500
    )
    margins = load_model(spark, tiny, "bdt_main").margins(inputs)
    assert np.array([row.probs for row in rows]) == pytest.approx(softmax(margins))
    assert rows == application.score_random_inputs(spark, tiny).collect()
    assert rows != application.score_random_inputs(spark, tiny, seed=1).collect()
