"""Tests that streaming results match the batch operators regardless of arrival order, restarts and replays."""

import random
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from sigsieve.config import FEATURES
from sigsieve.operators import fitness, scaling, score_shapes
from sigsieve.operators.application import unprefixed_score_columns, with_scores
from sigsieve.operators.events import filter_valid_scores
from sigsieve.plans import watching
from sigsieve.sources.commits import KeyedTable
from sigsieve.sources.events import read_events
from sigsieve.sources.model_store import load_model
from sigsieve.sources.tables import read_table
from sigsieve.streaming import monitors
from sigsieve.streaming.arrivals import Arrivals
from tests import awkward
from tests.helpers import assert_rows_equal, make_data_dir, write_table


@pytest.fixture(scope="module")
def data_dir(tiny, tmp_path_factory):
    return make_data_dir(
        tmp_path_factory.mktemp("awkward"),
        tiny,
        **{factory.__name__: factory() for factory in awkward.TABLES},
    )


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def write_input_batch(inbox, table, records):
    write_table(
        Path(inbox), table, records, f"delivery-{len(list(Path(inbox).glob('*')))}"
    )


def stream_shuffled_batches(inbox, table_factory, run_stream, n_batches=2):
    records = table_factory()
    random.Random(8).shuffle(records)
    for batch_no in range(n_batches):
        write_input_batch(inbox, table_factory.__name__, records[batch_no::n_batches])
        run_stream()
    return run_stream()


def test_streamed_events_are_scored_exactly_once(spark, data_dir, inbox, out):
    run_stream = partial(watching.watch_and_score, spark, data_dir, inbox, out)
    actual_df = stream_shuffled_batches(inbox, awkward.collisions, run_stream)
    model = load_model(spark, data_dir, "bdt_main")
    scored_df = with_scores(read_table(spark, data_dir, "collisions"), model)
    assert_rows_equal(
        actual_df,
        scored_df.select(
            "row_id", "tree_name", *unprefixed_score_columns(model)
        ).collect(),
    )


def test_streaming_scaler_statistics_match_batch(spark, data_dir, inbox, out):
    run_stream = partial(watching.watch_scaler_statistics, spark, data_dir, inbox, out)
    actual_df = stream_shuffled_batches(inbox, awkward.collisions, run_stream)
    events = read_events(spark, data_dir).withColumn(
        "scope", expr("explode(array('all', string(label)))")
    )
    moments = scaling.feature_moments(events, FEATURES, ["scope"])
    assert_rows_equal(
        actual_df, scaling.build_scaler_table(moments, FEATURES, ["scope"]).collect()
    )


def test_batch_replay_after_crash_is_idempotent(
    spark, data_dir, inbox, out, monkeypatch
):
    records = awkward.scored_events()
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped")

    write_input_batch(inbox, "scored_events", records[::2])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(KeyedTable, "upsert", upsert_then_crash)
        watching.watch_score_histograms(spark, inbox, out)
    write_input_batch(inbox, "scored_events", records[1::2])

    keys = ["run_name", "split", "side"]
    profile = score_shapes.score_profile(
        filter_valid_scores(read_table(spark, data_dir, "scored_events"))
    )
    expected_df = score_shapes.rebin(profile, keys, score_shapes.flow_percent_bin(20))
    expected_df = expected_df.select(
        *keys, "bin", "n_events", *score_shapes.expected_yields()
    )
    assert_rows_equal(
        watching.watch_score_histograms(spark, inbox, out), expected_df.collect()
    )


def test_streaming_fitness_matches_batch(spark, data_dir, inbox, out):
    run_stream = partial(watching.watch_fitness, spark, data_dir, inbox, out)
    actual_df = stream_shuffled_batches(inbox, awkward.log_lines, run_stream, 3)
    members = read_table(spark, data_dir, "search_members")
    lines = read_table(spark, data_dir, "log_lines")
    expected_df = fitness.get_evaluated_members(members, lines)
    assert_rows_equal(
        actual_df, expected_df.select("member_id", "results_path", "fitness").collect()
    )


def test_late_log_lines_insert_update_and_delete_member_fitness(
    spark, data_dir, inbox, out
):
    def ingest_line(path, line_no, text):
        line = {
            "file_path": path,
            "line_no": line_no,
            "line_text": text,
            "logged_at": awkward.FIXED_TIMESTAMP,
        }
        write_input_batch(inbox, "log_lines", [line])
        return [
            tuple(row)
            for row in watching.watch_fitness(spark, data_dir, inbox, out).collect()
        ]

    assert ingest_line("a/results.txt", 3, "significance Wh_100_0: 2") == []
    assert ingest_line("0.out", 9, "Done, output saved to a") == [
        (0, "a/results.txt", 200.0)
    ]
    assert ingest_line("a/results.txt", 1, "PValue signal KS: 0.1") == [
        (0, "a/results.txt", 0.0)
    ]
    assert ingest_line("0.out", 2, "Done, output saved to b") == []
    assert ingest_line("b/results.txt", 1, None) == [(0, "b/results.txt", 0.0)]


@pytest.mark.parametrize("table", ["loss_history", "log_lines"])
def test_late_rows_for_distant_keys_update_state_only_for_those_keys(
    spark, data_dir, inbox, out, table
):
    members = read_table(spark, data_dir, "search_members")
    start_query = (
        monitors.follow_losses
        if table == "loss_history"
        else partial(monitors.follow_fitness, members=members)
    )

    def ingest_and_count_state_rows(keys):
        defaults = {"step_no": 0, "line_no": 1, "logged_at": awkward.FIXED_TIMESTAMP}
        write_input_batch(
            inbox,
            table,
            [
                defaults | {"training_id": key, "file_path": f"{key}/results.txt"}
                for key in keys
            ],
        )
        query = start_query(spark, Arrivals(inbox), out)
        query.awaitTermination()
        (state_metrics,) = query.lastProgress.stateOperators
        return state_metrics.numRowsUpdated, state_metrics.numRowsTotal

    assert ingest_and_count_state_rows(range(1_000)) == (1_000, 1_000)
    assert ingest_and_count_state_rows([0, 999]) == (2, 1_000)
