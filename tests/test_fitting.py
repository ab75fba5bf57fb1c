from sigsieve.config import DEFAULT_CONFIG
from sigsieve.operators.scaling import Scaler
from sigsieve.plans.fitting import open_training_snapshots
from sigsieve.sources.datasets import Dataset
from sigsieve.sources.runs import RunFolder
from sigsieve.sources.tables import create_literal_table
from tests.helpers import INF, NAN

SCHEMA = "row_id bigint, label int, split string, weight double, features array<double>"


def get_snapshots(run, feature_value):
    rows = [
        (1, 0, "train", 1.0, [0.5, feature_value]),
        (2, 1, "test", 1.0, [-2.0, 3.0]),
    ]
    dataset = Dataset(
        create_literal_table(run.spark, rows, SCHEMA).repartition(2),
        Scaler.identity("ab"),
    )
    return open_training_snapshots(run, dataset, DEFAULT_CONFIG, "boosted", [])


def test_snapshot_lookup_treats_null_and_non_finite_features_as_equal(spark, out):
    run = RunFolder.create(spark, out)
    for value in (None, 1.0):
        get_snapshots(run, value).save(0, {"is_gap": value is None})
    values = None, NAN, INF, -INF, 1.0, 1.001, 1e300
    actual = [
        [bool(snapshot["is_gap"]) for snapshot in get_snapshots(run, value)]
        for value in values
    ]
    assert actual == [[True]] * 4 + [[False], [], []]


def test_snapshot_lookup_hashes_features_without_interpreted_aggregate(
    spark, out, monkeypatch, capsys
):
    run = RunFolder.create(spark, out)
    dataframe_cls = type(spark.range(0))
    original_first = dataframe_cls.first
    monkeypatch.setattr(
        dataframe_cls, "first", lambda df: df.explain(True) or original_first(df)
    )
    get_snapshots(run, 1.0)
    plan = capsys.readouterr().out
    assert "xxhash64" in plan and "aggregate(features" not in plan
