from dataclasses import replace

import numpy as np
import pytest
from pyspark import StorageLevel

from sigsieve.config import NetSettings
from sigsieve.learning import shards
from sigsieve.models.arrays import log_softmax
from sigsieve.operators.score_shapes import score_distances, score_profile
from sigsieve.sources.tables import create_literal_table

SCHEMA = "row_id bigint, features array<double>, label int, split string, weight double"
MANY_SHARDS = (1, 300)
FAST_SETTINGS = NetSettings(epochs=6, batch_size=10, learning_rate=0.02)
MULTI_WORKER_SETTINGS = replace(FAST_SETTINGS, workers=3, batches_per_sync=15)

_rng = np.random.default_rng(6)
LABELS = _rng.choice(3, 1200, p=[0.08, 0.46, 0.46])
FEATURES = 1.5 * np.eye(3)[LABELS] + _rng.normal(size=(1200, 3))
IS_TEST = np.arange(1200) % 4 == 0


@pytest.fixture(scope="module")
def events(spark):
    """Build an imbalanced dataset in which the rare signal events have 10x the background weight."""
    splits = np.where(IS_TEST, "test", "train")
    weights = np.where(LABELS == 0, 10.0, 1.0)
    rows = zip(
        range(1200),
        FEATURES.tolist(),
        LABELS.tolist(),
        splits.tolist(),
        weights.tolist(),
    )
    return create_literal_table(spark, rows, SCHEMA)


def mean_loss(net, row_mask):
    return -log_softmax(net(FEATURES))[np.arange(1200), LABELS][row_mask].mean()


@pytest.mark.parametrize("fold", ["int(id >= 45000)", "int(id % 14 >= 9)"])
def test_cached_blocks_are_size_limited_and_preserve_all_fold_rows_in_order(
    spark, fold
):
    df = spark.range(70_000, numPartitions=1).selectExpr(
        "array(id, -id) AS features", f"{fold} AS fold", "id AS key"
    )
    with shards.cached_blocks(df, StorageLevel.DISK_ONLY) as cached:
        blocks = cached.collect()
    for fold_id, expected_sizes in enumerate(
        [[20_000, 20_000, 5_000], [20_000, 5_000]]
    ):
        fold_blocks = [block for block in blocks if block["fold"] == fold_id]
        assert [len(block["key"]) for block in fold_blocks] == expected_sizes
        expected_features = [
            row.features for row in df.filter(f"fold = {fold_id}").collect()
        ]
        assert (
            np.concatenate([block["features"] for block in fold_blocks]).tolist()
            == expected_features
        )
