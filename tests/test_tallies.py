import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sigsieve.operators import roc, tallies
from sigsieve.sources.tables import create_literal_table
from tests.helpers import INF, NAN, assert_rows_equal, pairwise_auc, plan_of


def test_auc_is_exact_on_large_input_without_shuffling_by_value(spark):
    scored_df = spark.range(300_000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS run",
        "int(id % 3) AS label",
        "array(rand(1) * IF(id % 3 = 0, 1, 0.8D), round(rand(2), 2), 0.2D + 1e-7 * rand(3)) AS probs",
    )
    auc_df = roc.roc_areas(scored_df, ["run"])
    expected = {}
    assert not re.search(r"hashpartitioning\([^)]*value", plan_of(auc_df))
    for run, events in scored_df.toPandas().fillna({"run": 0}).groupby("run"):
        for class_no, values in enumerate(np.stack(events.probs).T):
            ranks = pd.Series(values).rank()[events.label.to_numpy() == class_no]
            u_statistic = ranks.sum() - len(ranks) * (len(ranks) + 1) / 2
            expected[run or None, class_no] = u_statistic / (
                len(ranks) * (len(values) - len(ranks))
            )
    assert {(row.run, row.class_no): row.auc for row in auc_df.collect()} == expected


def test_auc_ranks_special_values_in_spark_sort_order_and_ignores_unlabelled_events(
    spark,
):
    values = [None, -INF, -2.0, -1e-300, -0.0, 0.0, 0.5, INF, NAN, -NAN]
    ranks = [0, 1, 2, 3, 4, 4, 5, 6, 7, 7]
    indices, labels = (
        np.random.default_rng(0).integers([[10], [2]], size=(2, 90)).tolist()
    )
    rows = [(label, [values[i]]) for label, i in zip(labels, indices)] + [
        (None, [0.5]),
        (0, None),
        (1, []),
    ]
    auc_df = roc.roc_areas(
        create_literal_table(spark, rows, "label int, probs array<double>").repartition(
            3
        ),
        [],
    )
    expected_auc = pairwise_auc(
        [label == 0 for label in labels], [ranks[i] for i in indices]
    )
    assert_rows_equal(
        auc_df, [(0, labels.count(0), labels.count(1), expected_auc)], tolerance=1e-12
    )


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_rebatching_limits_batch_size_without_splitting_buckets(
    monkeypatch, batch_rows
):
    monkeypatch.setattr(tallies, "TALLIES_AT_ONCE", 3)
    packed_table = pa.table(
        {"bucket": [0, 0, 1, 1, 2, 2, 2, 2, 2, 3, 4, 5, 6], "pack": [bytes(40)] * 13}
    )
    batches = [
        batch["bucket"].to_pylist()
        for batch in tallies._rebatch_by_bucket(packed_table.to_batches(batch_rows))
    ]
    assert batches == [[0, 0, 1, 1], [2] * 5, [3, 4, 5], [6]]
