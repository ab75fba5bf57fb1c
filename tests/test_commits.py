import random

import pytest
from pyspark.sql.functions import col

from sigsieve.sources.commits import CommitLog, KeyedTable
from sigsieve.sources.tables import create_literal_table


def test_read_ignores_incomplete_commits(spark, out):
    commit_log = CommitLog(spark, out)
    commit_log.append(spark.range(2))
    with pytest.raises(InterruptedError), commit_log.commit() as commit_dir:
        spark.range(100).write.parquet(commit_dir)
        raise InterruptedError
    commit_log.append(spark.range(2, 3))
    assert sorted(row.id for row in commit_log.read("id bigint").collect()) == [0, 1, 2]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, out):
    schema, rng, expected = "key int, value string", random.Random(9), {}
    table = KeyedTable(spark, out, schema, ["key"], snapshot_every=3)
    assert table.read().isEmpty()
    for _ in range(8):
        changes = {
            key: rng.choice(["a", "b", None, "remove"])
            for key in rng.sample(range(6), 3)
        }
        table.upsert(
            create_literal_table(spark, changes.items(), schema),
            removed=col("value").eqNullSafe("remove"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value != "remove"
        }
        assert dict(table.read().collect()) == expected
        assert len(table.log.folders()) <= 3
