"""Tests that splitting skewed groups gives the same results as processing each group whole."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor
from sigsieve.operators.joins import lookup_join
from sigsieve.operators.ordering import (
    counter_sections,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from sigsieve.sources.tables import read_table, create_literal_table
from tests.helpers import assert_rows_equal, plan_of, write_table


@pytest.mark.parametrize("section_size", [None, 1, 7])
def test_running_aggregates_match_reference_implementation(spark, section_size):
    rng = random.Random(0)
    end_by_key = {"hot": 90, "cold": 1}
    rows = [
        (key, pos, rng.choice([None, *range(-5, 9)]))
        for key, end in end_by_key.items()
        for pos in range(-3, end)
    ]
    section = floor(col("at") / section_size) if section_size else None
    aggregates = {
        "sum": running_sum(col("x")),
        "min": running_min(col("x")),
        "max": running_max(col("x")),
    }
    actual_df = with_running_aggregates(
        create_literal_table(spark, rows, "key string, at int, x int"),
        ["key"],
        ["at"],
        section,
        aggregates,
    )

    expected = []
    for key, pos, _ in rows:
        group = [
            (other_pos, x)
            for other_key, other_pos, x in rows
            if other_key == key and x is not None
        ]
        preceding = [x for other_pos, x in group if other_pos < pos]
        total = sum(x for _, x in group)
        expected.append(
            (
                key,
                pos,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
                total,
            )
        )
    assert_rows_equal(
        actual_df.select(
            "key", "at", "sum_before", "min_before", "max_before", "sum_total"
        ),
        expected,
    )


def test_counter_sections_splits_only_wide_ranges(spark):
    counters_df = create_literal_table(spark, [(-(2**31),), (2**31 - 1,)], "n int")
    assert counter_sections(counters_df, "n") is not None
    assert counter_sections(counters_df.filter("n > 0"), "n") is None
    assert counter_sections(counters_df.limit(0), "n") is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salting_above_broadcast_threshold(spark, how):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id % 3 = 0, 0, id % 200) AS key")
    lookup_df = spark.range(0, 200, 2).selectExpr("id AS key", "id * 10 AS value")
    salted_df = lookup_join(
        skewed_df, lookup_df, ["key"], "id", how, broadcast_rows=10, rows_per_salt=100
    )
    assert "_salt" in plan_of(salted_df)
    assert "_salt" not in plan_of(lookup_join(skewed_df, lookup_df, ["key"], "id", how))
    assert Counter(salted_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )
