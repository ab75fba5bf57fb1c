"""Synthetic texts and DataFrames for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sigsieve.sources.tables import create_literal_table
from tests.helpers import plan_of

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two Words",
    "naïve café 漢字 😀   it's\n\n  end ",
    "nul\x00byte",
    "12 34",
]


def words(seed: object, n: int, vocabulary: int = 10**6) -> list[str]:
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def generate_text(seed: object, n: int, vocabulary: int = 10**6) -> str:
    return " ".join(words(seed, n, vocabulary))


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return create_literal_table(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns to `df` whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(names, lit("clutter")))


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        operator in plan_of(df)
        for operator in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
