"""Skew-tolerant joins between a large DataFrame and a lookup table with unique join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_ROWS = 500_000
ROWS_PER_SALT = 1_000_000
# Caps the broadcast list of hot keys. Less frequent keys beyond the cap are joined unsalted, so no rows are lost.
_MAX_HOT_KEYS = 100_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    broadcast_rows: int = MAX_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner- or left-join `rows` to a narrow `lookup` table.

    The lookup is counted first. If it has at most `broadcast_rows` rows, it is broadcast and `rows` is not shuffled.
    Otherwise, hot keys are salted with a hash of `spread_by`, using a number of salts proportional to their row count.
    Only the lookup rows of hot keys are replicated.
    """
    keys = list(keys)
    if lookup.count() <= broadcast_rows:
        return rows.join(broadcast(lookup), keys, how)

    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast(
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *keys)
        .limit(_MAX_HOT_KEYS)
    )
    n_salts = coalesce("_salts", lit(1))
    salted_rows = rows.join(hot_keys, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    salted_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted_rows.drop("_salts")
        .join(salted_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
