"""Deterministic pseudo-random values computed by hashing a seed and a row key.

Unlike `rand`, they don't depend on partitioning or row order, so a retried task produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64


def random_bits(seed: int, salt: str, *key: Column | str) -> Column:
    """Return 64 random bits. Different salts give independent values. Distinct single bigint keys never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), *key)


def uniform(seed: int, salt: str, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key), 11) / float(2**53)


def random_index(size: int, seed: int, salt: str, *key: Column | str) -> Column:
    """Return a random integer in [0, size)."""
    return pmod(random_bits(seed, salt, *key), lit(size)).cast("int")


def random_choice(
    choices: Sequence[int | float | str], seed: int, salt: str, *key: Column | str
) -> Column:
    return lit(list(choices))[random_index(len(choices), seed, salt, *key)]
