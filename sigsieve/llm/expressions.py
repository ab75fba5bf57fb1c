"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    crc32,
    explode_outer,
    lit,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside lambdas, Spark re-evaluates an expression on every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Force `value` to be evaluated once per row. The optimizer may inline a plain column into every later use."""
    return explode_outer(array(value))


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all longs."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `key`, cast to string, equals `fold` modulo `n_folds`. A null key is in no fold."""
    return (crc32(col(key).cast("string")) % n_folds).eqNullSafe(fold)
