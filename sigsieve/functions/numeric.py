"""Arithmetic on columns that may contain nulls, NaN and infinities.

Expressions over dozens of columns are built as SQL strings. Spark parses a string in one JVM call, whereas each
`Column` operator needs a separate call. Unlike array lambdas, the unrolled terms also support code generation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, every, try_sum, when


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float) -> str:
    """Format a number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def elements(array_col: str, size: int) -> list[str]:
    """Return SQL expressions for the first `size` elements of an array column. Out-of-bounds elements are null."""
    return [f"get({quoted(array_col)}, {index})" for index in range(size)]


def double_array(terms: Iterable[str]) -> Column:
    return F.expr(f"CAST(array({', '.join(terms)}) AS array<double>)")


def codegen_barrier(expr: Column) -> Column:
    """Return the value of `expr` unchanged, but exclude it from whole-stage codegen with the upstream scan and filter.

    Fusing arithmetic on dozens of columns produces a Java method above the JVM's 8,000-byte JIT compilation limit,
    which makes the whole stage several times slower. Spark doesn't fuse a projection that contains a lambda, so `expr`
    is guarded by an always-true one. This works regardless of the session configuration.
    """
    return when(F.expr("forall(array(), nothing -> true)"), expr)


def multiply_terms(terms: Iterable[str]) -> Column:
    return F.expr(" * ".join(f"double({term})" for term in terms) or "1D")


def all_finite(terms: Iterable[str]) -> Column:
    """Check that no term is null, NaN or infinite. A product starting at 0 stays 0 only if every term is finite."""
    return multiply_terms(["0", *terms]) == 0


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.expr(f"IF(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)")


def deterministic_sum(term: Column) -> Column:
    """Sum `term` without order-dependent rounding errors, so that equal totals compare equal.

    Terms are summed exactly as decimals. Falls back to a regular sum if any term is too large or too small for that.
    """
    fits_decimal = (term == 0) | F.abs(term).between(1e-10, 1e15)
    exact_sum = when(
        every(fits_decimal), try_sum(term.try_cast("decimal(38, 22)")).cast("double")
    )
    return coalesce(exact_sum, F.sum(term))
