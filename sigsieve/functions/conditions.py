"""Translate user-supplied conditions into Spark predicates.

Conditions are parsed, never executed as code. Only numbers, known columns, arithmetic, `abs`, comparisons and boolean
operators are allowed, and the result is a native predicate that Spark can push down to the file scan.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from sigsieve.config import ConfigError
from sigsieve.functions.numeric import double_literal, quoted

MASS_NAMES = ("dm", "m1", "m2")

_SELECTION_TOKEN = re.compile(
    r"(?P<number>(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)|(?P<name>[A-Za-z_]\w*)"
    r"|(?P<symbol>&&|\|\||[<>=!]=|[-+*<>!()])|(?P<other>\S)",
    re.ASCII,
)
# Map `!` to `~` because it has the same high precedence as `!` in C, whereas `not` doesn't.
_C_TO_PYTHON_OPERATORS = {"&&": "and", "||": "or", "!": "~"}
_ARITHMETIC_OPERATORS = {ast.Add: "+", ast.Sub: "-", ast.Mult: "*"}
_ORDERING_OPERATORS = {ast.Lt: "<", ast.LtE: "<=", ast.Gt: ">", ast.GtE: ">="}
_COMPARISON_OPERATORS = {**_ORDERING_OPERATORS, ast.Eq: "=", ast.NotEq: "!="}


class InvalidCondition(ConfigError):
    """Raised when a condition is malformed or uses a disallowed name or construct."""


def selection(text: str | None, columns: Iterable[str]) -> Column:
    """Parse a region's selection into a predicate, using C syntax and operator precedence.

    Names are matched against `columns` case-insensitively. A missing or blank selection matches all rows.
    """
    if text is None or not text.strip():
        return lit(True)
    column_lookup = {name.lower(): name for name in columns}
    python_tokens = []
    for token_match in _SELECTION_TOKEN.finditer(text):
        token = token_match.group()
        if token_match.lastgroup == "number":
            python_tokens.append(token + "." if token.isdigit() else token)
        elif token_match.lastgroup == "symbol" or token == "abs":
            python_tokens.append(_C_TO_PYTHON_OPERATORS.get(token, token))
        elif token_match.lastgroup == "name" and token.lower() in column_lookup:
            python_tokens.append(column_lookup[token.lower()])
        else:
            raise InvalidCondition(f"unknown name or symbol {token!r}")
    return _SqlTranslator(
        frozenset(column_lookup.values()), chains_like_c=True
    ).predicate(" ".join(python_tokens))


def find_referenced_columns(text: str | None, columns: Iterable[str]) -> list[str]:
    """Return the subset of `columns` referenced by a region's selection."""
    names = {
        token.group().lower()
        for token in _SELECTION_TOKEN.finditer(text or "")
        if token.lastgroup == "name"
    }
    return [name for name in columns if name.lower() in names]


def parse_mass_condition(text: str | None) -> Column:
    """Parse a Python-syntax condition such as `dm >= 150 and m1 <= 550`. A missing condition matches all rows."""
    if text is None or not text.strip():
        return lit(True)
    return _SqlTranslator(frozenset(MASS_NAMES), chains_like_c=False).predicate(
        text.strip()
    )


@dataclass(frozen=True)
class _SqlTranslator:
    """Translates a Python AST to Spark SQL. Non-zero numbers are true, and booleans are coerced to 1 and 0."""

    names: frozenset[str]
    chains_like_c: bool

    def predicate(self, source: str) -> Column:
        try:
            return expr(self._truth(ast.parse(source, mode="eval").body))
        except (SyntaxError, RecursionError) as error:
            raise InvalidCondition(
                f"not a whole condition: {getattr(error, 'msg', error)}"
            ) from error

    def _truth(self, node: ast.expr) -> str:
        match node:
            case ast.BoolOp(op, values):
                return (
                    "("
                    + (" AND " if isinstance(op, ast.And) else " OR ").join(
                        map(self._truth, values)
                    )
                    + ")"
                )
            case ast.UnaryOp(ast.Not() | ast.Invert(), operand):
                return f"(NOT {self._truth(operand)})"
            case ast.Compare(left, ops, comparators):
                return self._chain(
                    [self._number(term) for term in (left, *comparators)],
                    [type(op) for op in ops],
                )
        return f"({self._number(node)} != 0)"

    def _number(self, node: ast.expr) -> str:
        match node:
            case ast.Constant(int() | float() as value):
                return double_literal(value)
            case ast.Name(name) if name in self.names:
                return quoted(name)
            case ast.Name(name):
                raise InvalidCondition(f"unknown name {name!r}")
            case ast.UnaryOp(ast.UAdd(), operand):
                return self._number(operand)
            case ast.UnaryOp(ast.USub(), operand):
                return f"(-{self._number(operand)})"
            case ast.BinOp(left, ast.Div(), right):
                return f"try_divide({self._number(left)}, {self._number(right)})"
            case ast.BinOp(left, op, right) if type(op) in _ARITHMETIC_OPERATORS:
                return f"({self._number(left)} {_ARITHMETIC_OPERATORS[type(op)]} {self._number(right)})"
            case ast.Call(ast.Name("abs"), [argument], []):
                return f"abs({self._number(argument)})"
            case ast.BoolOp() | ast.Compare() | ast.UnaryOp():
                return f"double({self._truth(node)})"
        raise InvalidCondition(f"{ast.unparse(node)!r} isn't allowed in a condition")

    def _chain(self, terms: list[str], ops: list[type]) -> str:
        """Translate a chained comparison to SQL.

        In Python, `a < b < c` is a range check. C evaluates left to right, with relational operators before equality.
        """
        if not _COMPARISON_OPERATORS.keys() >= set(ops):
            raise InvalidCondition("only <, <=, >, >=, == and != can compare")
        while self.chains_like_c and len(ops) > 1:
            idx = next(
                (
                    position
                    for position, op in enumerate(ops)
                    if op in _ORDERING_OPERATORS
                ),
                0,
            )
            terms[idx : idx + 2] = [
                f"double({terms[idx]} {_COMPARISON_OPERATORS[ops.pop(idx)]} {terms[idx + 1]})"
            ]
        return (
            "("
            + " AND ".join(
                f"{a} {_COMPARISON_OPERATORS[op]} {b}"
                for a, op, b in zip(terms, ops, terms[1:])
            )
            + ")"
        )
