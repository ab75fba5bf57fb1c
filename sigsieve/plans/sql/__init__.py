"""Reference implementations of the deterministic jobs, written as plain DuckDB SQL over the input tables.

The tests compare the jobs against these queries, which favour clarity over speed and share no code with them. Each file
in `shared` defines the CTE of the same name. The SQL hard-codes the default settings and the training region's filter.
"""

from __future__ import annotations

import re
from importlib import resources


def _texts(*path_parts: str) -> dict[str, str]:
    entries = resources.files(__name__).joinpath(*path_parts).iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in entries
        if entry.name.endswith(".sql")
    }


def with_required_ctes(query: str) -> str:
    """Prepend the definitions of the CTEs that `query` depends on, directly or transitively."""
    shared_ctes, ordered_ctes = _texts("shared"), {}

    def add_dependencies(sql: str, current_cte: str | None = None) -> None:
        for name in re.findall(r"\w+", sql):
            if name in shared_ctes and name != current_cte and name not in ordered_ctes:
                add_dependencies(shared_ctes[name], name)
                ordered_ctes[name] = f"{name} AS MATERIALIZED (\n{shared_ctes[name]})"

    add_dependencies(query)
    return (
        "WITH " + ",\n".join(ordered_ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ordered_ctes
        else query
    )


def build_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job that has a reference query, keyed by job name."""
    return {name: with_required_ctes(query) for name, query in sorted(_texts().items())}
