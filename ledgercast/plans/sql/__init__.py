"""Reference SQL definitions of the results under the default settings, in the DuckDB dialect.

The queries favour clarity over scalability, so they serve as both a readable specification and an
independent check of the Spark plans. A definition may select from the source tables and from
other definitions.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_definitions() -> dict[str, str]:
    scripts = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def names() -> set[str]:
    """Return the names of the results that have a SQL definition."""
    return set(_load_sql_definitions())


def build_statement(name: str) -> str:
    """Build a self-contained query that computes a result from the source tables, with dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            names().intersection(
                re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[current])
            )
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_definitions()[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
