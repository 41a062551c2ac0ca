"""Reference SQL for each query, used to validate Spark's results against a second engine.

Each ``sql/NAME.sql`` file in the package is one DuckDB ``SELECT`` that references the input tables
and other such files by name. They favour readability over scalability. If the first line is
``-- Reads A in place of B.``, the models that the file references run on A instead of B.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REF_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(r"-- Reads (\w+) in place of (\w+)\.")


@cache
def _files() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _collect_dependencies(query: str, ctes: dict[str, str]) -> None:
    """Add the transitive dependencies of ``query`` to ``ctes`` in topological order."""
    for name in _TABLE_REF_PATTERN.findall(query):
        if name in _files() and name not in ctes:
            cte_sql = _files()[name]
            if _TABLE_OVERRIDE_PATTERN.match(cte_sql):
                cte_sql = build_standalone_sql(cte_sql)
            else:
                _collect_dependencies(cte_sql, ctes)
            ctes[name] = cte_sql


def build_standalone_sql(query: str) -> str:
    """Prepend a query's dependencies as CTEs, so that it needs only the input tables."""
    override = _TABLE_OVERRIDE_PATTERN.match(query)
    ctes = {override[2]: get_statement(override[1])} if override else {}
    _collect_dependencies(query, ctes)
    cte_clause = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {cte_clause}\nSELECT * FROM (\n{query})" if cte_clause else query


def get_statement(name: str) -> str:
    """Return the self-contained SQL for the named query."""
    return build_standalone_sql(_files()[name])


def get_statement_names() -> set[str]:
    """Return the names of all available SQL statements."""
    return set(_files())
