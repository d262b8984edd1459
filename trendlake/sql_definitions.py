"""Reference SQL definitions of the queries, stored in each package's ``sql`` directory.

They are written for DuckDB and favor clarity over scalability. The tests compare the Spark jobs against them.
A file can declare its dependencies in a ``-- uses:`` line.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8").strip()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    lines = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _load_statements()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = [dep.strip() for line in lines for dep in line.split(",")]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def list_definition_names() -> list[str]:
    return sorted(_load_statements())


def build_sql_definition(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]}\n)"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
