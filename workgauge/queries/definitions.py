"""Reference DuckDB SQL that defines each query's expected result, independently of the Spark implementation.

A file may declare dependencies with header lines such as `-- uses: a, b as c`. File `a` then becomes a CTE
with the same name, and file `b` overrides table `c` for everything listed after it.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


def get_query_definition(query: Callable) -> str | None:
    """Return the query's reference SQL as a single statement over the input tables, or None if it has none."""
    return (
        load_definition(query.__name__) if query.__name__ in _read_sql_files() else None
    )


def load_definition(name: str) -> str:
    """Return the SQL file `name` as a single statement, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{sql})" for table, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(reference: str) -> dict[str, str]:
    name, _, alias = reference.partition(" as ")
    ctes = {}
    for line in re.findall(r"^-- uses: (.*)", _read_sql_files()[name], re.MULTILINE):
        for dependency in line.split(", "):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {alias or name: _read_sql_files()[name]}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
