"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the ``sql`` folder next to each query's code and refer to the input tables by
name. They are written for clarity rather than scale, and the tests validate the Spark jobs against
them. A ``-- uses: a, b`` line includes other statements as CTEs.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def sql_definition(name: str) -> str:
    """Return the named statement as a self-contained query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})" if ctes else _read_sql(name)
    )


def _read_sql(name: str) -> str:
    return _FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match.group(1).split(", ") if uses_match else []
    return list(
        dict.fromkeys(
            item for dep in direct_deps for item in (*_resolve_dependencies(dep), dep)
        )
    )
