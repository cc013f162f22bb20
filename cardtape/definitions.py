"""Reference implementations of the jobs in DuckDB SQL over the input tables.

The queries live in the `sql` directories next to the jobs and use the jobs' default arguments.
They favour readability over scalability, and the tests compare job output against them. A
`-- uses: a, b` directive makes other queries available as CTEs under their names.
"""

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in (files("cardtape") / package / "sql").iterdir()
}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return the named query with all of its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by `name`."""
    directive = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    deps = directive[1].split(", ") if directive else []
    return list(
        dict.fromkeys(
            [*(cte for dep in deps for cte in _resolve_dependencies(dep)), name]
        )
    )


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
