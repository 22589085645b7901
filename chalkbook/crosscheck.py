"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each package stores them in its ``sql`` directory, one file per query. A file reads the input tables
by name, and may depend on other queries declared on its first line as ``-- uses: name, name``.
"""

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_sql_query(name: str) -> bool:
    """Return whether a reference SQL query exists for ``name``."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _read_sql(name).partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte_name
                    for dep in direct_deps
                    for cte_name in _resolve_dependencies(dep.strip())
                ),
                name,
            ]
        )
    )
