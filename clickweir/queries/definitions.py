"""Load the DuckDB reference queries that define the expected job results."""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(job_name: str) -> str:
    """Return a job's reference query, including its dependencies.

    The query expects each table as a view of the same name and returns timezone-naive UTC timestamps.
    """
    return with_dependency_ctes(_read_sql(job_name))


def with_dependency_ctes(sql: str) -> str:
    """Prepend the queries named in ``-- uses:`` lines, and their transitive dependencies, as CTEs."""
    dependencies = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte_sql})"
        for name, cte_sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in dependencies:
                _collect_dependencies(_read_sql(name), dependencies)
                dependencies[name] = _read_sql(name)


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text(encoding="utf-8")
