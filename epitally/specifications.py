"""Reference SQL queries for the jobs, which the tests run on DuckDB and compare with Spark's results.

Each query is a file in the ``sql`` directory next to the job's code. A ``-- uses: a, b`` line declares the other
specifications it depends on, in addition to the raw tables.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_specifications() -> set[str]:
    """Return the names of all SQL specifications."""
    return set(_SQL_FILES)


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL of a specification and its transitive dependencies, keyed by name in dependency order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements.update(_resolve_dependencies(dependency))
    return {**statements, name: sql}


def build_specification_sql(name: str) -> str:
    """Build a self-contained query over the raw tables, with the specification's dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
