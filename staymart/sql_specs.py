"""Reference SQL for each query, used to validate results with DuckDB.

Each package stores its specs in `sql/<name>.sql`. They are written for readability rather than scale, and
reference the raw tables and each other by name.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_spec_names() -> list[str]:
    return list(_load_statements())


def get_spec_sql(name: str) -> str:
    """Return the named spec with its dependencies resolved. Running it requires views of the raw tables."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend the specs that `statement` depends on as common table expressions."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in _TABLE_NAME_PATTERN.findall(sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
