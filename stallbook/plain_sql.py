"""DuckDB reference queries for job outputs.

The ``.sql`` files next to the jobs define each expected result as simply as possible, ignoring scalability,
over views named after the feed tables. Tests compare job outputs against them. A file can declare
dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def build_standalone_sql(name: str) -> str:
    """Build a self-contained query from ``<name>.sql``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str) -> dict[str, str]:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    queries: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            queries |= _load_with_dependencies(dependency)
    return queries | {name: sql}
