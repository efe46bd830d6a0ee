"""Reference DuckDB SQL for the queries, used as a readable specification and an independent check.

Each `.sql` file holds one SELECT and is named after its result. A `-- uses: a, b` line declares
dependencies on other files, which are included as CTEs. The SQL favours readability over speed.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parents[1]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return the direct and transitive dependencies of a SQL file in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(sql_by_name[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            n
            for dep in direct_deps
            for n in (*_resolve_dependencies(dep, sql_by_name), dep)
        )
    )


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load every `.sql` file in the package and `extra_dirs` as a self-contained statement."""
    files = (
        path
        for directory in (_PACKAGE_ROOT, *extra_dirs)
        for path in directory.rglob("*.sql")
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in files}

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{n} AS (\n{sql_by_name[n]})"
            for n in (*_resolve_dependencies(name, sql_by_name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
