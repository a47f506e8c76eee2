"""Deliberately naive reference implementations of most jobs, in DuckDB SQL over the input tables.

The definitions are in the `sql` folder next to each job. They share no logic with the Spark code, which is tested
against them. A first line such as `-- uses: var_fact` declares a definition's dependencies. A `{{var_fact}}`
placeholder expands to that definition's full query, so that it can be run over different input.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent
DEPENDENCY_PREFIX = "-- uses: "


def find_sql_definitions(*extra_dirs: Path) -> dict[str, Path]:
    """Map definition names to the SQL files found in this package and in `extra_dirs`."""
    return {
        path.stem: path
        for folder in (PACKAGE_DIR, *extra_dirs)
        for path in sorted(folder.rglob("*.sql"))
    }


def build_sql_query(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained query for a definition, with its dependencies as common table expressions (CTEs)."""
    paths = find_sql_definitions(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        if sql.startswith(DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(DEPENDENCY_PREFIX).split(", ")
            ):
                add_cte(dependency)
        sql = re.sub(
            r"\{\{(\w+)\}\}", lambda match: build_sql_query(match[1], *extra_dirs), sql
        )
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH RECURSIVE\n" + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
