"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark jobs.

Each ``.sql`` file is stored next to the code it describes and contains one SELECT over the input tables. A
``-- uses: a, b`` line declares dependencies on other files, whose results it reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL files."""
    return sorted(_load_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained statement from the named file, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep)
                ),
                name,
            ]
        )
    )
