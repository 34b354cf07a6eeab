"""Reference DuckDB SQL that defines the expected query results. Tests compare the Spark output against it.

Each statement is a file in the ``sql`` directory of its query's package and reads views named after the input
tables. A ``-- uses: a, b`` directive exposes the results of other files as tables, and an
``-- include: a`` directive inlines the text of another file.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"-- include: (\w+)\n")


def load_expected_sql(name: str) -> str:
    """Load the named SQL statement with its dependencies resolved."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(sql: str) -> str:
    """Prepend the statement's dependencies as common table expressions and expand its includes."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(text: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(text) for name in line.split(", ")
        ):
            collect_dependencies(_read_sql_file(name))
            dependencies.setdefault(name, _read_sql_file(name))

    collect_dependencies(sql)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{text})" for name, text in dependencies.items()
    )
    full_sql = f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
    return _INCLUDE_PATTERN.sub(lambda match: _read_sql_file(match[1]), full_sql)


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text()
