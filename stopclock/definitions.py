"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package has a ``sql`` folder next to its code, with one file per result. The files express
each computation as directly as possible, without regard to scale, and the tests compare the Spark
queries against them. A file declares its dependencies in a ``-- uses:`` line, where
``timed_<name>`` refers to a table or result with its timestamp and delay columns added.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_TIMED_PREFIX = "timed_"


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition. Models and approximations do not."""
    return name in _files()


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement that computes the named result from the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies, each listed after those that it depends on."""
    dependencies = [
        dependency
        for line in _USES_PATTERN.findall(_load_sql(name))
        for dependency in line.split(", ")
    ]
    return [
        *(
            cte_name
            for dependency in dependencies
            for cte_name in _resolve_dependencies(dependency)
        ),
        name,
    ]


def _load_sql(name: str) -> str:
    if not name.startswith(_TIMED_PREFIX):
        return _files()[name]
    source_name = name.removeprefix(_TIMED_PREFIX)
    header = f"-- uses: {source_name}\n" if has_sql_definition(source_name) else ""
    return header + _files()["timed_rows"].replace("$rows", source_name)


@cache
def _files() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }
