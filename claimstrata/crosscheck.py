"""DuckDB reference queries that define the expected output of jobs and reports.

Each ``sql/<name>.sql`` file next to a module computes one result from the raw tables or other
reference queries, favouring simplicity over scalability. Tests compare Spark's output against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_sql_files())


def _resolve_dependencies(name: str) -> list[str]:
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_files()[name])
    return [
        *(
            dep
            for table in tables
            if table in _load_sql_files()
            for dep in _resolve_dependencies(table)
        ),
        name,
    ]


def build_query(name: str) -> str:
    """Build a reference query with its dependencies as CTEs, over views named after the raw tables."""
    ctes = (
        f"{dep} AS (\n{_load_sql_files()[dep]})"
        for dep in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
