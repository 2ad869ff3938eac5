"""Independent reference implementations of the queries in DuckDB SQL, over views named after the tables.

The statements use the default plan and favour readability over performance. They document the business
rules, and the tests compare Spark's results against them. ``{{ name }}`` includes another statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the SQL statement ``name`` and expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each include in ``sql`` with the referenced statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
