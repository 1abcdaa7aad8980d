"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

Each statement is named after its query and reads the input tables by name. The tests check the
Spark results against them. `{{name}}` expands to the common table expressions in `shared/name.sql`.
"""

from __future__ import annotations

import re
from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the SQL statement for a query, with shared CTEs expanded."""
    template = (
        resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: get_query_sql(f"shared/{match[1]}"), template
    ).strip()


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )
