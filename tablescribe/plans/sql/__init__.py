"""DuckDB SQL reference queries that tests use to verify each plan's output.

The queries read an archive's tables as views with the same names. A ``{{name}}`` placeholder expands
to the subquery or expression in ``parts/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_plans() -> list[str]:
    """Return the names of the plans that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_statement(name: str) -> str:
    """Return a plan's SQL with its placeholders expanded recursively."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_statement(f'parts/{match[1]}')})",
        template,
    )
