"""Equivalent DuckDB queries used to independently verify job output.

A job's query is stored in ``sql/NAME.sql`` next to its module. It reads the input tables as views
with the same names, and an ``{{other}}`` placeholder inlines another query as a subquery.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_FOLDER = Path(__file__).parent / "sql"


def load_equivalent_sql(job: Callable) -> str | None:
    """Load the SQL equivalent of a job with default parameters, or return None if there is none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _render_sql_template(path) if path.exists() else None


def load_shared_sql(name: str) -> str:
    """Load a shared query, such as one that computes the exact values for an approximation."""
    return _render_sql_template(_SHARED_SQL_FOLDER / f"{name}.sql")


def _render_sql_template(path: Path) -> str:
    def render_subquery(match: re.Match) -> str:
        sibling_path = path.with_stem(match[1])
        return f"(\n{_render_sql_template(sibling_path if sibling_path.exists() else _SHARED_SQL_FOLDER / sibling_path.name)})"

    return re.sub(r"\{\{(\w+)\}\}", render_subquery, path.read_text(encoding="utf-8"))
