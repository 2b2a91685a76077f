"""Reference SQL definitions of the job and report outputs.

Each query is in the ``sql`` directory next to the code it describes. They target DuckDB and are not
tuned for scale; tests compare the Spark results against them. ``{{name}}`` inlines another query as
a subquery, and an enclosing CTE can shadow a table that the subquery reads.
"""

import re
from pathlib import Path


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_files())


def render_sql_definition(name: str) -> str:
    """Return the named query with its subquery placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{render_sql_definition(match[1])})",
        template,
    )
