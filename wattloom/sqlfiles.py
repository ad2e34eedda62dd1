"""Reference SQL for the queries, stored in the ``sql`` directory next to each query.

The statements target DuckDB and aren't tuned for scale. Tests compare every query with its reference
SQL. ``${name}`` in a file expands to the statement of that name, falling back to the table of
that name. ``${name placeholder=relation}`` makes that statement read ``relation`` instead of ``${placeholder}``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return name in _SQL_FILES


def render_sql(name: str, **relations: str) -> str:
    """Render ``name`` as a self-contained statement, substituting ``relations`` for the matching placeholders."""

    def expand_placeholder(match: re.Match) -> str:
        placeholder, *bindings = match[1].split()
        if placeholder in relations or placeholder not in _SQL_FILES:
            return relations.get(placeholder, placeholder)
        nested_relations = relations | dict(binding.split("=") for binding in bindings)
        return f"(\n{render_sql(placeholder, **nested_relations)})"

    return re.sub(
        r"\$\{([^}]+)\}",
        expand_placeholder,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
