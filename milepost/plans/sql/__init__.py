"""DuckDB reference queries for each plan's expected output, over views named after the tables.

The queries share no code with the Spark implementation and are not designed to scale, so they serve
as an independent check. Shared subqueries are defined once, in ``views``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a plan's reference query, including the view definitions it needs."""
    return prepend_view_definitions(
        (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    )


def prepend_view_definitions(query: str) -> str:
    """Prepend a CTE for each view that the query depends on, directly or transitively."""
    definitions: dict[str, str] = {}

    def collect_definitions(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            path = _SQL_DIR / "views" / f"{name}.sql"
            if name not in definitions and path.exists():
                body = path.read_text(encoding="utf-8")
                collect_definitions(body)
                definitions[name] = f"{name} AS (\n{body})"

    collect_definitions(query)
    if not definitions:
        return query
    return "WITH " + ",\n".join(definitions.values()) + f"\nSELECT * FROM (\n{query}\n)"
