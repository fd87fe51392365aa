"""Reference queries in plain DuckDB SQL, used to verify job output independently.

Each query is stored in the `sql` directory next to its job. A `${name}` placeholder expands to
the query `name` as a subquery.
"""

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_check_sql(name: str) -> str:
    """Return the fully expanded query that computes `name` from the input tables."""
    template = Template(_FILES[name].read_text(encoding="utf-8"))
    subqueries = {
        ref: f"(\n{get_check_sql(ref)})" for ref in template.get_identifiers()
    }
    return template.safe_substitute(subqueries)


def has_check_sql(name: str) -> bool:
    """Return whether a reference query exists for `name`."""
    return name in _FILES
