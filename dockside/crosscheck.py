"""DuckDB reference SQL that the tests use to validate query results.

Each statement is in the `sql` folder next to its query and favours simplicity over scalability.
Within a statement, `@name` expands to the named statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a reference statement with this name exists."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the SQL with `@name` references expanded. It expects a view named after each input."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{statement(match[1])})", sql)
