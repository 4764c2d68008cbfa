"""Reference SQL statements that the tests compare job results against.

Each is stored in a ``sql`` folder next to its job, is written for DuckDB over the export tables,
and favours clarity over performance. ``${name}`` is a placeholder for another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether the named statement exists. Estimates and models have no reference SQL."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement's SQL, recursively expanding placeholders into subqueries."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"({load_statement(match[1])})",
        _SQL_FILES[name].read_text(),
    )
