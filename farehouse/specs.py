"""Reference SQL for validating query results against a second engine.

Each package keeps its statements in ``sql/``. They run on DuckDB against views named after the
input tables, and favor clarity over performance. A ``$name`` placeholder expands to the statement of that name.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with all placeholders expanded recursively."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"\n{statement(match[1])}",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
