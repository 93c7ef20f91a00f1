"""Reference implementations of the queries in DuckDB SQL.

They are written for clarity rather than scale, and the tests validate the Spark jobs against them.
Each is stored in the ``sql`` folder next to the code it describes. A ``${name}`` placeholder
expands to the named statement as a parenthesized subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the names of all statements, including reusable fragments."""
    return sorted(_SQL_FILES)


def load_statement(name: str) -> str:
    """Load and expand the named statement. It queries views named after the stored tables."""
    return expand_placeholders(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Recursively replace each ``${name}`` with the named statement in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_statement(match[1])})", sql)
