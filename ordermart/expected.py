"""Reference implementations of the queries in DuckDB SQL, used as test oracles.

Each statement is stored in the ``sql`` directory of its query's package and references the input
tables by name. A ``${other}`` placeholder expands to the contents of ``other.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path


def expected_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its placeholders."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"There is no SQL file called {name}.sql")
    template = path.read_text(encoding="utf-8").strip()
    return re.sub(r"\$\{(\w+)\}", lambda match: expected_sql(match[1]), template)
