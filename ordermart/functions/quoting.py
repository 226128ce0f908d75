"""Quote and escape identifiers and literals for use in SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quote, names))


def literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_literals(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))
