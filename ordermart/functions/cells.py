"""Parse string values as timestamps, counts, numbers and monetary amounts.

Spark's casts are more permissive than the export formats, accepting ``1e3`` or a bare year, so
values are first validated against a regex for their type. A value is *malformed* if it does not
match the pattern, is an invalid date or overflows the target type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ordermart.functions.quoting import literal, quote
from ordermart.schemas import FieldKind

_NUMBER_PATTERN = r"[+-]?\d+(\.\d+)?"
_PATTERNS_BY_KIND = {
    FieldKind.TIME: r"(?!0000)\d{4}(-\d\d?-|/\d\d?/)\d\d?( \d\d?:\d\d?(:\d\d?)?)?",
    FieldKind.COUNT: r"[+-]?\d{1,18}",
    FieldKind.NUMBER: _NUMBER_PATTERN,
    FieldKind.MONEY: _NUMBER_PATTERN,
}


def parse_cell(column: str, kind: FieldKind, strict: bool = False) -> Column:
    """Parse a string column as ``kind``, ignoring leading and trailing spaces and tabs.

    Text is returned unchanged. Money is rounded to cents, with ties rounded away from zero.
    Malformed values become null, or fail the query if ``strict`` is set.
    """
    quoted = quote(column)
    if kind is FieldKind.TEXT:
        return expr(quoted)
    pattern = literal(rf"\A[ \t]*{_PATTERNS_BY_KIND[kind]}[ \t]*\z")
    normalized = f"replace({quoted}, '/', '-')" if kind is FieldKind.TIME else quoted
    parsed = (
        f"IF({quoted} RLIKE {pattern}, try_cast({normalized} AS {kind.value}), NULL)"
    )
    if strict:
        message = literal(f"Malformed {kind.name.lower()} in {column}: ")
        parsed = f"IF({quoted} IS NULL, NULL, coalesce({parsed}, raise_error({message} || {quoted})))"
    return expr(parsed)


def strip_tabs(column: str) -> Column:
    """Remove the tabs that affiliate exports add to IDs to prevent spreadsheet auto-formatting."""
    return expr(f"replace({quote(column)}, '\\t', '')")
