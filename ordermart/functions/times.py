"""Date and time arithmetic for timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which may have daylight
saving gaps. These functions avoid that conversion, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote


def truncate_to_month(column: str) -> Column:
    """Return the first day of the month as a date."""
    return expr(f"trunc(date({quote(column)}), 'month')")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    midnight = f"CAST(date({quote(column)}) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + make_dt_interval(0, hour({quote(column)}))")


def seconds_between(start: str, end: str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return expr(f"CAST({quote(end)} - {quote(start)} AS DECIMAL(18, 6))")


def calendar_months_between(start: str, end: str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``."""
    start_sql, end_sql = quote(start), quote(end)
    return expr(
        f"12 * (year({end_sql}) - year({start_sql})) + month({end_sql}) - month({start_sql})"
    )
