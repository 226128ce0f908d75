"""Deduplication and top-N selection per key.

Spark applies a ``row_number`` limit on the map side as well as after the shuffle, so even a hot key
shuffles at most ``limit`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote, quote_identifiers


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int = 1,
    position_as: str | None = None,
) -> DataFrame:
    """Return the first ``limit`` rows per key, sorted by SQL expressions like ``"amount DESC"``.

    Null keys form their own group. ``position_as`` names an optional 1-based row number column.
    """
    position_col = quote(position_as or "_position")
    window = f"PARTITION BY {quote_identifiers(keys)} ORDER BY {', '.join(order_by)}"
    ranked = df.selectExpr("*", f"row_number() OVER ({window}) AS {position_col}")
    return ranked.filter(f"{position_col} <= {limit:d}").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the ``order_by`` columns, treating null as greatest."""
    return first_per_key(
        df, keys, [f"{quote(name)} DESC NULLS FIRST" for name in order_by]
    )


def keep_on_last_row(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    """Keep ``column`` on each key's last row if it meets ``condition``; otherwise set it to null.

    Rows sort ascending with nulls last. Each key is processed in one task, so groups must be small.
    """
    order = ", ".join(f"{quote(name)} NULLS LAST" for name in order_by)
    is_last = f"lead(true) OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {order}) IS NULL"
    return df.withColumn(
        column, expr(f"IF(({condition}) AND {is_last}, {quote(column)}, NULL)")
    )
