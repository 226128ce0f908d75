"""Column expressions for amounts, keys and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, when

from ordermart.functions.quoting import literal, quote
from ordermart.schemas import NO, NO_SKU, YES


def net_amount(gross: str, refunded: str) -> Column:
    """Subtract ``refunded`` from ``gross``, treating nulls as 0. The result may be negative."""
    return expr(f"coalesce({quote(gross)}, 0.00) - coalesce({quote(refunded)}, 0.00)")


def concat_key(*columns: str) -> Column:
    """Concatenate columns without a separator to match the alias table's join key.

    Returns null if any input is null.
    """
    return concat(*map(quote, columns))


def sku_or_default(column: str = "sku_id") -> Column:
    """Replace a null SKU with ``NO_SKU``, the placeholder used in the product table."""
    return expr(f"coalesce({quote(column)}, {literal(NO_SKU)})")


def format_yes_no(flag: Column) -> Column:
    """Format a boolean as a yes/no display label, preserving nulls."""
    return when(flag, YES).when(~flag, NO)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions as doubles, returning null if the denominator is 0."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def money_sum(amount: str, name: str | None = None) -> Column:
    """Sum a SQL expression as an exact decimal aliased to ``name``, defaulting to 0."""
    return expr(
        f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38, 2)) AS {name or amount}"
    )


def count_sum(count: str, name: str | None = None) -> Column:
    """Sum an integer SQL expression as column ``name``, defaulting to 0."""
    return expr(f"coalesce(sum({count}), 0) AS {name or count}")
