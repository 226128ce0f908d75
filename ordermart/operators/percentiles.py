"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module ranks
a histogram across tasks and keeps only the two values around each percentile position.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote
from ordermart.operators.joins import lookup
from ordermart.operators.running import running_sum, with_range_block


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Compute exact percentiles per key, with one double column per entry of ``fractions``.

    ``histogram`` has one row per key and non-null value, with its frequency in ``count_col``. For
    n values, fraction p gives the value at zero-based position p * (n - 1), interpolated linearly.
    """
    value = quote(value_col)
    partitioned = with_range_block(histogram, [*map(quote, keys), value], "_range")
    cumulative = running_sum(
        partitioned, keys, [value], {"_up_to": quote(count_col)}, block="_range"
    )
    group_sizes = histogram.groupBy(*keys).agg(
        expr(f"sum({quote(count_col)}) AS _size")
    )

    def build_value_expr(position: str) -> str:
        return f"min(IF(_up_to > {position}, double({value}), NULL))"

    def build_percentile_expr(fraction: float) -> str:
        position = f"{fraction}BD * (_size - 1)"
        lower = build_value_expr(f"floor({position})")
        upper = build_value_expr(f"ceil({position})")
        return f"{lower} + ({upper} - {lower}) * max(double({position} % 1))"

    return (
        lookup(cumulative, group_sizes, keys, null_safe=True)
        .groupBy(*keys)
        .agg(
            *(
                expr(f"{build_percentile_expr(p)} AS {quote(name)}")
                for name, p in fractions.items()
            )
        )
    )
