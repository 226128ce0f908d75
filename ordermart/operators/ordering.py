"""Global sorting and consecutive row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, expr, monotonically_increasing_id

from ordermart.functions.quoting import quote
from ordermart.workspace import checkpoint

# monotonically_increasing_id starts each partition at its partition ID times this stride.
_PARTITION_STRIDE = 2**33


def nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [asc_nulls_last(quote(name)) for name in columns]


def sort_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Sort ascending with nulls last; strings sort by code point."""
    return df.orderBy(*nulls_last(columns))


def number_rows(sorted_df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Prepend a consecutive, zero-based row number column to a sorted DataFrame.

    Rows are numbered within each partition, and only one count per partition is collected to
    compute global offsets. The result stays sorted and can be written directly.
    """
    with_ids = checkpoint(sorted_df.withColumn("_id", monotonically_increasing_id()))
    partition_id = f"int(_id DIV {_PARTITION_STRIDE})"
    sizes = dict(with_ids.groupBy(expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return with_ids.selectExpr(
        f"{offset_expr} + _id % {_PARTITION_STRIDE} AS {quote(output_col)}",
        *map(quote, sorted_df.columns),
    )
