"""Running aggregates that avoid processing a whole group in one task.

Each group is split into consecutive *blocks*. One window runs within each block; a second runs over
one summary row per block to compute the aggregate of all preceding blocks.

``order_by`` lists SQL expressions, sorted ascending, and should have no ties. ``values`` maps each
output column to the SQL expression to aggregate, including the current row. ``block`` is a SQL
expression that is non-decreasing in sort order, such as the date of a timestamp. If it is omitted,
range partitioning creates evenly sized blocks, at the cost of a sort and a checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ordermart.functions.quoting import quote, quote_identifiers
from ordermart.workspace import checkpoint

BLOCK = "_block"


class _AggregateTemplates(NamedTuple):
    """SQL templates to aggregate over a window, summarize a block and combine partial results."""

    window: str
    summary: str
    combine: str


_SUM = _AggregateTemplates(
    "sum({value})",
    "sum({value})",
    "coalesce({earlier} + {inside}, {inside}, {earlier})",
)
_MAX = _AggregateTemplates(
    "max({value})", "max({value})", "greatest({earlier}, {inside})"
)
_LAST = _AggregateTemplates(
    "last({value}, true)",
    "max_by({value}, IF({value} IS NULL, NULL, {order}))",
    "coalesce({inside}, {earlier})",
)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    block: str | None = None,
) -> DataFrame:
    """Add running totals per key. Summing ``1`` numbers the rows; ``keys`` may be empty."""
    return _with_running_aggregate(_SUM, df, keys, order_by, values, block)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    block: str | None = None,
) -> DataFrame:
    """Add the running maximum per key."""
    return _with_running_aggregate(_MAX, df, keys, order_by, values, block)


def running_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    block: str | None = None,
) -> DataFrame:
    """Add the most recent non-null value per key (forward fill)."""
    return _with_running_aggregate(_LAST, df, keys, order_by, values, block)


def with_block(df: DataFrame, keys: Sequence[str], block: str) -> DataFrame:
    """Add the ``BLOCK`` struct column if it is missing, with ``keys`` in its ``owner`` field.

    Running aggregates drop this column. They need no extra shuffle or sort for rows that are
    already partitioned by it, and sorted by it and ``order_by``.
    """
    if BLOCK in df.columns:
        return df
    key_struct = f"struct({quote_identifiers(keys) or 0})"
    return df.selectExpr(
        "*", f"named_struct('owner', {key_struct}, 'place', {block}) AS {BLOCK}"
    )


def with_range_block(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range-partition evenly by ``order_by`` and add the partition ID as ``output_col``.

    Range boundaries are sampled, so the result is checkpointed to keep IDs stable across reads.
    """
    partitioned = df.repartitionByRange(*map(F.expr, order_by))
    return checkpoint(partitioned.withColumn(output_col, spark_partition_id()))


def with_adjacent_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
    block: str,
    ahead: bool = False,
) -> DataFrame:
    """Add the lag of ``value`` per key as ``output_col``, or its lead if ``ahead`` is set.

    ``block`` is a column added by ``with_range_block`` over ``keys`` and ``order_by``. Adjacent
    blocks need only each other's boundary rows, so one row per block is carried over.
    """
    offset_fn, boundary_fn = ("lead", "min_by") if ahead else ("lag", "max_by")
    key_list = ", ".join(map(quote, keys))
    order = ", ".join(order_by)
    boundary_expr = f"{boundary_fn}(struct(struct({key_list}) AS owner, {value} AS value), ({key_list}, {order}))"
    boundaries = (
        df.groupBy(block)
        .agg(F.expr(f"{boundary_expr} AS edge"))
        .selectExpr(block, f"{offset_fn}(edge) OVER (ORDER BY {block}) AS _carried")
    )
    window = f"OVER (PARTITION BY {block}, {key_list} ORDER BY {order})"
    boundary_value = f"IF(_carried.owner <=> struct({key_list}), _carried.value, NULL)"
    adjacent = f"IF({offset_fn}(true) {window}, {offset_fn}({value}) {window}, {boundary_value}) AS {quote(output_col)}"
    return df.join(boundaries, block).selectExpr(*map(quote, df.columns), adjacent)


def _with_running_aggregate(
    templates: _AggregateTemplates,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, str],
    block: str | None,
) -> DataFrame:
    columns = [quote(name) for name in df.columns if name != BLOCK]
    key_cols = [quote(key) for key in keys]
    if block is None:
        block = "_range"
        df = with_range_block(df, [*key_cols, *order_by], block)
    order = ", ".join(order_by)
    indices = range(len(values))

    rows = with_block(df, keys, block).selectExpr(
        *columns,
        BLOCK,
        *(f"{value} AS _value_{index}" for index, value in enumerate(values.values())),
    )

    def apply_window(
        input_df: DataFrame, keep_cols: Sequence[str], window: str, prefix: str
    ) -> DataFrame:
        agg_exprs = (
            templates.window.format(value=f"_value_{index}") for index in indices
        )
        window_exprs = (
            f"{expr} OVER ({window}) AS {prefix}_{index}"
            for index, expr in enumerate(agg_exprs)
        )
        return input_df.selectExpr(*keep_cols, "_block", *window_exprs)

    summaries = rows.groupBy("_block").agg(
        *(
            F.expr(
                f"{templates.summary.format(value=value, order=f'({order})')} AS {value}"
            )
            for value in (f"_value_{index}" for index in indices)
        )
    )
    preceding_blocks = apply_window(
        summaries,
        [],
        "PARTITION BY _block.owner ORDER BY _block.place "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
        "_earlier",
    )
    within_block = apply_window(
        rows,
        columns,
        f"PARTITION BY _block ORDER BY {order} ROWS UNBOUNDED PRECEDING",
        "_inside",
    )
    output_exprs = (
        templates.combine.format(earlier=f"_earlier_{index}", inside=f"_inside_{index}")
        + f" AS {quote(name)}"
        for index, name in enumerate(values)
    )
    return within_block.join(preceding_blocks, "_block", "left").selectExpr(
        *columns, *output_exprs
    )
