"""Column completeness profiling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

from ordermart.functions.quoting import literal, quote


def _build_count_exprs(df: DataFrame) -> list[Column]:
    counts = (
        f"count({quote(name)}) AS filled_{index}"
        for index, name in enumerate(df.columns)
    )
    return [expr("count(*) AS row_count"), *map(expr, counts)]


def _unpivot_counts(counts: DataFrame, df: DataFrame) -> DataFrame:
    structs = ", ".join(
        f"named_struct('column_name', {literal(name)}, 'data_type', {literal(data_type)}, "
        f"'row_count', row_count, 'non_null', filled_{index})"
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    return counts.selectExpr(f"inline(array({structs}))")


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with ``data_type``, ``row_count`` and ``non_null``, in one pass."""
    return _unpivot_counts(df.agg(*_build_count_exprs(df)), df)


def profile_during_action(
    df: DataFrame, action: Callable[[DataFrame], object]
) -> DataFrame:
    """Run an action that reads all of ``df``, such as a write, and profile it in the same pass."""
    observation = Observation()
    action(df.observe(observation, *_build_count_exprs(df)))
    counts = (f"{count}L AS {name}" for name, count in observation.get.items())
    return _unpivot_counts(df.sparkSession.sql(f"SELECT {', '.join(counts)}"), df)


def profile_with_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the ``profile`` plus ``distinct_values``, each column's exact non-null cardinality.

    All columns are unpivoted and aggregated by column and value, so the table is read once and
    frequent values are combined before the shuffle.
    """
    # Adding zero normalizes -0.0 to 0.0 before the cast to string.
    string_exprs = ", ".join(
        f"string({quote(name)}{' + 0' if data_type in ('float', 'double') else ''})"
        for name, data_type in df.dtypes
    )
    counts = (
        df.selectExpr(f"posexplode(array({string_exprs})) AS (position, cell)")
        .groupBy("position", "cell")
        .agg(expr("count(*) AS cells"))
        .groupBy("position")
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(cells) FILTER (WHERE cell IS NOT NULL) AS non_null"),
            expr("count(cell) AS distinct_values"),
        )
    )
    schema_rows = ", ".join(
        f"({index}, {literal(name)}, {literal(data_type)})"
        for index, (name, data_type) in enumerate(df.dtypes)
    )
    schema_df = df.sparkSession.sql(
        f"VALUES {schema_rows} AS listed(position, column_name, data_type)"
    )
    metrics = ("row_count", "non_null", "distinct_values")
    return schema_df.join(counts, "position", "left").selectExpr(
        "column_name",
        "data_type",
        *(f"coalesce({name}, 0) AS {name}" for name in metrics),
    )
