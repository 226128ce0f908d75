"""Joins that handle key skew on the left side.

None of these functions force a broadcast. Spark broadcasts the right side only if its size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides otherwise.

In a shuffle join, adaptive query execution (AQE) splits a skewed partition across tasks, but only
if each side has its own shuffle and no later step relies on the join's partitioning. A plain
equi-join with an aggregate on the same key does not qualify. The functions that rely on AQE
therefore compare with ``<=>``, which Spark partitions differently from the bare key. The salted
joins do not depend on AQE at all.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr, lit

from ordermart.functions.quoting import quote


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(on)}
    condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined.drop(*key_aliases.values())


def lookup(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Left-join ``dimension``. Duplicate dimension keys cause fan-out.

    Null keys match each other only if ``null_safe`` is set.
    """
    if not null_safe:
        dimension = dimension.dropna(subset=[quote(key) for key in on])
    return _join(df, dimension, on, "left")


def _key_hash(on: Sequence[str]) -> str:
    """Build SQL that hashes the join key as strings, so int and long keys hash identically."""
    return f"xxhash64({', '.join(f'string({quote(name)})' for name in on)})"


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt buckets it needs.

    A key is hot if it has more than half the average row count per shuffle partition. There are
    thus fewer than two hot keys per partition, which bounds the rows collected to the driver.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.selectExpr(f"{_key_hash(on)} AS key").rollup("key").count()
    top_counts = dict(counts.orderBy(desc("count")).take(2 * num_partitions))
    avg_rows = top_counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(8 * count / avg_rows)
        for key, count in top_counts.items()
        if 2 * count > avg_rows
    }


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salt_join_inputs(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: str,
    counted: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, adding a ``_salt`` key if any key is hot."""
    counted = df if counted is None else counted
    hot_keys = (
        {}
        if is_broadcastable(dimension) or is_broadcastable(counted)
        else find_hot_keys(counted, on)
    )
    if not hot_keys:
        return df, dimension, list(on)
    map_entries = ", ".join(f"{key}L, {count}" for key, count in hot_keys.items())
    num_salts = f"coalesce(try_element_at(map({map_entries}), {_key_hash(on)}), 1)"
    return (
        df.selectExpr(
            "*", f"int(pmod(xxhash64({quote(salt_by)}), {num_salts})) AS _salt"
        ),
        dimension.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"),
        [*on, "_salt"],
    )


def salted_lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: str,
    counted: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Run ``lookup``, salting hot keys by the ``salt_by`` column to spread them across tasks.

    Only dimension rows for hot keys are replicated. Keys are counted first, unless either side is
    small enough to broadcast. Pass ``counted`` to count them on a cheaper DataFrame with roughly
    the same key distribution as ``df``.
    """
    return lookup(
        *_salt_join_inputs(df, dimension, on, salt_by, counted), null_safe
    ).drop("_salt")


def salted_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_by: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Like ``salted_lookup``, but use a plain equi-join and keep ``_salt`` if any key is hot.

    A later window partitioned by ``on``, ``_salt`` and any other columns reuses the join's shuffle.
    """
    non_null_dimension = dimension.dropna(subset=[quote(key) for key in on])
    left, right, keys = _salt_join_inputs(df, non_null_dimension, on, salt_by, counted)
    return left.join(right, keys, "left")


def matching(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``keys``, using a null-safe semi join."""
    return _join(df, keys.select(*on).distinct(), on, "left_semi")


def shuffle_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Like ``matching`` for an unskewed ``key``, reusing any shuffle by that key on either side.

    ``keys`` is read twice.
    """
    quoted_key = quote(key)
    has_null = not keys.filter(f"{quoted_key} IS NULL").isEmpty()
    flagged = df.join(
        keys.select(quoted_key).distinct().withColumn("_found", lit(True)), key, "left"
    )
    matched = flagged.filter(f"_found OR ({has_null} AND {quoted_key} IS NULL)")
    return matched.select(*map(quote, df.columns))


def anti_join(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``keys``, using a null-safe anti join."""
    return _join(df, keys.select(*on).distinct(), on, "left_anti")


def apply_overrides(
    df: DataFrame,
    overrides: DataFrame,
    on: str,
    key: Column,
    replacements: Mapping[str, str],
) -> DataFrame:
    """Override column values in rows whose ``key`` matches the ``on`` column of ``overrides``.

    ``replacements`` maps target columns in ``df`` to source columns in ``overrides``. If the first
    source column is non-null, all targets are replaced together, even with nulls. Other columns of
    ``overrides`` are added unchanged.
    """
    has_override = f"{quote(next(iter(replacements.values())))} IS NOT NULL"
    override_exprs = {
        target: expr(f"IF({has_override}, {quote(source)}, {quote(target)})")
        for target, source in replacements.items()
    }
    joined = lookup(df.withColumn(on, key), overrides, [on])
    return joined.withColumns(override_exprs).drop(on, *replacements.values())
