"""Row numbering for groups that may be too large for one task and contain many duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from ordermart.operators.running import running_sum
from ordermart.workspace import stage, staged


@staged
def with_places(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``place``, a consecutive 0-based row number within each key.

    ``order_by`` lists SQL expressions. Tied rows are numbered in arbitrary order and are
    distributed across tasks like any other rows.
    """
    # Materialize before sorting so a retried task cannot send a row to a different range partition.
    with_tiebreaker = stage(df.withColumn("_tie", monotonically_increasing_id()))
    numbered = running_sum(with_tiebreaker, keys, [*order_by, "_tie"], {"place": "1"})
    return numbered.drop("_tie").withColumn("place", col("place") - 1)
