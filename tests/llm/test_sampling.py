"""Test bounded sampling against a full sort."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, xxhash64

from ordermart.llm.sampling import bounded_sample
from tests.support import rows_of


@pytest.mark.parametrize("rows", [0, 7, 301, 50_000])
def test_bounded_sample_returns_rows_with_smallest_hashes(spark, rows):
    df = spark.range(0, rows, 1, 9).withColumn("draw", xxhash64("id"))
    expected = sorted(rows_of(df, "draw", "id"))[:50]
    assert rows_of(bounded_sample(df, col("draw"), 50), "draw", "id") == expected
