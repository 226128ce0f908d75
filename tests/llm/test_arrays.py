"""Test the array helpers against plain Python equivalents."""

from __future__ import annotations

from itertools import accumulate
from random import Random

from pyspark.sql.functions import col

from ordermart.llm.arrays import merge_spans, running_totals
from tests.support import make_df


def test_running_totals_across_block_boundaries(spark):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 1000)]
    actual = (
        make_df(spark, "v array<int>", zip(arrays))
        .select(running_totals(col("v")))
        .collect()
    )
    assert [row[0] for row in actual] == [list(accumulate(values)) for values in arrays]


def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spark):
    rng = Random(1)
    start_arrays = [[rng.randrange(40) for _ in range(size)] for size in range(12)]
    rows = [
        (starts, [start + rng.randint(1, 6) for start in starts])
        for starts in start_arrays
    ]
    df = make_df(spark, "starts array<int>, ends array<int>", rows)
    for row in df.withColumn(
        "spans", merge_spans(col("starts"), col("ends"))
    ).collect():
        covered = {pos for span in zip(row.starts, row.ends) for pos in range(*span)}
        assert [pos for span in row.spans for pos in range(*span)] == sorted(covered)
        assert all(
            left.end < right.start for left, right in zip(row.spans, row.spans[1:])
        )
