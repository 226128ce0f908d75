"""Deterministic, bounded-size sampling for fitting models and building indexes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def bounded_sample(
    df: DataFrame, id_hash: Column, size: int, row_count: int | None = None
) -> DataFrame:
    """Return up to ``size`` rows with the smallest ``id_hash``, a 64-bit hash of a unique id.

    A plain top-k sends ``size`` rows from every partition to one task. To avoid that, rows are
    pre-filtered by a hash threshold derived from ``row_count`` (counted if omitted), so only about
    ``2 * size`` rows are shuffled in total. The probability that too few rows pass is below 1e-30.
    """
    row_count = df.count() if row_count is None else row_count
    oversample_size = 2 * size + 200
    if oversample_size < row_count:
        df = df.filter(id_hash < oversample_size * 2**64 // row_count - 2**63)
    return df.orderBy(id_hash).limit(size)
