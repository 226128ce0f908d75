"""Bloom filtering to drop non-matching rows before a join shuffles them.

The filter is stored as a table of 64-bit words. Its size is bounded, so it is always broadcast.
Too many keys only raise the false positive rate. An exact join must follow to remove false positives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from ordermart.functions.quoting import quote
from ordermart.workspace import stage

_KEYS_PER_WORD = 8


def bloom_filter_by_keys(
    dfs: Iterable[DataFrame], keys: DataFrame, key: str, max_words: int = 1_000_000
) -> list[DataFrame]:
    """Filter each DataFrame to rows whose ``key`` occurs in ``keys``, allowing false positives.

    Matching is null-safe. None of ``dfs`` is shuffled. ``keys`` is read twice.
    """
    bloom_filter, might_contain = _build_bloom_filter(keys, key, max_words)
    return [df.join(bloom_filter, might_contain, "left_semi") for df in dfs]


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str, max_words: int = 1_000_000
) -> tuple[DataFrame, DataFrame]:
    """Split into rows that pass ``bloom_filter_by_keys`` and the rest. No key appears in both."""
    bloom_filter, might_contain = _build_bloom_filter(keys, key, max_words)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def _build_bloom_filter(
    keys: DataFrame, key: str, max_words: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter table and the join condition that tests membership."""
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, max_words)
    key_hash = f"xxhash64(string({quote(key)}))"
    word_index = f"shiftrightunsigned({key_hash}, 18) % {num_words}"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = stage(
        keys.groupBy(expr(f"{word_index} AS _word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    might_contain = expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return broadcast(bloom_filter), might_contain
