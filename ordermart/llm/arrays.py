"""Array expressions that scale near-linearly with array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    element_at,
    flatten,
    get,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

_BLOCK_SIZE = 256


def record(**fields: Column) -> Column:
    """Build a struct from named fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return the 0-based slice ``[start, end)`` without accessing the other elements."""
    sliced = transform(
        sequence(start, end - 1), lambda index: values[index.cast("int")]
    )
    return when(end > start, sliced).otherwise(F.array())


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, value: acc + value)


def _running_totals_from(start: Column, values: Column) -> Column:
    """Return ``start`` followed by each running total. Every step copies the accumulator array."""
    return aggregate(
        values,
        F.array(start.cast("long")),
        lambda acc, value: concat(acc, F.array(element_at(acc, -1) + value)),
    )


def running_totals(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array, block by block."""

    def split_into_blocks(array: Column) -> Column:
        size = F.size(array)
        starts = sequence(lit(0), size, lit(_BLOCK_SIZE))
        return transform(
            starts,
            lambda start: slice_array(array, start, least(start + _BLOCK_SIZE, size)),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        offsets = _running_totals_from(lit(0), transform(blocks, total))
        prefix_sums = zip_with(
            blocks,
            offsets,
            lambda block, offset: F.slice(
                _running_totals_from(offset, block), 2, _BLOCK_SIZE
            ),
        )
        return flatten(F.slice(prefix_sums, 1, F.size(blocks)))

    return bind(bind(values, split_into_blocks), accumulate_blocks)


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent half-open spans into a sorted array of ``(start, end)``.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """

    def merge(pairs: Column) -> Column:
        start_pairs = F.filter(
            pairs, lambda pair, i: (i == 0) | (pair["start"] > get(pairs, i - 1)["end"])
        )
        end_pairs = F.filter(
            pairs,
            lambda pair, i: coalesce(
                get(pairs, i + 1)["start"] > pair["end"], lit(True)
            ),
        )
        return zip_with(
            start_pairs,
            end_pairs,
            lambda first, last: record(start=first["start"], end=last["end"]),
        )

    sorted_bounds = zip_with(
        sort_array(starts),
        sort_array(ends),
        lambda start, end: record(start=start, end=end),
    )
    return bind(sorted_bounds, merge)
