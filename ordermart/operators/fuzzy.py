"""An exact edit-distance join that avoids a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.functions.quoting import quote


def join_within_distance(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return the distinct row pairs whose strings are within Levenshtein distance ``max_distance``.

    The result has ``distance`` and the columns of both sides, whose names must not overlap.

    Each right string is split into ``max_distance + 1`` segments. In any match, at least one
    segment is unchanged and its shift is bounded (Li, Deng, Wang and Feng, 2011). An equi-join on
    segments therefore finds every pair, with a fixed number of join keys per string of any length.
    """
    num_segments = max_distance + 1
    start = f"_length * _piece_no DIV {num_segments}"
    width = f"_length * (_piece_no + 1) DIV {num_segments} - {start}"
    segment_indices = f"explode(sequence(0, {max_distance})) AS _piece_no"
    left_sql = quote(left_column)
    right_sql = quote(right_column)

    indexed = right.selectExpr(
        "*", f"length({right_sql}) AS _length", segment_indices
    ).selectExpr(
        "*", f"substring({right_sql}, int({start} + 1), int({width})) AS _piece"
    )
    # Segment i can be assumed to have at most i edits before it and max_distance - i after it.
    length_diff = f"length({left_sql}) - _length"
    edits_after = f"({max_distance} - _piece_no)"
    shift_range = f"greatest(-_piece_no, {length_diff} - {edits_after}), least(_piece_no, {length_diff} + {edits_after})"
    length_range = f"greatest(length({left_sql}) - {max_distance}, 0), length({left_sql}) + {max_distance}"
    probes = (
        left.selectExpr("*", f"explode(sequence({length_range})) AS _length")
        .selectExpr("*", segment_indices)
        .selectExpr("*", f"explode(sequence({shift_range})) AS _shift")
        .selectExpr(
            "*",
            f"substring({left_sql}, int({start} + _shift + 1), int({width})) AS _piece",
        )
    )
    return (
        probes.join(indexed, ["_length", "_piece_no", "_piece"])
        .selectExpr(
            *map(quote, [*left.columns, *right.columns]),
            f"levenshtein({left_sql}, {right_sql}) AS distance",
        )
        .filter(f"distance <= {max_distance:d}")
        .distinct()
    )
