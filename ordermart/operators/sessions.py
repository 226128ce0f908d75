"""Sessionization of events per key, based on an inactivity gap.

Events are pre-aggregated into time slots as long as the gap. A slot never contains two sessions,
so the window that merges slots processes at most one row per time slot, even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote, quote_identifiers


def aggregate_event_slots(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Return the first and last timestamp and event count per key and slot. Supports streaming."""
    elapsed = f"({quote(time_col)} - TIMESTAMP_NTZ '0001-01-01 00:00:00')"
    slot = expr(f"{elapsed} DIV INTERVAL '{gap_minutes:d}' MINUTE AS slot")
    return events.groupBy(*keys, slot).agg(
        expr(f"min({quote(time_col)}) AS first_at"),
        expr(f"max({quote(time_col)}) AS last_at"),
        expr("count(*) AS events"),
    )


def merge_slots_into_sessions(
    slots: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Return one row per session, with ``session_start``, ``session_end`` and ``events``.

    Previously computed sessions can also be passed as slots, and may overlap other slots.
    """
    window_spec = f"PARTITION BY {quote_identifiers(keys)} ORDER BY first_at"
    window = f"OVER ({window_spec})"
    preceding_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        slots.selectExpr("*", f"first_at - max(last_at) {preceding_window} AS pause")
        .selectExpr(
            "*",
            f"count_if(pause > INTERVAL '{gap_minutes:d}' MINUTE) {window} AS session",
        )
        .groupBy(*keys, "session")
        .agg(
            expr("min(first_at) AS session_start"),
            expr("max(last_at) AS session_end"),
            expr("sum(events) AS events"),
        )
        .drop("session")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_minutes: int
) -> DataFrame:
    """Group events into sessions. Values in ``time_col`` must be non-null."""
    return merge_slots_into_sessions(
        aggregate_event_slots(events, keys, time_col, gap_minutes), keys, gap_minutes
    )
