"""Point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermart.functions.quoting import quote, quote_identifiers
from ordermart.operators.joins import matching
from ordermart.operators.latest import latest_per_key
from ordermart.operators.running import running_max


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time: str,
    version_time: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Join each event to the version of its key that was in effect at the event time.

    Among versions at or before that time, the greatest by ``version_order`` is selected; those
    columns must not be null. If there is no such version, the added columns are null.

    Both sides are unioned into one timeline per key and scanned in daily blocks, which avoids
    joining each event to every version.
    """
    quoted_keys = [quote(key) for key in keys]
    value_columns = [name for name in versions.columns if name not in keys]
    matched_versions = matching(versions, events, keys)
    version_rows = latest_per_key(
        matched_versions, [*keys, version_time], version_order
    ).selectExpr(
        *quoted_keys,
        f"{quote(version_time)} AS _time",
        "false AS _is_event",
        f"struct(struct({quote_identifiers(version_order)}) AS standing, "
        f"struct({quote_identifiers(value_columns)}) AS state) AS _version",
    )
    event_rows = events.selectExpr(
        "*", f"{quote(event_time)} AS _time", "true AS _is_event"
    )
    timeline = running_max(
        event_rows.unionByName(
            version_rows.filter("_time IS NOT NULL"), allowMissingColumns=True
        ),
        keys,
        ["_time", "_is_event"],
        {"_counting": "_version"},
        block="date(_time)",
    )
    return timeline.filter("_is_event").selectExpr(
        *map(quote, events.columns), "_counting.state.*"
    )
