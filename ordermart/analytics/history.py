"""Change history and point-in-time reports derived from the snapshot log.

The log is first deduplicated to one *version* per line and download, which is safe for any number
of duplicates. Versions are then range-partitioned into evenly sized blocks, so window partitions
stay small regardless of how many versions a line has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest

from ordermart.functions.quoting import literal, quote, quote_identifiers
from ordermart.functions.times import truncate_to_month, seconds_between
from ordermart.functions.values import money_sum, safe_divide
from ordermart.operators.asof import join_as_of
from ordermart.operators.latest import latest_per_key
from ordermart.operators.running import (
    running_sum,
    with_adjacent_value,
    with_range_block,
)
from ordermart.plans.current import LINE_KEY, SNAPSHOT_ORDER, normalize_line_ids
from ordermart.schemas import ORDERS, SETTLEMENTS
from ordermart.sources.catalog import read_table
from ordermart.sources.tables import save_table
from ordermart.workspace import stage

TRACKED_COLUMNS = (
    "order_id",
    "status",
    "amount_payable",
    "refund_status",
    "refund_amount",
)

_VERSION_ORDER = ("downloaded_at",)


def get_line_versions(snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots to one row per line and download time."""
    return latest_per_key(
        snapshots, [*LINE_KEY, "downloaded_at"], ["order_id", "row_id"]
    )


def _with_range_blocks(versions: DataFrame) -> DataFrame:
    return with_range_block(versions, [*LINE_KEY, *_VERSION_ORDER], "_range")


def _with_previous_value(df: DataFrame, value_sql: str, output_col: str) -> DataFrame:
    return with_adjacent_value(
        df, LINE_KEY, _VERSION_ORDER, value_sql, output_col, "_range"
    )


def _filter_changed_versions(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep each line's first version and any whose ``columns`` differ from the previous version.

    The result includes the ``_range`` block column.
    """
    state_sql = f"struct({quote_identifiers(columns)})"
    with_previous = _with_previous_value(
        _with_range_blocks(versions), state_sql, "_before"
    )
    return stage(with_previous.filter(f"NOT {state_sql} <=> _before").drop("_before"))


def build_state_periods(
    snapshots: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per line and period of constant ``tracked_cols``."""
    versions = get_line_versions(snapshots).selectExpr(
        *LINE_KEY, *_VERSION_ORDER, *map(quote, tracked_cols)
    )
    period_starts = _filter_changed_versions(versions, tracked_cols)
    periods = with_adjacent_value(
        period_starts,
        LINE_KEY,
        _VERSION_ORDER,
        "downloaded_at",
        "valid_to",
        "_range",
        ahead=True,
    )
    return running_sum(
        periods, LINE_KEY, _VERSION_ORDER, {"period_no": "1"}, "_range"
    ).selectExpr(
        *LINE_KEY,
        "int(period_no) AS period_no",
        "downloaded_at AS valid_from",
        "valid_to",
        *map(quote, tracked_cols),
    )


def detect_field_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per field ``filled``, ``cleared`` or ``altered`` since the prior version."""
    fields = [
        name
        for name in ORDERS.store_columns
        if name not in (*LINE_KEY, "downloaded_at")
    ]
    versions = get_line_versions(snapshots).selectExpr(
        *LINE_KEY,
        *_VERSION_ORDER,
        f"struct(downloaded_at, {quote_identifiers(fields)}) AS new",
    )
    version_pairs = _with_previous_value(
        _with_range_blocks(versions), "new", "old"
    ).filter("old IS NOT NULL")
    changes_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, struct({literal(name)} AS column_name, "
        f"CASE WHEN old.{name} IS NULL THEN 'filled' WHEN new.{name} IS NULL THEN 'cleared' "
        "ELSE 'altered' END AS change))"
        for name in fields
    )
    return version_pairs.selectExpr(
        *LINE_KEY,
        "downloaded_at",
        "old.downloaded_at AS previous_downloaded_at",
        f"inline(array_compact(array({changes_sql})))",
    ).select(
        *LINE_KEY, "downloaded_at", "column_name", "previous_downloaded_at", "change"
    )


def compute_status_transitions(snapshots: DataFrame) -> DataFrame:
    """Aggregate status transitions per shop and status pair.

    Returns the transition count, the mean hours spent in the source status, and the share of all
    transitions out of that status.
    """
    versions = get_line_versions(snapshots).select(
        *LINE_KEY, *_VERSION_ORDER, "shop", "status"
    )
    status_changes = _filter_changed_versions(
        versions.filter("status IS NOT NULL"), ["status"]
    )
    transitions = (
        _with_previous_value(
            status_changes,
            "struct(status AS from_status, downloaded_at AS since)",
            "earlier",
        )
        .filter("earlier IS NOT NULL")
        .selectExpr("shop", "earlier.*", "status AS to_status", "downloaded_at")
    )
    return (
        transitions.withColumn("seconds", seconds_between("since", "downloaded_at"))
        .groupBy("shop", "from_status", "to_status")
        .agg(
            expr("count(*) AS moves"),
            safe_divide("sum(seconds)", "3600 * count(*)").alias("mean_hours"),
        )
        .withColumn(
            "share",
            safe_divide("moves", "sum(moves) OVER (PARTITION BY shop, from_status)"),
        )
    )


def get_month_end_states(
    snapshots: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return line counts and amounts per shop and status as of each month end.

    Each line is deduplicated to its highest-ranked snapshot per month by ``SNAPSHOT_ORDER``. The
    highest-ranked snapshot to date is then forward-filled until the next month with a snapshot, so
    a single scan of the log covers all months.
    """
    first_month_sql, last_month_sql = (
        f"DATE '{month.replace(day=1)}'" for month in (first_month, last_month)
    )
    with_month = snapshots.withColumn(
        "seen", greatest(truncate_to_month("downloaded_at"), expr(first_month_sql))
    )
    monthly_snapshots = latest_per_key(
        with_month.filter(f"seen <= {last_month_sql}"),
        [*LINE_KEY, "seen"],
        SNAPSHOT_ORDER,
    )
    line_window = "OVER (PARTITION BY sub_order_id ORDER BY seen)"
    state_sql = f"struct({quote_identifiers(SNAPSHOT_ORDER)}, shop, status, amount_payable, refund_amount)"
    return (
        monthly_snapshots.selectExpr(
            "seen",
            f"coalesce(add_months(lead(seen) {line_window}, -1), {last_month_sql}) AS until",
            f"max({state_sql}) {line_window} AS state",
        )
        .selectExpr(
            "explode(sequence(seen, until, INTERVAL '1' MONTH)) AS month", "state.*"
        )
        .groupBy("month", "shop", "status")
        .agg(
            expr("count(*) AS lines"),
            money_sum("amount_payable", "amount"),
            money_sum("refund_amount", "refunds"),
        )
    )


def get_states_as_of_settlement(
    settlements: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Join each settlement to the version of its line as of the settlement time."""
    deduped_settlements = latest_per_key(
        normalize_line_ids(settlements), [*LINE_KEY, "settled_at"], ["row_id"]
    )
    return join_as_of(
        deduped_settlements.select(*LINE_KEY, "settled_at", "affiliate", "commission"),
        snapshots.select(
            *LINE_KEY, *SNAPSHOT_ORDER, "status", "amount_payable", "refund_amount"
        ),
        keys=LINE_KEY,
        event_time="settled_at",
        version_time="downloaded_at",
        version_order=SNAPSHOT_ORDER,
    ).drop("order_id", "row_id")


def order_line_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a history table with a validity period for each state of a line."""
    return save_table(
        build_state_periods(read_table(spark, data_dir, ORDERS.store)),
        output,
        "history",
    )


def snapshot_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field-level changes to each line between consecutive downloads."""
    return detect_field_changes(read_table(spark, data_dir, ORDERS.store))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report status transitions and mean time in status for each shop."""
    return compute_status_transitions(read_table(spark, data_dir, ORDERS.store))


def month_end_line_states(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 8, 1),
) -> DataFrame:
    """Report the order book as of each month end."""
    return get_month_end_states(
        read_table(spark, data_dir, ORDERS.store), first_month, last_month
    )


def line_state_at_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each line's recorded state at the time its commission was settled."""
    return get_states_as_of_settlement(
        read_table(spark, data_dir, SETTLEMENTS.store),
        read_table(spark, data_dir, ORDERS.store),
    )
