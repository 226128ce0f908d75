"""Current state, resolved from the append-only stores.

Loads only append, and records are deduplicated to their latest version on read, so late-arriving
and duplicate files are safe to load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.cells import strip_tabs
from ordermart.functions.values import net_amount
from ordermart.operators.latest import latest_per_key
from ordermart.schemas import ORDERS, REFUNDS, SETTLEMENTS
from ordermart.sources.catalog import read_table
from ordermart.sources.tables import save_table

LINE_KEY = ("sub_order_id",)

# A line's current version is its greatest row by these columns. order_id comes first because a
# line that appears under two orders was moved to the one with the higher ID.
SNAPSHOT_ORDER = ("order_id", "downloaded_at", "row_id")
SETTLEMENT_ORDER = ("settled_at", "row_id")
CLAIM_ORDER = ("claim_completed_at", "row_id")

DEAL_ATTRIBUTES = ("shop", "item_id", "affiliate", "leader", "plan_name", "settled_at")
DEAL_AMOUNTS = ("deal_amount", "commission", "service_fee")


def get_latest_orders(snapshots: DataFrame) -> DataFrame:
    """Return the current version of each order line."""
    return latest_per_key(snapshots, LINE_KEY, SNAPSHOT_ORDER).drop("row_id")


def normalize_line_ids(df: DataFrame) -> DataFrame:
    """Drop settlements or claims with a null line ID, and strip tabs so IDs match the orders."""
    return df.filter("sub_order_id IS NOT NULL").withColumn(
        "sub_order_id", strip_tabs("sub_order_id")
    )


def get_latest_settlements(settlements: DataFrame) -> DataFrame:
    """Return the latest settlement for each order line."""
    return latest_per_key(normalize_line_ids(settlements), LINE_KEY, SETTLEMENT_ORDER)


def get_latest_refunds(claims: DataFrame) -> DataFrame:
    """Return the latest refund claim for each line by completion time, regardless of status."""
    return latest_per_key(normalize_line_ids(claims), LINE_KEY, CLAIM_ORDER)


def compute_net_settlements(settlements: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the *deals*: each settled line's latest settlement, net of its latest refund claim."""
    refunds = get_latest_refunds(claims).selectExpr(
        "sub_order_id",
        "true AS has_claim",
        *(f"returned_{name}" for name in DEAL_AMOUNTS),
    )
    return compute_net_amounts(
        get_latest_settlements(settlements).join(refunds, "sub_order_id", "left")
    )


def compute_net_amounts(settlements_with_refunds: DataFrame) -> DataFrame:
    """Compute net amounts from settlements joined with ``has_claim`` and the refunded amounts."""
    return settlements_with_refunds.select(
        "sub_order_id",
        *DEAL_ATTRIBUTES,
        expr("coalesce(has_claim, false) AS has_claim"),
        *(
            net_amount(name, f"returned_{name}").alias(f"net_{name}")
            for name in DEAL_AMOUNTS
        ),
    )


def with_affiliate_cost(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Add ``affiliate_cost``, net commission plus net service fee; null on lines without a deal."""
    costs = deals.selectExpr(
        "sub_order_id", "net_commission + net_service_fee AS affiliate_cost"
    )
    return lines.join(costs, "sub_order_id", "left")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current order lines from ``data_dir``."""
    return get_latest_orders(read_table(spark, data_dir, ORDERS.store))


def read_paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current order lines from ``data_dir``, keeping only paid lines."""
    return read_lines(spark, data_dir).filter("paid_at IS NOT NULL")


def current_order_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the order store to the current version of each line.

    The written table keeps ``row_id``, so it can serve as an order store itself.
    """
    compacted = latest_per_key(
        read_table(spark, data_dir, ORDERS.store), LINE_KEY, SNAPSHOT_ORDER
    )
    return save_table(compacted, output, "current-lines").drop("row_id")


def net_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts owed on each affiliate order line after refunds."""
    return compute_net_settlements(
        read_table(spark, data_dir, SETTLEMENTS.store),
        read_table(spark, data_dir, REFUNDS.store),
    )
