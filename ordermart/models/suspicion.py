"""Fraud risk scoring for affiliates, based on signals of fake orders.

Each order is checked for four risk signals. Affiliates are scored by how unlikely their flagged
order counts are under the baseline rate across all affiliates. Using the raw share of flagged
orders would rank low-volume affiliates with a single refund highest. The score prioritises manual
review and is not proof of fraud.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.analytics.links import extract_order_parcels
from ordermart.functions.values import count_sum, money_sum
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import lookup, matching
from ordermart.operators.sessions import sessionize
from ordermart.plans.current import (
    LINE_KEY,
    get_latest_orders,
    get_latest_settlements,
    compute_net_settlements,
)
from ordermart.sources.catalog import Stores, read_stores
from ordermart.workspace import checkpoint, stage

RISK_SIGNALS = ("refund", "burst", "shared_parcel", "same_place")

_BURST_GAP_MINUTES = 30
_BURST_ORDERS = 5
_LINE_COLUMNS = (
    "order_id",
    "sub_order_id",
    "tracking_no",
    "line_tracking_no",
    "refund_amount",
    "province",
    "city",
    "district",
)


def count_flagged_orders(stores: Stores) -> DataFrame:
    """Compute each affiliate's order count, net commission and flagged orders per risk signal.

    Counts orders rather than lines, because the lines of an order naturally share a timestamp,
    parcel and destination. ``refund``: the order has a claim or a refund. ``burst``: it belongs to
    a run of five or more orders at most 30 minutes apart. ``shared_parcel``: one of its order-level
    or line-level tracking numbers also appears on another order. ``same_place``: it ships to the
    affiliate's most frequent district, excluding the first such order.
    """
    lines = stage(get_latest_orders(stores.orders).select(*_LINE_COLUMNS))
    parcels = extract_order_parcels(lines)
    shared_parcels = (
        parcels.groupBy("parcel")
        .agg(expr("min(order_id) != max(order_id) AS shared"))
        .filter("shared")
    )
    shared_parcel_orders = matching(parcels, shared_parcels, ["parcel"]).selectExpr(
        "order_id", "true AS shared"
    )
    creation_times = get_latest_settlements(stores.settlements).select(
        *LINE_KEY, "created_at"
    )
    deals = (
        compute_net_settlements(stores.settlements, stores.refunds)
        .join(creation_times, "sub_order_id")
        .join(lines, "sub_order_id", "left")
    )
    destination = "IF(district IS NULL, NULL, struct(province, city, district))"
    orders = stage(
        lookup(deals, shared_parcel_orders.distinct(), ["order_id"])
        .groupBy("affiliate", expr("coalesce(order_id, sub_order_id) AS order_id"))
        .agg(
            money_sum("net_commission"),
            expr("bool_or(has_claim OR refund_amount IS NOT NULL) AS refunded"),
            expr("bool_or(shared) AS shared"),
            expr("min(created_at) AS created_at"),
            expr(f"min({destination}) AS place"),
        )
    )
    destination_totals = orders.groupBy("affiliate", "place").agg(
        expr("count(*) AS orders"),
        money_sum("net_commission"),
        expr("count_if(refunded) AS refund"),
        expr("count_if(shared) AS shared_parcel"),
        expr("greatest(count(place) - 1, 0) AS same_place"),
    )
    timestamped_orders = orders.filter("created_at IS NOT NULL")
    bursts = (
        sessionize(timestamped_orders, ["affiliate"], "created_at", _BURST_GAP_MINUTES)
        .filter(f"events >= {_BURST_ORDERS}")
        .selectExpr("affiliate", "events AS burst")
    )
    return (
        union_by_name([destination_totals, bursts])
        .groupBy("affiliate")
        .agg(
            count_sum("orders"),
            money_sum("net_commission"),
            *map(count_sum, ("refund", "burst", "shared_parcel")),
            expr("max(same_place) AS same_place"),
        )
    )


def _log_likelihood_ratio_sql(signal: str, baseline_rate: float) -> str:
    """Build SQL for a count's binomial log-likelihood ratio against the baseline; 0 if below it."""
    unflagged = f"(orders - {signal})"
    rate = f"double('{baseline_rate!r}')"
    flagged_term = f"{signal} * ln({signal} / (orders * {rate}))"
    unflagged_term = (
        f"coalesce({unflagged} * ln({unflagged} / (orders * (1 - {rate}))), 0)"
    )
    return f"IF({signal} > orders * {rate}, {flagged_term} + {unflagged_term}, 0)"


def score_affiliates(counts: DataFrame, threshold: float) -> DataFrame:
    """Compute signal rates, a ``score`` and its top contributor from ``count_flagged_orders``."""
    counts = checkpoint(counts)
    totals = counts.agg(*map(count_sum, ("orders", *RISK_SIGNALS))).first()
    signal_scores = ", ".join(
        f"struct({_log_likelihood_ratio_sql(signal, (totals[signal] + 1) / (totals.orders + 2))} AS surprise, "
        f"'{signal}' AS mark)"
        for signal in RISK_SIGNALS
    )
    return (
        counts.selectExpr("*", f"array({signal_scores}) AS evidence")
        .selectExpr(
            "*",
            "aggregate(evidence.surprise, 0D, (total, part) -> total + part) AS score",
        )
        .selectExpr(
            "affiliate",
            "orders",
            "net_commission",
            *(f"{signal} / orders AS {signal}_rate" for signal in RISK_SIGNALS),
            "score",
            "IF(score > 0, array_max(evidence).mark, NULL) AS main_reason",
            f"score >= {threshold:f} AS needs_review",
        )
    )


def suspicious_affiliates(
    spark: SparkSession, data_dir: str, threshold: float = 10.0
) -> DataFrame:
    """Return every affiliate's risk score, used to select commissions for review.

    A score of 10 means that the observed counts are about 22,000 times more likely under the
    affiliate's own rates than under the baseline rates.
    """
    return score_affiliates(
        count_flagged_orders(read_stores(spark, data_dir)), threshold
    )
