"""Data quality diagnostics for the mart: join fan-out, lost values and inconsistent orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.operators.joins import lookup
from ordermart.operators.latest import latest_per_key
from ordermart.plans import enrich
from ordermart.plans.current import (
    LINE_KEY,
    SNAPSHOT_ORDER,
    get_latest_orders,
    net_commissions,
    read_lines,
)
from ordermart.schemas import AFFILIATES, COUPONS, ORDERS, PRODUCTS, Lookup
from ordermart.sources.catalog import Lookups, read_lookups, read_table

# Fields that should never revert to null once set. If one does, the download failed.
PERSISTENT_FIELDS = (
    "shop",
    "ordered_at",
    "paid_at",
    "shipped_at",
    "item_id",
    "sku_id",
    "quantity",
    "province",
    "city",
    "district",
    "purchase_price",
    "amount_payable",
)

# Fields repeated on every line of an order.
ORDER_LEVEL_FIELDS = (
    "shop",
    "ordered_at",
    "total_price",
    "shipping_fee",
    "discount_detail",
)

# Timestamp pairs in which the second must not precede the first.
ORDERED_TIMESTAMP_PAIRS = (
    ("ordered_at", "paid_at"),
    ("paid_at", "shipped_at"),
    ("shipped_at", "closed_at"),
    ("refund_requested_at", "refund_updated_at"),
)


def find_lookup_fanout(
    lines: DataFrame, deals: DataFrame, lookups: Lookups
) -> DataFrame:
    """Return the order lines duplicated in the mart, with each lookup's fan-out factor."""

    def count_duplicate_keys(df: DataFrame, spec: Lookup, count_col: str) -> DataFrame:
        key_counts = df.groupBy(*spec.keys).agg(expr(f"count(*) AS {count_col}"))
        return key_counts.filter(f"{count_col} > 1")

    line_cols = [
        "order_id",
        "sub_order_id",
        "affiliate",
        "item_id",
        "sku_id",
        "amount_payable",
    ]
    enriched = enrich.attach_commission(lines, deals)
    enriched = enrich.attach_geography(enriched, lookups.place_aliases, lookups.cities)
    enriched = enriched.groupBy(*line_cols).agg(expr("count(*) AS by_places"))
    enriched = enrich.attach_coupons(
        enriched, count_duplicate_keys(lookups.coupons, COUPONS, "by_coupons")
    )
    enriched = enrich.attach_affiliates(
        enriched, count_duplicate_keys(lookups.affiliates, AFFILIATES, "by_affiliates")
    )
    enriched = enrich.attach_products(
        enriched, count_duplicate_keys(lookups.products, PRODUCTS, "by_products")
    )
    factor_cols = ["by_coupons", "by_affiliates", "by_places", "by_products"]
    overstated = "CAST((mart_rows - 1) * coalesce(amount_payable, 0) AS DECIMAL(38, 2))"
    return (
        enriched.fillna(1, factor_cols)
        .selectExpr("*", f"{' * '.join(factor_cols)} AS mart_rows")
        .filter("mart_rows > 1")
        .selectExpr(
            *line_cols[:2],
            "mart_rows",
            *factor_cols,
            f"{overstated} AS overstated_amount",
        )
    )


def find_lost_fields(snapshots: DataFrame) -> DataFrame:
    """Return the last known value of any ``PERSISTENT_FIELDS`` that became null on a line."""
    null_field_exprs = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in PERSISTENT_FIELDS
    )
    missing_fields = get_latest_orders(snapshots).selectExpr(
        *LINE_KEY,
        "downloaded_at AS lost_at",
        f"explode(array_compact(array({null_field_exprs}))) AS column_name",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN string({name})" for name in PERSISTENT_FIELDS
    )
    previous_values = (
        lookup(snapshots, missing_fields, LINE_KEY)
        .selectExpr("*", f"CASE column_name {when_clauses} END AS last_known_value")
        .filter("last_known_value IS NOT NULL AND downloaded_at < lost_at")
    )
    return latest_per_key(
        previous_values, [*LINE_KEY, "column_name"], SNAPSHOT_ORDER
    ).selectExpr(
        *LINE_KEY, "column_name", "last_known_value", "downloaded_at AS known_at"
    )


def find_order_inconsistencies(lines: DataFrame) -> DataFrame:
    """Return one row per order and finding: conflicting fields or out-of-sequence timestamps."""
    checks = {
        f"differing {name}": f"min({name}) != max({name})"
        for name in ORDER_LEVEL_FIELDS
    }
    for first, second in ORDERED_TIMESTAMP_PAIRS:
        checks[f"{second} before {first}"] = f"bool_or({second} < {first})"
    finding_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return (
        lines.groupBy("order_id")
        .agg(expr("count(*) AS lines"), expr(f"array({finding_exprs}) AS findings"))
        .selectExpr("order_id", "explode(array_compact(findings)) AS finding", "lines")
    )


def multiplied_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that fan out on duplicate lookup keys, and the resulting overstated sales."""
    lookups = read_lookups(spark, data_dir)
    return find_lookup_fanout(
        read_lines(spark, data_dir), net_commissions(spark, data_dir), lookups
    )


def recoverable_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values missing from a line's latest snapshot but recoverable from an earlier one."""
    return find_lost_fields(read_table(spark, data_dir, ORDERS.store))


def contradictory_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with conflicting order-level fields or out-of-sequence timestamps."""
    return find_order_inconsistencies(read_lines(spark, data_dir))
