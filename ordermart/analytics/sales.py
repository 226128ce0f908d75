"""Sales aggregations by order, shop, region and product group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.times import truncate_to_month
from ordermart.functions.values import count_sum, money_sum, safe_divide
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import lookup
from ordermart.operators.latest import first_per_key
from ordermart.plans.current import (
    LINE_KEY,
    net_commissions,
    read_lines,
    read_paid_lines,
    with_affiliate_cost,
    normalize_line_ids,
)
from ordermart.plans.enrich import apply_place_aliases, attach_deduplicated_products
from ordermart.schemas import CITIES, COUPONS, PLACE_ALIASES, PRODUCTS, SETTLEMENTS
from ordermart.sources.catalog import read_lookup, read_table
from ordermart.sources.tables import save_table
from ordermart.workspace import checkpoint


def aggregate_order_totals(
    lines: DataFrame, commissions: DataFrame, coupons: DataFrame
) -> DataFrame:
    """Aggregate lines to one row per order, counting the shipping fee and voucher only once."""
    orders = (
        with_affiliate_cost(lines, commissions)
        .groupBy("order_id")
        .agg(
            expr("min(shop) AS shop"),
            expr("min(ordered_at) AS ordered_at"),
            expr("count(*) AS lines"),
            count_sum("quantity", "units"),
            money_sum("amount_payable", "amount"),
            money_sum("refund_amount", "refunds"),
            expr("coalesce(max(shipping_fee), 0.00) AS shipping_fee"),
            money_sum("affiliate_cost"),
        )
    )
    vouchers = coupons.groupBy("order_id").agg(expr("max(voucher_amount) AS voucher"))
    return orders.join(vouchers, "order_id", "left").selectExpr(
        "* EXCEPT (affiliate_cost, voucher)",
        "coalesce(voucher, 0.00) AS voucher_amount",
        "affiliate_cost",
    )


def aggregate_daily_sales(paid_lines: DataFrame, commissions: DataFrame) -> DataFrame:
    """Aggregate sales by shop and day. Refunds and affiliate costs use the payment date."""
    return (
        with_affiliate_cost(paid_lines, commissions)
        .groupBy("shop", expr("date(paid_at) AS day"))
        .agg(
            expr("count(DISTINCT order_id) AS orders"),
            expr("count(*) AS lines"),
            count_sum("quantity", "units"),
            money_sum("amount_payable", "amount"),
            money_sum("refund_amount", "refunds"),
            money_sum("affiliate_cost"),
        )
        .selectExpr("*", "amount - refunds - affiliate_cost AS net_revenue")
    )


def build_funnel_cube(lines: DataFrame, settlements: DataFrame) -> DataFrame:
    """Cube paid, shipped, closed and refunded line counts by shop, month and affiliate flag.

    ``level`` is the grouping ID, which distinguishes subtotals from null values in the data. Its
    bits mark the rolled-up dimensions: 4 for shop, 2 for month and 1 for ``is_affiliate``.
    """
    settled = (
        normalize_line_ids(settlements)
        .selectExpr(*LINE_KEY, "true AS settled")
        .distinct()
    )
    stages = {
        "lines": "*",
        "paid": "paid_at",
        "shipped": "shipped_at",
        "closed": "closed_at",
        "refunded": "refund_amount",
    }
    # Pre-aggregate to the finest grain, because the cube expands each input row into eight.
    base_counts = (
        lines.join(settled, "sub_order_id", "left")
        .groupBy(
            "shop",
            truncate_to_month("ordered_at").alias("month"),
            expr("settled IS NOT NULL AS is_affiliate"),
        )
        .agg(*(expr(f"count({column}) AS {stage}") for stage, column in stages.items()))
    )
    return (
        base_counts.cube("shop", "month", "is_affiliate")
        .agg(expr("int(grouping_id()) AS level"), *map(count_sum, stages))
        .select("level", *base_counts.columns)
    )


def aggregate_sales_by_region(
    paid_lines: DataFrame, aliases: DataFrame, cities: DataFrame
) -> DataFrame:
    """Roll up sales by normalized city and province, with sales per 10,000 people for cities.

    If conflicting aliases map a line to several locations, the first in sort order is used.
    """
    normalized_lines = first_per_key(
        apply_place_aliases(paid_lines, aliases),
        LINE_KEY,
        ["province NULLS LAST", "city NULLS LAST"],
    )
    # A rollup of empty input has no grand total row, so add a placeholder that affects no metric.
    placeholder = paid_lines.sparkSession.sql("SELECT string(NULL) AS order_id")
    totals = (
        union_by_name(
            [
                normalized_lines.select(*CITIES.keys, "order_id", "amount_payable"),
                placeholder,
            ]
        )
        .rollup(*CITIES.keys)
        .agg(
            expr("decode(grouping_id(), 0, 'city', 1, 'province', 'total') AS level"),
            expr("count(DISTINCT order_id) AS orders"),
            expr("count(order_id) AS lines"),
            money_sum("amount_payable", "amount"),
        )
        .filter("lines > 0 OR level = 'total'")
    )
    populations = (
        cities.filter("population > 0")
        .groupBy(*CITIES.keys)
        .agg(expr("max(population) AS population"))
    )
    return totals.join(populations, list(CITIES.keys), "left").select(
        "level",
        *CITIES.keys,
        "orders",
        "lines",
        "amount",
        safe_divide("amount", "population").alias("amount_per_10k"),
    )


def aggregate_monthly_group_sales(
    paid_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly sales, unbundled units and month-over-month growth per product group."""
    month_window = "OVER (PARTITION BY product_group ORDER BY month)"
    previous_amount = f"IF(lag(month) {month_window} = add_months(month, -1), lag(amount) {month_window}, NULL)"
    # Pre-aggregate by SKU and month so that best-selling SKUs do not skew the join.
    sku_totals = paid_lines.groupBy(
        *PRODUCTS.keys, truncate_to_month("paid_at").alias("month")
    ).agg(
        expr("count(*) AS lines"),
        money_sum("amount_payable", "amount"),
        count_sum("quantity"),
    )
    return (
        attach_deduplicated_products(sku_totals, products)
        .groupBy("product_group", "month")
        .agg(
            count_sum("lines"),
            money_sum("amount"),
            expr("sum(quantity * coalesce(bundle_size, 1)) AS pieces"),
        )
        .withColumn("growth_ratio", safe_divide("amount", previous_amount))
    )


def rank_refund_reasons(paid_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate refunds by product group and reason, with the rate and rank within each group."""
    sku_totals = paid_lines.groupBy(*PRODUCTS.keys, "refund_reason").agg(
        expr("count(*) AS lines"),
        expr("count(refund_amount) AS refunded_lines"),
        money_sum("refund_amount", "refunds"),
    )
    counts = checkpoint(
        attach_deduplicated_products(sku_totals, products)
        .groupBy("product_group", "refund_reason")
        .agg(count_sum("lines"), count_sum("refunded_lines"), money_sum("refunds"))
    )
    # Free-text reasons can have high cardinality, so the window ranks their distinct counts.
    rank_keys = ["product_group", "refunded_lines"]
    cumulative_reasons = (
        "sum(reasons) OVER (PARTITION BY product_group ORDER BY refunded_lines DESC)"
    )
    ranks = (
        counts.groupBy(*rank_keys)
        .agg(expr("count(*) AS reasons"), count_sum("lines"))
        .select(
            *rank_keys,
            safe_divide(
                "refunded_lines", "sum(lines) OVER (PARTITION BY product_group)"
            ).alias("refund_rate"),
            expr(f"int({cumulative_reasons} - reasons + 1) AS reason_rank"),
        )
    )
    return lookup(
        counts.filter("refunded_lines > 0").drop("lines"),
        ranks,
        rank_keys,
        null_safe=True,
    )


def order_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with one row per order, partitioned by order month."""
    totals = aggregate_order_totals(
        read_lines(spark, data_dir),
        net_commissions(spark, data_dir),
        read_lookup(spark, data_dir, COUPONS),
    ).withColumn("order_month", truncate_to_month("ordered_at"))
    return save_table(totals, output, "order-totals", ["order_month"]).drop(
        "order_month"
    )


def daily_shop_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily paid sales per shop, with revenue net of refunds and affiliate costs."""
    return aggregate_daily_sales(
        read_paid_lines(spark, data_dir), net_commissions(spark, data_dir)
    )


def order_funnel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts per funnel stage by shop, month and affiliate flag, with all subtotals."""
    return build_funnel_cube(
        read_lines(spark, data_dir), read_table(spark, data_dir, SETTLEMENTS.store)
    )


def sales_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid sales by normalized city, by province and overall."""
    return aggregate_sales_by_region(
        read_paid_lines(spark, data_dir),
        read_lookup(spark, data_dir, PLACE_ALIASES),
        read_lookup(spark, data_dir, CITIES),
    )


def product_group_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid sales by product group and month, converting bundles to individual units."""
    products = read_lookup(spark, data_dir, PRODUCTS)
    return aggregate_monthly_group_sales(read_paid_lines(spark, data_dir), products)


def refund_reasons_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked refund reasons and their refund rates for each product group."""
    return rank_refund_reasons(
        read_paid_lines(spark, data_dir), read_lookup(spark, data_dir, PRODUCTS)
    )
