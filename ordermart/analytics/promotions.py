"""Cost and sales impact of discounts, vouchers and markdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.cells import parse_cell
from ordermart.functions.values import money_sum
from ordermart.operators.joins import lookup
from ordermart.operators.running import running_sum, with_range_block
from ordermart.plans.current import read_lines, read_paid_lines
from ordermart.plans.enrich import attach_deduplicated_products
from ordermart.schemas import COUPONS, PRODUCTS, FieldKind
from ordermart.sources.catalog import read_lookup

# Below this range of log price ratios, a group's price is effectively constant and its elasticity
# cannot be estimated.
_MIN_MARKDOWN_SPREAD = 0.001


def aggregate_by_discount_group(lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Aggregate orders, payments, refunds and voucher cost by discount group and voucher usage."""
    orders = lines.groupBy("order_id").agg(
        expr("count(paid_at) > 0 AS paid"),
        expr("count(refund_amount) > 0 AS refunded"),
        money_sum("IF(paid_at IS NULL, 0, amount_payable)", "paid_amount"),
    )
    order_discounts = coupons.groupBy("order_id").agg(
        expr("min(discount_group) AS discount_group"),
        expr("count(voucher_type) > 0 AS has_voucher"),
        expr("max(voucher_amount) AS voucher"),
    )
    return (
        orders.join(order_discounts, "order_id", "left")
        .groupBy("discount_group", expr("coalesce(has_voucher, false) AS used_voucher"))
        .agg(
            expr("count(*) AS orders"),
            expr("count_if(paid) AS paid_orders"),
            expr("count_if(refunded) AS refunded_orders"),
            money_sum("paid_amount"),
            money_sum("IF(paid, voucher, 0)", "voucher_cost"),
        )
    )


def aggregate_by_promotion(lines: DataFrame) -> DataFrame:
    """Parse each order's ``name:amount;name:amount`` discount text and aggregate by promotion."""
    entries = (
        lines.filter("discount_detail IS NOT NULL")
        .groupBy("order_id")
        .agg(expr("min(discount_detail) AS detail"))
        .selectExpr("order_id", "explode(split(detail, ';')) AS written")
        .selectExpr("order_id", "trim(written) AS entry")
        .filter("entry != ''")
        .selectExpr(
            "order_id",
            r"regexp_replace(entry, r':[^:]*\z', '') AS promotion",
            "IF(contains(entry, ':'), substring_index(entry, ':', -1), NULL) AS given",
        )
    )
    return (
        entries.withColumn("given", parse_cell("given", FieldKind.MONEY))
        .groupBy("promotion")
        .agg(
            expr("count(DISTINCT order_id) AS orders"),
            expr("count(*) AS entries"),
            expr("count_if(given IS NULL) AS unpriced_entries"),
            money_sum("given", "amount"),
        )
    )


def allocate_vouchers(lines: DataFrame, coupons: DataFrame) -> DataFrame:
    """Allocate each order's voucher across its lines pro rata by amount, exact to the cent.

    Truncating the running total to cents, rather than each share, ensures that the shares sum to
    the voucher amount. Lines without a positive amount receive zero, unless no line in the order
    has one, in which case the voucher is split evenly.
    """
    vouchers = coupons.groupBy("order_id").agg(
        expr("max(voucher_amount) AS voucher_amount")
    )
    weighted_lines = with_range_block(
        lookup(
            lines.select("order_id", "sub_order_id", "amount_payable"),
            vouchers,
            ["order_id"],
        )
        .filter("voucher_amount IS NOT NULL")
        .selectExpr("*", "greatest(amount_payable, 0.00) AS weight"),
        ["order_id", "sub_order_id"],
        "stretch",
    )
    sum_exprs = {"weight_so_far": "weight", "lines_so_far": "1"}
    running_totals = running_sum(
        weighted_lines, ["order_id"], ["sub_order_id"], sum_exprs, block="stretch"
    )
    order_totals = weighted_lines.groupBy("order_id").agg(
        expr("sum(weight) AS order_weight"), expr("count(*) AS order_lines")
    )

    def build_cumulative_cents_sql(weight_sql: str, line_count_sql: str) -> str:
        pro_rata_sql = f"100 * voucher_amount * ({weight_sql}) DIV order_weight"
        return f"IF(order_weight > 0, {pro_rata_sql}, 100 * voucher_amount * ({line_count_sql}) DIV order_lines)"

    share_cents_sql = (
        f"{build_cumulative_cents_sql('weight_so_far', 'lines_so_far')} - "
        f"{build_cumulative_cents_sql('weight_so_far - weight', 'lines_so_far - 1')}"
    )
    return lookup(running_totals, order_totals, ["order_id"]).selectExpr(
        "order_id",
        "sub_order_id",
        "amount_payable",
        "voucher_amount",
        f"CAST(({share_cents_sql}) * 0.01 AS DECIMAL(19, 2)) AS voucher_share",
    )


def estimate_markdown_elasticities(
    paid_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price ratio per product group."""
    valid_lines = paid_lines.filter(
        "quantity > 0 AND purchase_price > 0 AND list_price > 0"
    )
    observations = attach_deduplicated_products(valid_lines, products).selectExpr(
        "product_group",
        "ln(double(purchase_price) / double(list_price)) AS x",
        "ln(quantity) AS y",
    )
    has_spread_sql = f"max(x) - min(x) >= {_MIN_MARKDOWN_SPREAD}"
    return observations.groupBy("product_group").agg(
        expr("count(*) AS lines"),
        expr(f"IF({has_spread_sql}, regr_slope(y, x), NULL) AS elasticity"),
        expr(f"IF({has_spread_sql}, regr_intercept(y, x), NULL) AS intercept"),
    )


def discount_group_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare discount groups by payments, sales, voucher cost and refunds."""
    coupons = read_lookup(spark, data_dir, COUPONS)
    return aggregate_by_discount_group(read_lines(spark, data_dir), coupons)


def promotion_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total discount for each promotion named in ``discount_detail``."""
    return aggregate_by_promotion(read_lines(spark, data_dir))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product group's price elasticity of demand from markdowns."""
    products = read_lookup(spark, data_dir, PRODUCTS)
    return estimate_markdown_elasticities(read_paid_lines(spark, data_dir), products)


def voucher_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order vouchers to lines so that item margins reflect their share of the cost."""
    return allocate_vouchers(
        read_lines(spark, data_dir), read_lookup(spark, data_dir, COUPONS)
    )
