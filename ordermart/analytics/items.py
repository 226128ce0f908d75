"""Item-level sales reports: best sellers, ABC classes, trends, prices and basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.times import truncate_to_month
from ordermart.functions.values import count_sum, money_sum, safe_divide, sku_or_default
from ordermart.operators.itemsets import frequent_sets
from ordermart.operators.joins import lookup
from ordermart.operators.latest import first_per_key
from ordermart.operators.running import running_sum, with_range_block
from ordermart.plans.current import read_lines, read_paid_lines
from ordermart.workspace import stage


def rank_best_sellers(paid_lines: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` items by amount per shop and month, with each one's last-sale title."""
    item_sales = (
        paid_lines.filter("item_id IS NOT NULL")
        .groupBy("shop", truncate_to_month("paid_at").alias("month"), "item_id")
        .agg(
            expr("max_by(item_title, struct(paid_at, sub_order_id)) AS item_title"),
            money_sum("amount_payable", "amount"),
            count_sum("quantity", "units"),
        )
    )
    ranked = first_per_key(
        item_sales, ["shop", "month"], ["amount DESC", "item_id"], top, "position"
    )
    return ranked.select(
        "shop", "month", "position", "item_id", "item_title", "amount", "units"
    )


def assign_abc_classes(
    paid_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive sales net of refunds and assign ABC classes.

    An item's class depends on the cumulative sales share of the items ranked above it.
    """
    sort_keys = ["0 - amount", "item_id"]
    item_sales = (
        paid_lines.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(
            money_sum(
                "coalesce(amount_payable, 0) - coalesce(refund_amount, 0)", "amount"
            )
        )
        .filter("amount > 0")
    )
    item_sales = with_range_block(item_sales, sort_keys, "stretch")
    total_sql = f"{item_sales.agg(money_sum('amount')).first().amount:f}BD"
    ranked = running_sum(
        item_sales,
        [],
        sort_keys,
        {"position": "1", "so_far": "amount"},
        block="stretch",
    )
    preceding_sales_sql = "100 * (so_far - amount)"
    return ranked.select(
        "item_id",
        "amount",
        "position",
        safe_divide("so_far", total_sql).alias("cumulative_share"),
        expr(
            f"CASE WHEN {preceding_sales_sql} < {a_percent:d} * {total_sql} THEN 'A' "
            f"WHEN {preceding_sales_sql} < {b_percent:d} * {total_sql} THEN 'B' ELSE 'C' END AS abc_class"
        ),
    )


def compute_rolling_units(paid_lines: DataFrame) -> DataFrame:
    """Compute units sold per item and sale date, with rolling 7- and 28-day totals.

    Also returns the number of days since the item's previous sale.
    """
    item_window = "PARTITION BY item_id ORDER BY unix_date(day)"
    rolling_sums = (
        f"sum(units) OVER ({item_window} RANGE {days - 1} PRECEDING) AS units_{days}d"
        for days in (7, 28)
    )
    return (
        paid_lines.filter("item_id IS NOT NULL")
        .groupBy("item_id", expr("date(paid_at) AS day"))
        .agg(count_sum("quantity", "units"))
        .selectExpr(
            "*",
            *rolling_sums,
            f"datediff(day, lag(day) OVER ({item_window})) AS days_since_sale",
        )
    )


def build_price_periods(lines: DataFrame) -> DataFrame:
    """Group each SKU's sale dates into constant-price periods, using each day's modal price."""
    sku_key = ("item_id", "sku_id")
    daily_prices = (
        lines.dropna(subset=["item_id", "ordered_at", "purchase_price"])
        .withColumn("sku_id", sku_or_default())
        .groupBy(*sku_key, expr("date(ordered_at) AS day"), "purchase_price")
        .agg(expr("count(*) AS sold"))
        .groupBy(*sku_key, "day")
        .agg(
            expr("min_by(purchase_price, struct(-sold, purchase_price)) AS price"),
            count_sum("sold", "lines"),
        )
    )
    sku_window = "OVER (PARTITION BY item_id, sku_id ORDER BY day)"
    return (
        daily_prices.selectExpr("*", f"lag(price) {sku_window} AS price_before")
        .selectExpr("*", f"count_if(price != price_before) {sku_window} AS period")
        .groupBy(*sku_key, "period")
        .agg(
            expr("min(day) AS first_day"),
            expr("max(day) AS last_day"),
            expr("min(price) AS price"),
            count_sum("lines"),
            expr("min_by(price_before, day) AS previous_price"),
        )
        .drop("period")
    )


def _build_baskets(paid_lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct items per order and the number of orders with at least one item."""
    basket_items = stage(
        paid_lines.selectExpr("order_id AS basket", "item_id AS item")
        .dropna()
        .distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()


def find_frequent_pairs(paid_lines: DataFrame, min_baskets: int) -> DataFrame:
    """Find item pairs that occur in at least ``min_baskets`` orders, with confidence and lift."""
    basket_items, basket_count = _build_baskets(paid_lines)
    pairs = frequent_sets(basket_items, min_baskets, max_size=2).selectExpr(
        "items[0] AS item_a", "items[1] AS item_b", "baskets"
    )
    item_counts = (
        basket_items.groupBy("item").count().filter(f"count >= {min_baskets:d}")
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"with_{side}"), [f"item_{side}"]
        )
    return pairs.selectExpr(
        "item_a",
        "item_b",
        "baskets",
        "baskets / with_a AS confidence_a",
        "baskets / with_b AS confidence_b",
        f"double(baskets) * {basket_count} / (double(with_a) * with_b) AS lift",
    )


def find_frequent_item_sets(
    paid_lines: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Find itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` orders."""
    basket_items, basket_count = _build_baskets(paid_lines)
    return frequent_sets(basket_items, min_baskets, max_size).select(
        expr("array_join(items, ',') AS item_ids"),
        expr("size(items) AS set_size"),
        "baskets",
        safe_divide("baskets", str(basket_count)).alias("support"),
    )


def top_items_per_shop(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report the best-selling items per shop and month."""
    return rank_best_sellers(read_paid_lines(spark, data_dir), top)


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items as A (first 80% of sales), B (next 15%) or C (last 5%)."""
    return assign_abc_classes(read_paid_lines(spark, data_dir))


def item_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 7- and 28-day unit sales per item, for restocking."""
    return compute_rolling_units(read_paid_lines(spark, data_dir))


def sku_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each SKU's selling-price history from its order lines."""
    return build_price_periods(read_lines(spark, data_dir))


def items_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find item pairs frequently bought in the same order, for designing bundles."""
    return find_frequent_pairs(read_paid_lines(spark, data_dir), min_baskets)


def frequent_item_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5, max_size: int = 4
) -> DataFrame:
    """Find itemsets frequently bought in the same order, as bundle candidates."""
    return find_frequent_item_sets(
        read_paid_lines(spark, data_dir), min_baskets, max_size
    )
