"""Fast summary statistics over the full history: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, theta_sketch_estimate, theta_union_agg

from ordermart.plans.current import read_paid_lines
from ordermart.plans.enrich import attach_deduplicated_products
from ordermart.schemas import ORDERS, PRODUCTS, SETTLEMENTS
from ordermart.sources.catalog import read_lookup, read_table
from ordermart.sources.tables import ParquetTable
from ordermart.workspace import checkpoint, new_folder

DISTINCT_COUNT_COLUMNS = {
    "orders": "order_id",
    "lines": "sub_order_id",
    "item_count": "item_id",
}
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}

# A theta sketch retains up to 2**13 hashes (64 KiB). It is exact up to that cardinality, has a
# standard error of 1.1% above it, and is unaffected by row order or duplicates.
_SKETCH_LOG_SIZE = 13


def build_daily_sketches(snapshots: DataFrame) -> DataFrame:
    """Build mergeable theta sketches of order, line and item IDs per shop and order date."""
    return (
        snapshots.filter("ordered_at IS NOT NULL")
        .groupBy("shop", expr("date(ordered_at) AS day"))
        .agg(
            # Sketches ignore empty strings, so add a prefix to ensure they are counted.
            *(
                expr(f"theta_sketch_agg('#' || {column}, {_SKETCH_LOG_SIZE}) AS {name}")
                for name, column in DISTINCT_COUNT_COLUMNS.items()
            )
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate daily, monthly and overall distinct counts per shop.

    The input may contain multiple sketches for the same day.
    """
    periods = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL)"
    return (
        sketches.selectExpr("*", f"{periods} AS (level, period_start)")
        .groupBy("shop", "level", "period_start")
        .agg(
            *(
                theta_sketch_estimate(theta_union_agg(name, _SKETCH_LOG_SIZE)).alias(
                    name
                )
                for name in DISTINCT_COUNT_COLUMNS
            )
        )
    )


def estimate_amount_quantiles(
    paid_lines: DataFrame, products: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the ``QUANTILES`` of line amounts per product group.

    The relative rank error is at most 1/``accuracy``.
    """
    probabilities = ", ".join(map(str, QUANTILES.values()))
    quantiles_sql = (
        f"percentile_approx(amount_payable, array({probabilities}), {accuracy:d})"
    )
    return (
        attach_deduplicated_products(
            paid_lines.filter("amount_payable IS NOT NULL"), products
        )
        .groupBy("product_group")
        .agg(expr("count(*) AS lines"), expr(f"{quantiles_sql} AS amounts"))
        .selectExpr(
            "product_group",
            "lines",
            *(f"amounts[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(
    snapshots: DataFrame, settlements: DataFrame, min_percent: int
) -> DataFrame:
    """Find items, cities and affiliates that appear in at least ``min_percent`` of non-null rows.

    Map-side aggregation already reduces the shuffle to one row per task and key, so exact counts
    cost about the same as a sketch.
    """
    keys = snapshots.selectExpr(
        "stack(2, 'item', item_id, 'city', city) AS (kind, key_value)"
    )
    keys = keys.union(settlements.selectExpr("'affiliate'", "affiliate")).dropna()
    counts = checkpoint(
        keys.groupBy("kind", "key_value").agg(expr("count(*) AS estimated_rows"))
    )
    totals = dict(counts.groupBy("kind").sum("estimated_rows").collect())
    map_entries = ", ".join(
        f"'{kind}', {totals.get(kind, 0)}L" for kind in ("item", "city", "affiliate")
    )
    return counts.selectExpr("*", f"map({map_entries})[kind] AS total_rows").filter(
        f"100 * estimated_rows >= {min_percent:d} * total_rows"
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct orders, lines and items by day, month and shop from persisted sketches.

    Sketches are appended to ``output``, so later runs can add new or overlapping data.
    """
    sketch_table = ParquetTable(spark, output or new_folder(spark, "sketches"))
    sketch_table.append(build_daily_sketches(read_table(spark, data_dir, ORDERS.store)))
    return estimate_distinct_counts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate paid line amount quantiles per product group.

    Useful for setting price bands and coupon thresholds.
    """
    products = read_lookup(spark, data_dir, PRODUCTS)
    return estimate_amount_quantiles(read_paid_lines(spark, data_dir), products)


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Return items, cities and affiliates that each account for a large share of stored rows."""
    snapshots = read_table(spark, data_dir, ORDERS.store)
    return find_heavy_hitters(
        snapshots, read_table(spark, data_dir, SETTLEMENTS.store), min_percent
    )
