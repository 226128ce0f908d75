"""Connected components of orders that share parcels and items that share merchant codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.quoting import literal
from ordermart.operators.graphs import linked_groups
from ordermart.operators.joins import lookup
from ordermart.operators.latest import first_per_key
from ordermart.plans.current import read_lines
from ordermart.schemas import NO_PARCEL, PRODUCTS
from ordermart.sources.catalog import read_lookup


def extract_order_parcels(lines: DataFrame) -> DataFrame:
    """Return ``order_id`` and ``parcel`` per tracking number, skipping nulls and placeholders."""
    return lines.selectExpr(
        "order_id", "explode(array(tracking_no, line_tracking_no)) AS parcel"
    ).filter(f"parcel != {literal(NO_PARCEL)}")


def group_orders_by_parcel(lines: DataFrame) -> DataFrame:
    """Assign each order with a parcel to a connected component based on shared parcels."""
    return linked_groups(
        extract_order_parcels(lines), "order_id", "parcel"
    ).withColumnsRenamed(
        {"group_members": "group_orders", "group_links": "group_parcels"}
    )


def find_item_families(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Group items into families by shared merchant codes, each with its modal product group."""
    families = linked_groups(
        lines.filter("item_id IS NOT NULL"), "item_id", "merchant_code"
    ).selectExpr("item_id", "group_id AS family_id", "group_members AS family_items")
    item_groups = (
        products.selectExpr("item_id", "product_group AS family_group")
        .dropna()
        .distinct()
    )
    group_counts = (
        families.join(item_groups, "item_id")
        .groupBy("family_id", "family_group")
        .agg(expr("count(*) AS votes"))
    )
    top_groups = first_per_key(
        group_counts, ["family_id"], ["votes DESC", "family_group"]
    ).drop("votes")
    return lookup(families, top_groups, ["family_id"])


def shipment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders that share parcels, directly or transitively, for freight settlement."""
    return group_orders_by_parcel(read_lines(spark, data_dir))


def relisted_item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link items relisted under new ids so unclassified ones can inherit their family's group."""
    return find_item_families(
        read_lines(spark, data_dir), read_lookup(spark, data_dir, PRODUCTS)
    )
