"""Enrich order lines with deals and lookup attributes.

Every step is a left join. A duplicate lookup key fans out the matching lines rather than silently
picking one entry; ``quality.lookup_key_conflicts`` finds such keys.

Coupons, affiliates and products grow with the business. Once they are too large to broadcast,
skewed join keys (large orders, high-volume affiliates, best sellers) are salted. ``counted``
optionally provides a cheaper-to-read version of the same lines for hot key detection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ordermart.functions.quoting import quote
from ordermart.functions.values import concat_key, sku_or_default, format_yes_no
from ordermart.operators.joins import (
    is_broadcastable,
    lookup,
    apply_overrides,
    salted_join,
    salted_lookup,
)
from ordermart.operators.latest import keep_on_last_row, latest_per_key
from ordermart.plans.current import DEAL_AMOUNTS, LINE_KEY, read_lines
from ordermart.schemas import CITIES, COUPONS, PLACE_ALIASES, PRODUCTS
from ordermart.sources.catalog import read_lookup
from ordermart.workspace import stage

DEAL_COLUMNS = (
    "affiliate",
    "leader",
    "settled_at",
    *(f"net_{name}" for name in DEAL_AMOUNTS),
)

# Each flag indicates whether its source column is non-null. A refund of 0.00 still counts.
FLAG_SOURCE_COLUMNS = {
    "is_paid": "paid_at",
    "is_affiliate": "settled_at",
    "is_shipped": "shipped_at",
    "is_refunded": "refund_amount",
    "is_closed": "closed_at",
    "used_voucher": "voucher_type",
}


def attach_commission(lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Add each line's deal. Lines sold without an affiliate get null amounts, not 0."""
    return lines.join(
        deals.select("sub_order_id", *DEAL_COLUMNS), "sub_order_id", "left"
    )


def attach_coupons(
    lines: DataFrame, coupons: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Join each order's coupon to all of its lines."""
    return salted_lookup(lines, coupons, COUPONS.keys, "sub_order_id", counted)


def attach_affiliates(
    lines: DataFrame, affiliates: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Add affiliate attributes. An entry with a null nickname matches direct sales."""
    return salted_lookup(
        lines, affiliates, ["affiliate"], "sub_order_id", counted, null_safe=True
    )


def attach_affiliates_to_staged(lines: DataFrame, affiliates: DataFrame) -> DataFrame:
    """Apply ``attach_affiliates`` without shuffling direct sales. May scan ``lines`` twice."""
    if is_broadcastable(affiliates):
        return attach_affiliates(lines, affiliates)
    is_direct_sale = col("affiliate").isNull()
    direct_sales_lookup = stage(affiliates.filter(is_direct_sale))
    return attach_affiliates(lines.filter(~is_direct_sale), affiliates).unionByName(
        attach_affiliates(lines.filter(is_direct_sale), direct_sales_lookup)
    )


def with_presence_flags(
    lines: DataFrame, flags: Mapping[str, str] = FLAG_SOURCE_COLUMNS
) -> DataFrame:
    """Add a yes/no column per flag, indicating whether its source column is non-null."""
    return lines.withColumns(
        {
            flag: format_yes_no(expr(f"{quote(source)} IS NOT NULL"))
            for flag, source in flags.items()
        }
    )


def apply_place_aliases(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Correct province and city using the district alias, then the resulting city's alias.

    Extra columns in the alias lookup are added once per pass, as ``<name>_by_district`` and
    ``<name>_by_city``.
    """
    extra_columns = [
        name for name in aliases.columns if name not in PLACE_ALIASES.kept_kinds
    ]
    for level in ("district", "city"):
        lines = apply_overrides(
            lines,
            aliases.withColumnsRenamed(
                {name: f"{name}_by_{level}" for name in extra_columns}
            ),
            on="alias_key",
            key=concat_key("province", level),
            replacements={"province": "mapped_province", "city": "mapped_city"},
        )
    return lines


def attach_geography(
    lines: DataFrame, aliases: DataFrame, cities: DataFrame
) -> DataFrame:
    """Apply place aliases, then add the province abbreviation and city coordinates."""
    return lookup(
        apply_place_aliases(lines, aliases), cities.drop("population"), CITIES.keys
    )


def attach_products(
    lines: DataFrame, products: DataFrame, counted: DataFrame | None = None
) -> DataFrame:
    """Add product attributes by exact match on item and SKU. A missing SKU defaults to ``-``."""
    counted = (lines if counted is None else counted).withColumn(
        "sku_id", sku_or_default()
    )
    lines = lines.withColumn("sku_id", sku_or_default())
    if "sub_order_id" not in lines.columns:
        # Per-product aggregates have no hot keys, so salting is unnecessary.
        return lookup(lines, products, PRODUCTS.keys)
    return salted_lookup(lines, products, PRODUCTS.keys, "sub_order_id", counted)


def attach_deduplicated_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Apply ``attach_products`` with the minimum entry per key, so totals count each line once."""
    entry_struct = (
        "struct(product_group IS NULL, product_group, bundle_size IS NULL, bundle_size)"
    )
    deduplicated = products.groupBy(*PRODUCTS.keys).agg(
        expr(f"min({entry_struct}) AS entry")
    )
    return attach_products(
        lines,
        deduplicated.select(*PRODUCTS.keys, "entry.product_group", "entry.bundle_size"),
    )


def attach_vouchers(
    rows: DataFrame, coupons: DataFrame, lines: DataFrame | None = None
) -> DataFrame:
    """Join coupons and flag each order's last line for ``deduplicate_voucher_amount``.

    The last line's ID is added to the coupon side, so flagging needs no extra join on ``rows``.
    ``lines`` optionally provides a cheaper-to-read version of the same lines as ``rows``.
    """
    lines = rows if lines is None else lines
    order_by = ["ordered_at", "sub_order_id"]
    last_lines = latest_per_key(
        lines.select("order_id", *order_by), ["order_id"], order_by
    )
    coupons_with_last_line = coupons.join(
        last_lines.selectExpr("order_id", "sub_order_id AS _last_line"), "order_id"
    )
    joined = salted_join(
        rows, coupons_with_last_line, COUPONS.keys, "sub_order_id", lines
    )
    return joined.withColumn("_last_line", expr("_last_line = sub_order_id"))


def deduplicate_voucher_amount(
    rows: DataFrame, order_by: Sequence[str], line_key: Sequence[str] | None = None
) -> DataFrame:
    """Keep the order-level ``voucher_amount`` on a single row to avoid double counting.

    The amount stays on the last row, by ``order_by``, of the line flagged by ``attach_vouchers``.
    Selecting the line first means no window partition has to hold an entire order. ``line_key``
    identifies a line; if omitted, the partitioning from the coupon join is reused.
    """
    default_partition_keys = [
        name for name in (*COUPONS.keys, "_salt", *LINE_KEY) if name in rows.columns
    ]
    deduplicated = keep_on_last_row(
        rows,
        "voucher_amount",
        line_key or default_partition_keys,
        order_by,
        "_last_line",
    )
    return deduplicated.drop("_last_line", "_salt")


def correct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current lines with corrected places, province abbreviations and city coordinates."""
    lines = read_lines(spark, data_dir).select(
        "order_id", "sub_order_id", "province", "city", "district"
    )
    aliases = read_lookup(spark, data_dir, PLACE_ALIASES)
    geocoded = attach_geography(lines, aliases, read_lookup(spark, data_dir, CITIES))
    return geocoded.select(*lines.columns, "province_abbr", "latitude", "longitude")


def classify_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current line with the product group and bundle size of its item and SKU."""
    lines = read_lines(spark, data_dir).select(
        "order_id", "sub_order_id", "item_id", "sku_id"
    )
    classified = attach_products(lines, read_lookup(spark, data_dir, PRODUCTS))
    return classified.select(*lines.columns, "product_group", "bundle_size")


def voucher_once_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current lines with their order's voucher, keeping the amount on one line per order."""
    lines = stage(
        read_lines(spark, data_dir).select("order_id", "sub_order_id", "ordered_at")
    )
    rows = attach_vouchers(lines, read_lookup(spark, data_dir, COUPONS))
    rows = with_presence_flags(
        rows, {"used_voucher": FLAG_SOURCE_COLUMNS["used_voucher"]}
    )
    return deduplicate_voucher_amount(rows, ["voucher_amount", "voucher_type"]).select(
        "order_id", "sub_order_id", "voucher_type", "used_voucher", "voucher_amount"
    )
