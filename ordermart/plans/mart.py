"""Build the mart, a denormalized table of current order lines, and its four reports.

The reports list gaps in the manually maintained lookups. Each checks for a null attribute rather
than an unmatched join key, so lookup entries that exist but were left blank are also reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.functions.quoting import quote
from ordermart.operators.latest import latest_per_key
from ordermart.operators.ordering import nulls_last, number_rows, sort_rows
from ordermart.operators.profiling import (
    profile_during_action,
    profile_with_distinct_counts,
)
from ordermart.plans import enrich
from ordermart.plans.current import (
    get_latest_orders,
    net_commissions,
    compute_net_settlements,
)
from ordermart.schemas import LOOKUPS, MART_HEADERS, ORDERS
from ordermart.session import run_concurrently
from ordermart.sources.catalog import (
    Lookups,
    Stores,
    read_lookups,
    read_stores,
    read_table,
)
from ordermart.sources.csv_files import write_csv
from ordermart.sources.tables import BatchFolder, save_table
from ordermart.workspace import new_folder, scratch, stage

LINE_COLUMNS = (
    "order_id",
    "sub_order_id",
    "status",
    "ordered_at",
    "paid_at",
    "shipped_at",
    "closed_at",
    "province",
    "city",
    "district",
    "item_id",
    "sku_id",
    "quantity",
    "purchase_price",
    "amount_payable",
    "refund_requested_at",
    "refund_updated_at",
    "refund_amount",
    "refund_reason",
    "buyer_reviewed",
)

# The Chinese names of the reports.
REPORT_NAMES = {
    "affiliate_roster": "淘客",
    "unclassified_orders": "新订单",
    "unmapped_places": "新省市",
    "unmapped_products": "新商品",
}


def lines_with_deals(stores: Stores) -> DataFrame:
    """Join the current order lines to their net settlements.

    This is all the data the mart needs from the stores. Downstream steps may read some columns
    more than once, so jobs stage the result.
    """
    lines = get_latest_orders(stores.orders).selectExpr(
        *LINE_COLUMNS, "discount_detail"
    )
    return enrich.attach_commission(
        lines, compute_net_settlements(stores.settlements, stores.refunds)
    )


def promoted_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Join the coupon and affiliate lookups to the output of ``lines_with_deals``."""
    affiliates = _prefix_conflicting_columns(lookups).affiliates
    with_coupons = enrich.attach_coupons(lines, lookups.coupons)
    return enrich.attach_affiliates(with_coupons, affiliates, lines)


def enrich_lines(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Join all lookups to the lines, without sorting or deduplicating voucher amounts."""
    return _attach_lookups(
        lines, lookups, enrich.attach_affiliates, enrich.attach_coupons
    )


def mart_rows(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Build unsorted, unnumbered mart rows from the ``lines_with_deals`` of complete orders."""
    enriched = _enrich_with_vouchers(lines, lookups)
    return enrich.deduplicate_voucher_amount(
        enriched, ["voucher_amount", *_get_lookup_columns(enriched)]
    )


def build_numbered_mart(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Build the mart, sorted by order time, order ID and line ID, with a zero-based ``row_no``."""
    enriched = _enrich_with_vouchers(lines, lookups)
    sort_keys = ["_undated", "ordered_at", "order_id", "sub_order_id"]
    tiebreakers = ["_voucher", *_get_lookup_columns(enriched)]
    with_sort_keys = enriched.selectExpr(
        "*", "ordered_at IS NULL AS _undated", "voucher_amount AS _voucher"
    )
    # The voucher window uses the same ordering as the mart, so both share one shuffle and sort.
    partitioned = with_sort_keys.repartitionByRange(*sort_keys)
    deduplicated = enrich.deduplicate_voucher_amount(
        partitioned, tiebreakers, sort_keys
    )
    ordered = deduplicated.sortWithinPartitions(*sort_keys, *nulls_last(tiebreakers))
    return number_rows(ordered.drop("_undated", "_voucher"))


def _enrich_with_vouchers(lines: DataFrame, lookups: Lookups) -> DataFrame:
    steps = enrich.attach_affiliates_to_staged, enrich.attach_vouchers
    return _attach_lookups(lines, lookups, *steps)


def _attach_lookups(
    lines: DataFrame,
    lookups: Lookups,
    attach_affiliates: Callable[..., DataFrame],
    attach_coupons: Callable[..., DataFrame],
) -> DataFrame:
    """Join all lookups to the lines and put the columns in mart order.

    Lookups that grow over time may need a shuffle, so they are joined first, while rows are narrow.
    """
    lookups, lines = _prefix_conflicting_columns(lookups), lines.drop("discount_detail")
    df = attach_affiliates(lines, lookups.affiliates)
    df = enrich.attach_products(df, lookups.products, lines)
    df = enrich.with_presence_flags(attach_coupons(df, lookups.coupons, lines))
    df = enrich.attach_geography(df, lookups.place_aliases, lookups.cities)
    leading_columns = [
        "order_id",
        *lines.columns,
        *lookups.coupons.columns,
        *lookups.affiliates.columns,
    ]
    trailing_columns = [
        *(name for name in lookups.products.columns if name not in leading_columns),
        "voucher_amount",
    ]
    other_columns = (
        name
        for name in dict.fromkeys([*leading_columns, *df.columns])
        if name not in trailing_columns
    )
    return df.selectExpr(*map(quote, [*other_columns, *trailing_columns]))


def _prefix_conflicting_columns(lookups: Lookups) -> Lookups:
    """Prefix extra lookup columns with the lookup name when they conflict with a mart column."""
    used_names = {
        *LINE_COLUMNS,
        *enrich.DEAL_COLUMNS,
        *enrich.FLAG_SOURCE_COLUMNS,
        "discount_detail",
        "row_no",
    }
    used_names.update(name for lookup in LOOKUPS for name in lookup.kept_kinds)
    renamed = []
    for lookup, df in zip(LOOKUPS, lookups):
        extra_columns = [name for name in df.columns if name not in lookup.kept_kinds]
        rename_map = {
            name: f"{lookup.name}_{name}"
            for name in extra_columns
            if name.lower() in used_names
        }
        used_names.update(name.lower() for name in extra_columns)
        renamed.append(df.withColumnsRenamed(rename_map) if rename_map else df)
    return Lookups(*renamed)


def _get_lookup_columns(df: DataFrame) -> list[str]:
    """Return the lookup-derived columns, sorted by name.

    They break ties between a line's lookup matches that have the same voucher amount.
    """
    line_level_columns = {*LINE_COLUMNS, *enrich.DEAL_COLUMNS} - {"province", "city"}
    return sorted(
        set(df.columns) - line_level_columns - {"voucher_amount", "_last_line", "_salt"}
    )


def affiliate_roster(lines: DataFrame) -> DataFrame:
    """Return one sample deal for each affiliate with a settled line.

    The sample is the deal with the greatest leader, then amount, so the amount is not a total.
    """
    settled = lines.filter("settled_at IS NOT NULL").select(
        "affiliate", "leader", "net_deal_amount"
    )
    return latest_per_key(settled, ["affiliate"], ["leader", "net_deal_amount"])


def unclassified_orders(lines: DataFrame) -> DataFrame:
    """Return the rows of ``promoted_lines`` whose order has no discount group."""
    return lines.filter("discount_group IS NULL").select(
        "order_id", "ordered_at", "discount_detail"
    )


def unmapped_places(mart: DataFrame) -> DataFrame:
    """Return the mart rows whose normalized place has no abbreviation in the city lookup."""
    return mart.filter("province_abbr IS NULL").select(
        "province", "city", "district", "order_id"
    )


def unmapped_products(mart: DataFrame) -> DataFrame:
    """Return the mart rows whose item and SKU have no product group."""
    return mart.filter("product_group IS NULL").select("item_id", "sku_id", "order_id")


def run_mart(
    stores: Stores,
    lookups: Lookups,
    output: str,
    label: str | None = None,
    chinese_headers: bool = False,
) -> DataFrame:
    """Publish the mart as the next batch of ``output`` and return the written table.

    The batch contains ``mart`` and the four reports as CSV, the mart's ``profile``, and
    ``mart.parquet`` for downstream queries. All outputs are published atomically.
    """
    spark = stores.orders.sparkSession
    write = partial(_write_outputs, stores, lookups, chinese_headers)
    with scratch(spark):
        batch = BatchFolder(spark, output).publish(write, label)
    return read_table(spark, batch.path, "mart")


def _write_outputs(
    stores: Stores, lookups: Lookups, chinese_headers: bool, folder: str
) -> None:
    spark = stores.orders.sparkSession
    headers, report_names = (
        (MART_HEADERS, REPORT_NAMES) if chinese_headers else ({}, {})
    )
    lines = stage(lines_with_deals(stores))

    def save_csv(name: str, df: DataFrame) -> None:
        write_csv(df, f"{folder}/{report_names.get(name, name)}", headers)

    def save_table_and_reports(mart: DataFrame) -> None:
        mart.write.parquet(f"{folder}/mart.parquet")
        stored_mart = read_table(spark, folder, "mart")
        reports = {
            "affiliate_roster": sort_rows(affiliate_roster(stored_mart), ["affiliate"]),
            "unmapped_places": unmapped_places(stored_mart),
            "unmapped_products": unmapped_products(stored_mart),
        }
        run_concurrently(
            spark, *(partial(save_csv, name, df) for name, df in reports.items())
        )

    def save_mart() -> None:
        mart = build_numbered_mart(lines, lookups)
        run_concurrently(
            spark,
            lambda: save_csv(
                "profile", profile_during_action(mart, partial(save_csv, "mart"))
            ),
            lambda: save_table_and_reports(mart),
        )

    # This report is built before the place and product joins and needs only a few line columns.
    def save_unclassified_orders() -> None:
        save_csv(
            "unclassified_orders", unclassified_orders(promoted_lines(lines, lookups))
        )

    run_concurrently(spark, save_mart, save_unclassified_orders)


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the affiliate roster from ``data_dir``, reading only line IDs from the order store."""
    line_ids = (
        read_table(spark, data_dir, ORDERS.store).select("sub_order_id").distinct()
    )
    return affiliate_roster(
        net_commissions(spark, data_dir).join(line_ids, "sub_order_id")
    )


def read_mart_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lookups]:
    """Return the output of ``lines_with_deals`` and the lookups for ``data_dir``."""
    return lines_with_deals(read_stores(spark, data_dir)), read_lookups(spark, data_dir)


def build_mart(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Build and publish the mart and its reports from the stores and lookups.

    With ``strict``, a malformed number in a lookup fails the job before anything is written.
    """
    stores = read_stores(spark, data_dir)
    lookups = read_lookups(spark, data_dir, strict)
    return run_mart(stores, lookups, output or new_folder(spark, "mart"))


def profile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute non-null and distinct counts per mart column to show lookup coverage."""
    lines, lookups = read_mart_inputs(spark, data_dir)
    return profile_with_distinct_counts(mart_rows(stage(lines), lookups))


def report_affiliate_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report every affiliate with a settled order line, to help maintain the affiliate lookup."""
    return save_table(
        sort_rows(read_roster(spark, data_dir), ["affiliate"]), output, "roster"
    )


def report_unclassified_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report order lines that have no discount group."""
    lines = promoted_lines(*read_mart_inputs(spark, data_dir))
    return save_table(unclassified_orders(lines), output, "unclassified-orders")


def report_unmapped_places(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report order lines whose place is not resolved by the city lookup."""
    enriched = enrich_lines(*read_mart_inputs(spark, data_dir))
    return save_table(unmapped_places(enriched), output, "unmapped-places")


def report_unmapped_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report order lines whose item and SKU have no product group."""
    enriched = enrich_lines(*read_mart_inputs(spark, data_dir))
    return save_table(unmapped_products(enriched), output, "unmapped-products")
