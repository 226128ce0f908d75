"""Data quality checks for maintainers of the exports, lookups and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.cells import strip_tabs
from ordermart.functions.paths import parse_download_time, extract_shop
from ordermart.functions.quoting import literal, quote, quote_identifiers
from ordermart.functions.values import count_sum
from ordermart.operators.cleaning import (
    BLOCK_ROWS,
    clean_rows,
    nullify_marker,
    data_columns,
    deduplicate_per_file,
    nullify_tokens,
    forward_fill_marker,
    parse_and_report,
    require_columns,
    union_by_name,
)
from ordermart.operators.latest import latest_per_key
from ordermart.plans.current import (
    LINE_KEY,
    get_latest_orders,
    get_latest_refunds,
    get_latest_settlements,
    normalize_line_ids,
)
from ordermart.schemas import (
    EXPORTS,
    FILE_ORDER,
    LOOKUPS,
    MAX_TEXT_LENGTH,
    ORDERS,
    REFUNDS,
    SOURCE_FILE,
    Export,
    FieldKind,
    Lookup,
)
from ordermart.sources.catalog import (
    DEFAULT_YEAR,
    Stores,
    read_lookups,
    read_stores,
    read_table,
)
from ordermart.sources.tables import save_table
from ordermart.workspace import checkpoint

# SQL predicates that flag discrepancies between a line, its latest settlement and its latest claim.
RECONCILIATION_CHECKS = {
    "no_line": "settlement IS NOT NULL AND line IS NULL",
    "no_settlement": "claim IS NOT NULL AND settlement IS NULL",
    "other_order": "line.order_id != settlement.order_id",
    "other_amount": "line.amount_payable != settlement.deal_amount",
    "over_returned": "claim.returned_commission > settlement.commission",
    "unclaimed_refund": "line.refund_amount > 0 AND settlement IS NOT NULL AND claim IS NULL",
}


def faulty_cells(df: DataFrame, export: Export) -> DataFrame:
    """Return cells that are malformed or too long to store, including in rows a load would drop.

    Duplicate rows within a file are reported once. Deduplication runs only on invalid rows, so
    valid rows are never shuffled.
    """
    require_columns(df, [*FILE_ORDER, *export.columns], export.name)
    normalized = nullify_tokens(df).selectExpr(
        "*", f"struct({quote_identifiers(data_columns(df))}) AS _row"
    )
    parsed = parse_and_report(
        nullify_marker(normalized) if export.snapshots else normalized, export.kinds
    )
    length_checks = ", ".join(
        f"IF(length({quote(name)}) > {MAX_TEXT_LENGTH}, named_struct("
        f"'column_name', {literal(name)}, 'problem', 'too_long', 'cell', {quote(name)}), NULL)"
        for name, kind in export.kinds.items()
        if kind is FieldKind.TEXT
    )
    invalid_cells = parsed.selectExpr(
        f"{literal(export.name)} AS dataset",
        *FILE_ORDER,
        "_row",
        f"inline(malformed || array_compact(array({length_checks})))",
    )
    return deduplicate_per_file(invalid_cells).drop("_row")


def audit_order_files(df: DataFrame, year: int) -> DataFrame:
    """Count rows per file by load outcome: blank, duplicate, rejected, superseded or loaded."""
    columns_sql = quote_identifiers(data_columns(df))
    # Only counts are needed, so shuffle a SHA-256 hash of each row instead of its 56 columns.
    hashed = nullify_tokens(df).selectExpr(
        *FILE_ORDER,
        "order_id",
        "sub_order_id",
        f"coalesce({columns_sql}) IS NULL AS blank",
        f"unhex(sha2(to_json(array({columns_sql})), 256)) AS digest",
    )
    deduplicated = deduplicate_per_file(hashed, count_as="copies").drop("digest")
    has_required_fields = " AND ".join(
        f"{name} IS NOT NULL" for name in ORDERS.required
    )
    classified = checkpoint(
        nullify_marker(deduplicated)
        .withColumn("downloaded_at", parse_download_time(year))
        .selectExpr("*", f"{has_required_fields} AS complete")
    )
    file_counts = classified.groupBy(*SOURCE_FILE).agg(
        count_sum("copies", "rows_read"),
        count_sum("IF(blank, copies, 0)", "blank_rows"),
        count_sum("IF(blank, 0, copies - 1)", "repeated_rows"),
        expr("count_if(NOT blank AND NOT complete) AS rejected_rows"),
        expr("count_if(complete) AS complete_rows"),
    )
    latest_lines = latest_per_key(
        classified.filter("complete"), LINE_KEY, [*ORDERS.version_order, *FILE_ORDER]
    )
    loaded_counts = latest_lines.groupBy(*SOURCE_FILE).agg(
        expr("count(*) AS kept_rows")
    )
    return file_counts.join(loaded_counts, list(SOURCE_FILE), "left").selectExpr(
        "* EXCEPT (complete_rows, kept_rows)",
        "complete_rows - coalesce(kept_rows, 0) AS superseded_rows",
        "coalesce(kept_rows, 0) AS loaded_rows",
    )


def key_conflicts(entries: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the join keys of a prepared lookup that are duplicated or contain a null."""
    first_key, second_key = (*lookup.keys, "string(NULL)")[:2]
    has_null = " OR ".join(f"{key} IS NULL" for key in lookup.keys)
    return (
        entries.groupBy(*lookup.keys)
        .agg(expr("count(*) AS lookup_rows"))
        .filter(f"{has_null} OR lookup_rows > 1")
        .selectExpr(
            f"{literal(lookup.name)} AS lookup",
            f"{first_key} AS key_1",
            f"{second_key} AS key_2",
            "lookup_rows",
            f"IF({has_null}, 'null_key', 'repeated') AS problem",
        )
    )


def reconcile_stores(stores: Stores) -> DataFrame:
    """Return one row per order line and discrepancy flagged by ``RECONCILIATION_CHECKS``."""
    lines = get_latest_orders(stores.orders).selectExpr(
        *LINE_KEY, "struct(order_id, amount_payable, refund_amount) AS line"
    )
    settlements = (
        get_latest_settlements(stores.settlements)
        .withColumn("order_id", strip_tabs("order_id"))
        .selectExpr(
            *LINE_KEY,
            "struct(order_id, affiliate, deal_amount, commission) AS settlement",
        )
    )
    claims = get_latest_refunds(stores.refunds).selectExpr(
        *LINE_KEY, "struct(returned_commission) AS claim"
    )
    checks_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)"
        for name, predicate in RECONCILIATION_CHECKS.items()
    )
    return (
        settlements.join(lines, "sub_order_id", "left")
        .join(claims, "sub_order_id", "full")
        .selectExpr(
            "sub_order_id",
            f"explode(array_compact(array({checks_sql}))) AS finding",
            "settlement.affiliate",
            "settlement.commission",
            "claim.returned_commission",
        )
    )


def find_uncounted_claims(refunds: DataFrame) -> DataFrame:
    """Split returned commission into netted and ignored amounts for lines with multiple claims."""
    claims = latest_per_key(
        normalize_line_ids(refunds), [*LINE_KEY, "claim_completed_at"], ["row_id"]
    )
    returned_expr = "coalesce(returned_commission, 0.00)"
    netted_expr = f"max_by({returned_expr}, claim_completed_at)"
    return (
        claims.groupBy(*LINE_KEY)
        .agg(
            expr("count(*) AS claims"),
            expr("min(claim_completed_at) AS first_completed_at"),
            expr("max(claim_completed_at) AS last_completed_at"),
            expr(f"{netted_expr} AS counted_commission"),
            expr(
                f"CAST(sum({returned_expr}) - {netted_expr} AS DECIMAL(38, 2)) AS uncounted_commission"
            ),
        )
        .filter("claims > 1")
    )


def find_download_gaps(downloads: DataFrame, hours: int) -> DataFrame:
    """Find gaps longer than ``hours`` between consecutive ``downloaded_at`` values per ``shop``."""
    download_times = (
        downloads.selectExpr("shop", "downloaded_at AS gap_end").dropna().distinct()
    )
    return (
        download_times.selectExpr(
            "shop",
            "lag(gap_end) OVER (PARTITION BY shop ORDER BY gap_end) AS gap_start",
            "gap_end",
        )
        .filter(f"gap_end - gap_start > INTERVAL '{hours:d}' HOUR")
        .selectExpr("*", "(gap_end - gap_start) DIV INTERVAL '1' MINUTE AS gap_minutes")
    )


def validate_export_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report pending export cells that would fail a strict load or overflow a database column."""
    findings = (
        faulty_cells(read_table(spark, data_dir, export.name), export)
        for export in EXPORTS
    )
    return save_table(union_by_name(findings), output, "faulty-cells")


def pad_failed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the order exports and forward-fill cells marked as failed fetches."""
    return forward_fill_marker(
        clean_rows(read_table(spark, data_dir, ORDERS.name), block_rows=BLOCK_ROWS)
    )


def load_audit_by_file(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report row counts by load outcome for each pending order file."""
    return audit_order_files(read_table(spark, data_dir, ORDERS.name), year)


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the five lookups; duplicates fan out mart rows."""
    return union_by_name(map(key_conflicts, read_lookups(spark, data_dir), LOOKUPS))


def settlement_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between order lines, settlements and claims for the finance team."""
    return reconcile_stores(read_stores(spark, data_dir))


def repeated_claim_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report returned commission that is excluded because only a line's latest claim is netted."""
    return find_uncounted_claims(read_table(spark, data_dir, REFUNDS.store))


def download_gaps(
    spark: SparkSession, data_dir: str, hours: int = 72, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Report gaps in each shop's order downloads, across both loaded and pending exports."""
    loaded_downloads = read_table(spark, data_dir, ORDERS.store).select(
        "shop", "downloaded_at"
    )
    pending_files = (
        read_table(spark, data_dir, ORDERS.name).select(*SOURCE_FILE).distinct()
    )
    return find_download_gaps(
        loaded_downloads.union(
            pending_files.select(extract_shop(), parse_download_time(year))
        ),
        hours,
    )
