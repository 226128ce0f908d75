"""Upsert rows into tables with one row per key, and preview the impact of pending loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote, quote_identifiers
from ordermart.functions.times import truncate_to_month
from ordermart.functions.values import money_sum
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.latest import first_per_key
from ordermart.plans.current import compute_net_settlements, read_lines
from ordermart.plans.loads import read_pending_rows
from ordermart.plans.mart import read_roster
from ordermart.schemas import AFFILIATES, FILE_ORDER, ORDERS, REFUNDS, SETTLEMENTS
from ordermart.sources.catalog import DEFAULT_YEAR, read_lookup, read_table
from ordermart.sources.tables import save_table
from ordermart.workspace import scratch


def merge_lines(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert ``source`` lines into ``target``, recording each line's outcome in ``action``.

    The action is ``inserted``, ``untouched``, ``updated`` (the source is at least as recent) or
    ``stale`` (the source is older, so the target row is kept). Updates replace the entire row, so
    a null in a newer version overwrites the existing value.
    """
    row_struct = f"struct({quote_identifiers(ORDERS.store_columns)})"
    target_version, source_version = (
        f"({', '.join(f'{side}.{name}' for name in ORDERS.version_order)})"
        for side in ("old", "new")
    )
    action_expr = (
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'untouched' "
        f"WHEN {source_version} >= {target_version} THEN 'updated' ELSE 'stale' END"
    )
    return (
        target.selectExpr("sub_order_id", f"{row_struct} AS old")
        .join(
            source.selectExpr("sub_order_id", f"{row_struct} AS new"),
            "sub_order_id",
            "full",
        )
        .selectExpr("old", "new", f"{action_expr} AS action")
        .selectExpr("IF(action IN ('inserted', 'updated'), new, old) AS kept", "action")
        .select("kept.*", "action")
    )


def merge_roster(affiliates: DataFrame, roster: DataFrame) -> DataFrame:
    """Upsert the roster's nicknames and sample deals into the affiliate lookup.

    Existing attributes are preserved. Entries with the same nickname are deduplicated by keeping
    the one whose attributes sort highest.
    """
    replaced_columns = [*roster.columns, "action"]
    attributes = [
        quote(name) for name in affiliates.columns if name not in replaced_columns
    ]
    order_by = [f"{name} DESC NULLS LAST" for name in sorted(attributes)]
    deduplicated = first_per_key(affiliates, ["affiliate"], order_by or ["affiliate"])
    action_expr = "CASE WHEN _listed AND _seen THEN 'updated' WHEN _seen THEN 'inserted' ELSE 'untouched' END"
    return (
        deduplicated.selectExpr("affiliate", *attributes, "true AS _listed")
        .join(roster.selectExpr("*", "true AS _seen"), "affiliate", "full")
        .selectExpr("* EXCEPT (_listed, _seen)", f"{action_expr} AS action")
    )


def union_pending_rows(store: DataFrame, pending: DataFrame) -> DataFrame:
    """Union a store with its pending rows, without writing anything.

    ``row_id`` becomes a struct that sorts like the IDs of a real load, with pending rows last.
    """
    sort_key = f"struct(row_id IS NULL, row_id, {quote_identifiers(FILE_ORDER)})"
    return (
        union_by_name([store, pending])
        .withColumn("row_id", expr(sort_key))
        .drop(*FILE_ORDER)
    )


def find_restated_commissions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each affiliate and month whose deal count or commission differs between snapshots."""
    combined = before.selectExpr("*", "false AS restated").unionByName(
        after.selectExpr("*", "true AS restated")
    )
    return (
        combined.groupBy("affiliate", truncate_to_month("settled_at").alias("month"))
        .agg(
            expr("count_if(NOT restated) AS deals_before"),
            expr("count_if(restated) AS deals_after"),
            money_sum("IF(restated, 0, net_commission)", "commission_before"),
            money_sum("IF(restated, net_commission, 0)", "commission_after"),
        )
        .selectExpr("*", "commission_after - commission_before AS difference")
        .filter("deals_before != deals_after OR difference != 0")
    )


def upsert_order_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Upsert the pending order exports into a table of current lines."""
    with scratch(spark):
        merged = merge_lines(
            read_lines(spark, data_dir),
            read_pending_rows(spark, data_dir, ORDERS, year),
        )
        return save_table(merged, output, "merged-lines")


def merge_affiliate_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the affiliate lookup with the missing nicknames added."""
    merged = merge_roster(
        read_lookup(spark, data_dir, AFFILIATES), read_roster(spark, data_dir)
    )
    return save_table(merged, output, "merged-affiliates")


def commission_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how loading the pending settlements and claims would change monthly commissions."""
    current_stores, updated_stores = [], []
    for export in (SETTLEMENTS, REFUNDS):
        store = read_table(spark, data_dir, export.store)
        current_stores.append(store)
        updated_stores.append(
            union_pending_rows(
                store, read_pending_rows(spark, data_dir, export, DEFAULT_YEAR)
            )
        )
    return find_restated_commissions(
        compute_net_settlements(*current_stores),
        compute_net_settlements(*updated_stores),
    )
