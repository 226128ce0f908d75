"""Validate manually maintained lookups and propagate their edits to a stored mart."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from ordermart.functions.quoting import literal, quote, quote_identifiers
from ordermart.functions.values import sku_or_default
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import matching
from ordermart.plans.current import LINE_KEY
from ordermart.plans.enrich import attach_geography
from ordermart.plans.mart import lines_with_deals, mart_rows
from ordermart.plans.refresh import MART_INPUTS, store_whole_mart, compute_table_labels
from ordermart.schemas import (
    AFFILIATES,
    CITIES,
    COUPONS,
    PLACE_ALIASES,
    PRODUCTS,
    Lookup,
)
from ordermart.session import run_concurrently
from ordermart.sources.catalog import (
    Lookups,
    Stores,
    find_malformed_cells,
    prepare_lookup,
    read_lookups,
    read_numeric_lookups,
    read_stores,
    restore_inbox,
)
from ordermart.sources.csv_files import read_dataset
from ordermart.sources.tables import KeyedTable, ParquetTable, compute_label, save_table
from ordermart.workspace import new_folder, scratch, stage

_PLACE_COLUMNS = ("province", "city", "district")


def _find_changed_keys(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two versions, in values or duplicate counts."""
    signed = union_by_name(
        df.withColumn("_sign", lit(sign)) for df, sign in ((before, -1), (after, 1))
    )
    count_deltas = signed.groupBy(*map(quote, signed.drop("_sign").columns)).sum(
        "_sign"
    )
    return stage(count_deltas.filter("`sum(_sign)` != 0").select(*keys).distinct())


def find_affected_orders(
    lines: DataFrame, before: Lookups, after: Lookups
) -> DataFrame:
    """Return the order IDs in the ``lines_with_deals`` output whose lookup results changed."""
    lines = lines.withColumns(
        {"sku_id": sku_or_default(), "_place": struct(*_PLACE_COLUMNS)}
    )
    # Aliases chain to other aliases and to cities, so resolve each place against both versions.
    places = stage(lines.select("_place", *_PLACE_COLUMNS).distinct())
    resolved = (
        attach_geography(places, lookups.place_aliases, lookups.cities)
        for lookups in (before, after)
    )
    versions_by_key = {
        ("_place",): tuple(resolved),
        COUPONS.keys: (before.coupons, after.coupons),
        AFFILIATES.keys: (before.affiliates, after.affiliates),
        PRODUCTS.keys: (before.products, after.products),
    }
    return union_by_name(
        matching(lines, _find_changed_keys(old, new, keys), keys).select("order_id")
        for keys, (old, new) in versions_by_key.items()
        if old is not new
    ).distinct()


def find_changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per line whose mart rows differ, with row counts and ``changed_columns``."""
    combined = union_by_name(
        df.withColumn("_is_new", lit(df is after)) for df in (before, after)
    )
    columns = sorted(combined.drop("_is_new", *LINE_KEY).columns)
    row_struct = f"struct({quote_identifiers(columns)})"

    def distinct_values_expr(side: str, name: str) -> str:
        return f"sort_array(array_distinct({side}.{quote(name)}))"

    changed_column_exprs = ", ".join(
        f"IF({distinct_values_expr('old', name)} = {distinct_values_expr('new', name)}, NULL, {literal(name)})"
        for name in columns
    )
    return (
        combined.groupBy(*LINE_KEY)
        .agg(
            expr(f"sort_array(collect_list(IF(_is_new, NULL, {row_struct}))) AS old"),
            expr(f"sort_array(collect_list(IF(_is_new, {row_struct}, NULL))) AS new"),
        )
        .filter("old != new")
        .selectExpr(
            *LINE_KEY,
            "(new || old)[0].order_id AS order_id",
            "(new || old)[0].amount_payable AS amount_payable",
            "bigint(size(old)) AS rows_before",
            "bigint(size(new)) AS rows_after",
            f"concat_ws(',', {changed_column_exprs}) AS changed_columns",
        )
    )


def propagate_lookup_edits(
    mart: KeyedTable,
    report: ParquetTable,
    stores: Stores,
    before: Lookups,
    after: Lookups,
    label: str,
) -> DataFrame:
    """Incrementally update a line-keyed mart from the ``before`` lookups to the ``after`` lookups.

    Only affected orders are rebuilt, and only changed lines are upserted. Return the result of
    ``find_changed_lines``, which is written to ``report`` first so a restart can recover it.
    """
    if mart.has(label):
        return report.read_batches([report.find(label)])
    with scratch(stores.orders.sparkSession):
        lines = stage(lines_with_deals(stores))
        affected_orders = stage(find_affected_orders(lines, before, after))
        rebuilt = stage(
            mart_rows(stage(matching(lines, affected_orders, ["order_id"])), after)
        )
        existing = matching(mart.read(), affected_orders, ["order_id"])
        changes = report.replace(find_changed_lines(existing, rebuilt), label)
        mart.upsert(matching(rebuilt, changes, LINE_KEY), label)
    return changes


def apply_lookup_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Carry the lookup files of the download folder into a stored mart; list the changed lines.

    The coupons stay as they are, and so do the mart's columns: those that files add are left out.
    """
    folder = output or new_folder(spark, "warehouse")
    stores = read_stores(spark, data_dir)
    before = read_lookups(spark, data_dir)
    content_label = compute_label(
        compute_table_labels(spark, data_dir, (*MART_INPUTS, "download_files"), output)
    )
    mart = KeyedTable(spark, f"{folder}/mart_lines", LINE_KEY)
    root = restore_inbox(spark, data_dir, "download_files")

    def read_edited_lookup(lookup: Lookup) -> tuple[str, DataFrame]:
        existing = getattr(before, lookup.name)
        edited = prepare_lookup(read_dataset(spark, root, lookup), lookup)
        conformed = union_by_name([existing.limit(0), edited]).select(
            *map(quote, existing.columns)
        )
        return lookup.name, stage(conformed)

    with scratch(spark):
        base_label, *edited_lookups = run_concurrently(
            spark,
            partial(store_whole_mart, mart, stores, before, content_label),
            *(
                partial(read_edited_lookup, lookup)
                for lookup in (AFFILIATES, PLACE_ALIASES, CITIES, PRODUCTS)
            ),
        )
        report = ParquetTable(spark, f"{folder}/edited_lines")
        after = before._replace(**dict(edited_lookups))
        return propagate_lookup_edits(
            mart, report, stores, before, after, f"edits-{base_label}"
        )


def malformed_lookup_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lookup amounts, coordinates and sizes, which the mart reads as null."""
    malformed_cells = find_malformed_cells(read_numeric_lookups(spark, data_dir))
    return save_table(malformed_cells, output, "lookup-quarantine")
