"""Merge overlapping exports into one deduplicated, sorted export without using the stores."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.cleaning import (
    data_columns,
    parse_and_report,
    parse_columns,
    require_columns,
)
from ordermart.operators.latest import latest_per_key
from ordermart.operators.ordering import sort_rows
from ordermart.operators.profiling import profile, profile_during_action
from ordermart.plans.current import LINE_KEY
from ordermart.plans.loads import LoadOptions, clean_export, fail_on_malformed_cells
from ordermart.schemas import FILE_ORDER, ORDERS, FieldKind
from ordermart.sources.catalog import DEFAULT_YEAR, read_table
from ordermart.sources.csv_files import read_written_csv, write_csv
from ordermart.sources.tables import BatchFolder
from ordermart.workspace import checkpoint, new_folder, scratch, stage

# Amounts pass through the export unchanged, so they are not rounded to cents.
_EXPORT_KINDS = {
    name: FieldKind.NUMBER if kind is FieldKind.MONEY else kind
    for name, kind in ORDERS.kinds.items()
}


def get_latest_orders_for_export(rows: DataFrame, options: LoadOptions) -> DataFrame:
    """Return the latest row per line with all source columns, including unknown ones, as strings.

    Deduplication does not depend on parsed values, so only the selected rows need parsing.
    """
    require_columns(rows, ORDERS.columns, ORDERS.name)
    # Temporarily rename unknown columns to avoid collisions with derived columns such as "shop".
    unknown_columns = [
        name for name in data_columns(rows) if name not in ORDERS.columns
    ]
    aliases = {name: f"_unknown_{index}" for index, name in enumerate(unknown_columns)}
    cleaned = clean_export(rows.withColumnsRenamed(aliases), ORDERS, options)
    if options.strict:
        cleaned = checkpoint(cleaned)
        fail_on_malformed_cells(parse_and_report(cleaned, _EXPORT_KINDS))
    complete_rows = cleaned.drop("shop").dropna(subset=list(ORDERS.required))
    latest = latest_per_key(
        complete_rows, LINE_KEY, [*ORDERS.version_order, "image_url", *FILE_ORDER]
    )
    return latest.drop("downloaded_at", *FILE_ORDER).toDF(*data_columns(rows))


def run_export(
    rows: DataFrame, output: str, options: LoadOptions, chinese_headers: bool = False
) -> DataFrame:
    """Publish the sorted export as ``orders`` alongside its ``profile``, then read it back."""
    spark = rows.sparkSession
    headers = ORDERS.headers_by_name if chinese_headers else None

    def write_batch(lines: DataFrame, folder: str) -> None:
        # The sort scans its input twice, first to sample range bounds. Staging deduplicates and
        # parses the lines only once, and parsed values are smaller to shuffle than strings.
        sorted_lines = sort_rows(stage(lines), ["order_id", "sub_order_id"])
        column_profile = profile_during_action(
            sorted_lines, lambda df: write_csv(df, f"{folder}/orders", headers)
        )
        write_csv(column_profile, f"{folder}/profile")

    with scratch(spark):
        parsed = parse_columns(
            get_latest_orders_for_export(rows, options), _EXPORT_KINDS
        )
        batch = BatchFolder(spark, output).publish(
            partial(write_batch, parsed), options.label
        )
    return read_written_csv(spark, f"{batch.path}/orders", parsed.schema)


def export_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Write the pending order exports as one deduplicated CSV export and read it back."""
    rows = read_table(spark, data_dir, ORDERS.name)
    return run_export(
        rows, output or new_folder(spark, "export"), LoadOptions(year, strict)
    )


def profile_order_export(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return the type and non-null count of each column in the deduplicated export."""
    rows = read_table(spark, data_dir, ORDERS.name)
    return profile(
        parse_columns(
            get_latest_orders_for_export(rows, LoadOptions(year)), _EXPORT_KINDS
        )
    )
