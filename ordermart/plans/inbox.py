"""Inspect the files in a download folder before loading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.errors import MissingColumnsError
from ordermart.functions.paths import file_path, extract_shop
from ordermart.functions.quoting import quote_literals
from ordermart.schemas import EXPORTS, LOOKUPS, MISSING_TOKENS, ORDERS, REFUNDS, Dataset
from ordermart.sources.catalog import restore_inbox
from ordermart.sources.csv_files import (
    ExtraColumnMode,
    CsvFiles,
    clean_header,
    open_csv_files,
    open_dataset,
)
from ordermart.sources.downloads import find_files
from ordermart.sources.tables import save_table

_KEYWORDS = [dataset.keyword for dataset in (*EXPORTS, *LOOKUPS)]


def build_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List the input files under ``root`` with their dataset keyword, shop and size."""
    return find_files(spark, root, _KEYWORDS).select(
        "keyword",
        "source_dir",
        "source_file",
        extract_shop().alias("shop"),
        "size_bytes",
    )


def detect_header_drift(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    """Report each file's header size, number of normalized names, and missing and extra columns."""
    files = find_files(spark, root, [dataset.keyword]).select("file_path")
    parsed_headers = open_dataset(
        spark, root, dataset, must_match=False, headers_only=True
    ).headers
    headers = files.join(
        parsed_headers.select("file_path", "header"), "file_path", "left"
    )
    expected = f"array({quote_literals(dataset.columns)})"
    return (
        headers.selectExpr("file_path", "coalesce(header, array()) AS header")
        .withColumn("cleaned", clean_header("header"))
        .withColumn("names", clean_header("header", dataset.names_by_header))
        .selectExpr(
            "file_path",
            "size(header) AS header_cells",
            "size(filter(header, (cell, position) -> cell != cleaned[position])) AS respelled",
            f"array_join(sort_array(array_except({expected}, names)), ',') AS missing_columns",
            f"array_join(sort_array(array_except(names, {expected})), ',') AS extra_columns",
        )
    )


def fail_on_missing_columns(
    files: CsvFiles, dataset: Dataset, max_examples: int = 5
) -> None:
    """Raise an error with examples if a non-empty file is missing a column the jobs retain."""
    missing_columns_expr = (
        f"sort_array(array_except(array({quote_literals(dataset.kept_kinds)}), names))"
    )
    examples = (
        files.headers.selectExpr(
            "file_path", f"array_join({missing_columns_expr}, ', ') AS lacking"
        )
        .filter("lacking != ''")
        .take(max_examples)
    )
    if examples:
        messages = (f"{row.file_path} lacks {row.lacking}" for row in examples)
        raise MissingColumnsError(
            "\n  ".join(["Files lack needed columns, among them:", *messages])
        )


def find_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of the download folder that each job would read."""
    return build_file_inventory(spark, restore_inbox(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each order file's header differs from the expected columns."""
    return detect_header_drift(spark, restore_inbox(spark, data_dir), ORDERS)


def scan_csv_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keyword: str = ORDERS.keyword,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    header_row: int = 0,
    encoding: str = "utf-8",
) -> DataFrame:
    """Write files matching a keyword as one wide table of strings and return its non-null cells."""
    root = restore_inbox(spark, data_dir)
    csv_options = {"header_row": header_row, "encoding": encoding}
    files = open_csv_files(
        spark, root, [keyword], must_match=False, **csv_options
    ).cleaned(missing_tokens)
    save_table(files.table(), output, "scanned-files")
    return files.cells()


def scan_legacy_files(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "archive",
    header_row: int = 2,
    encoding: str = "GBK",
) -> DataFrame:
    """Read archived refund files as strings, handling their title rows and legacy encoding."""
    root = restore_inbox(spark, data_dir)
    csv_options = {"header_row": header_row, "encoding": encoding}
    files = open_csv_files(spark, root, [keyword], must_match=False, **csv_options)
    rows = files.cleaned().table(REFUNDS.columns, ExtraColumnMode.DROP)
    return rows.select(file_path().alias("file_path"), "source_seq", *REFUNDS.columns)


def damaged_file_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that are truncated, undecodable, too short or too long, with line numbers."""
    root = restore_inbox(spark, data_dir, "download_files")
    return open_csv_files(spark, root, _KEYWORDS, must_match=False).damage()
