"""CSV readers and writers.

Downloaded files vary in column order, naming and count. All files are read in a single scan, and
each record is then aligned using its own file's header.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ordermart.errors import NoMatchingFilesError
from ordermart.functions.quoting import literal, quote_literals, quote
from ordermart.operators.joins import salted_lookup
from ordermart.schemas import FILE_ORDER, MISSING_TOKENS, SOURCE_FILE, Dataset
from ordermart.sources.downloads import (
    is_visible,
    build_file_filter_options,
    require_folder,
    with_lineage,
)
from ordermart.sources.filesystem import escape_glob, has_input_files
from ordermart.sources.records import read_nth_record, read_records, scan_lines
from ordermart.workspace import stage

# Spreadsheet-compatible format: doubled quotes, preserved whitespace, no "T" in timestamps.
_SPREADSHEET_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Avoids scientific notation, with enough decimal places for any double.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


@dataclass(frozen=True)
class CsvForm:
    """Format options for a dataset's CSV files.

    ``keyword`` overrides the dataset's file name keyword, and ``header_row`` is the number of
    records before the header. Cells that exactly match one of ``missing_tokens`` are null.
    """

    keyword: str | None = None
    encoding: str = "utf-8"
    header_row: int = 0
    missing_tokens: Sequence[str] = MISSING_TOKENS


class ExtraColumnMode(Enum):
    """How to handle file columns beyond the requested ones."""

    KEEP = "each is a column"
    COMPARE = "they are one column, added_cells, by which records count as different"
    DROP = "they are ignored"


def clean_header(
    header_column: str, names_by_header: Mapping[str, str] | None = None
) -> Column:
    """Remove spaces and quotes from an array of header cells and map them to column names."""
    chars_to_remove = literal(" '\"")
    names_sql = f"transform({quote(header_column)}, cell -> translate(cell, {chars_to_remove}, ''))"
    if names_by_header:
        map_sql = f"map({quote_literals(text for pair in names_by_header.items() for text in pair)})"
        names_sql = f"transform({names_sql}, name -> coalesce(try_element_at({map_sql}, name), name))"
    return expr(names_sql)


def _string_array_sql(values: Sequence[str]) -> str:
    return f"CAST(array({quote_literals(values)}) AS ARRAY<STRING>)"


def _cells_by_name_sql(names_column: str, missing_tokens: Sequence[str]) -> str:
    """Build SQL selecting one cell per name in an array; null for a null name or missing token."""
    is_missing = (
        f"get(cells, at) IN ({quote_literals(missing_tokens)})"
        if missing_tokens
        else "false"
    )
    cell_sql = f"IF(name IS NULL OR {is_missing}, NULL, get(cells, at))"
    return f"transform({names_column}, (name, at) -> {cell_sql})"


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV ``records``, plus one ``headers`` row per file with its path and header.

    In ``headers``, ``header`` holds the raw cells and ``names`` the normalized column names. For
    duplicate names, the first is used and the rest are set to null. ``source_seq`` is 0 for the
    header and numbers the records after it from 1.
    """

    headers: DataFrame
    records: DataFrame

    def cleaned(self, missing_tokens: Sequence[str] = MISSING_TOKENS) -> CsvFiles:
        """Replace missing tokens with null, drop blank records and deduplicate within each file."""
        deduplicated_df = (
            self._rows_with("names")
            .selectExpr(
                "uri",
                "source_seq",
                f"explode(array({_cells_by_name_sql('names', missing_tokens)})) AS cells",
            )
            .filter("exists(cells, cell -> cell IS NOT NULL)")
            .groupBy("uri", "cells")
            .agg(expr("min(source_seq) AS source_seq"))
        )
        return CsvFiles(self.headers, stage(deduplicated_df))

    def table(
        self,
        columns: Sequence[str] = (),
        added: ExtraColumnMode = ExtraColumnMode.KEEP,
        missing_tokens: Sequence[str] = MISSING_TOKENS,
    ) -> DataFrame:
        """Return records as ``source_dir``, ``source_file``, ``source_seq`` and string ``columns``.

        Cells absent from a file or record are null. ``missing_tokens`` apply only to extra columns
        in ``COMPARE`` mode. Only ``KEEP`` mode collects the extra column names to the driver.
        """
        names = list(
            dict.fromkeys(
                [*columns, *(self._names() if added is ExtraColumnMode.KEEP else ())]
            )
        )
        positions = f"transform({_string_array_sql(names)}, name -> int(array_position(names, name)) - 1)"
        header_exprs = [*SOURCE_FILE, f"{positions} AS positions"]
        cell_exprs = [f"get(cells, positions[{index}])" for index in range(len(names))]
        if added is ExtraColumnMode.COMPARE:
            is_requested = f"array_contains({_string_array_sql(names)}, name)"
            extra_names = f"transform(names, name -> IF({is_requested}, NULL, name))"
            header_exprs.append(
                f"IF(array_max({extra_names}) IS NULL, NULL, {extra_names}) AS others"
            )
            extra_cells = _cells_by_name_sql("others", missing_tokens)
            cell_exprs.append(
                f"IF(array_max({extra_cells}) IS NULL, NULL, to_json({extra_cells}))"
            )
            names.append("added_cells")
        aligned_df = self._rows_with(*header_exprs).selectExpr(*FILE_ORDER, *cell_exprs)
        return aligned_df.toDF(*_make_unique_column_names([*FILE_ORDER, *names]))

    def cells(self) -> DataFrame:
        """Unpivot to long format: one row per non-null cell, with its file's column name."""
        return (
            self._rows_with("file_path", "names")
            .selectExpr(
                "file_path",
                "source_seq",
                "inline(arrays_zip(names, cells)) AS (column_name, cell)",
            )
            .dropna()
        )

    def damage(self) -> DataFrame:
        """Report corrupt raw records and headers that need a re-download, one row per ``problem``."""
        checks = {
            "short": "size(cells) < header_cells",
            "surplus": "size(cells) > header_cells",
            "undecodable": r"exists(cells, cell -> contains(cell, '\uFFFD'))",
            "cut_off": "cut_off",
        }
        problems_sql = ", ".join(
            f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
        )
        records_df = self._rows_with(
            "file_path", "size(header) AS header_cells", first_seq=0
        )
        return records_df.selectExpr(
            "file_path",
            "source_seq",
            f"explode(array_compact(array({problems_sql}))) AS problem",
            "line_no",
            "size(cells) AS cells",
            "header_cells",
        )

    def _rows_with(self, *header_exprs: str, first_seq: int = 1) -> DataFrame:
        """Join per-file header expressions to the records, salted to avoid skew on large files."""
        records_df = self.records.filter(f"source_seq >= {first_seq:d}")
        headers_df = self.headers.selectExpr("uri", *header_exprs)
        return salted_lookup(
            records_df,
            headers_df,
            ["uri"],
            "source_seq",
            counted=records_df.select("uri"),
        )

    def _names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by average position."""
        avg_positions = (
            self.headers.selectExpr("posexplode(names) AS (position, name)")
            .dropna()
            .groupBy("name")
            .agg(expr("avg(position) AS position"))
            .collect()
        )
        return [
            name
            for name, _ in sorted(
                avg_positions, key=lambda row: (row.position, row.name)
            )
        ]


def open_csv_files(
    spark: SparkSession,
    root: str,
    keywords: Sequence[str],
    *,
    header_row: int = 0,
    encoding: str = "utf-8",
    names_by_header: Mapping[str, str] | None = None,
    paths: Sequence[str] | None = None,
    must_match: bool = True,
    headers_only: bool = False,
) -> CsvFiles:
    """Read the files under ``root`` that match any of ``keywords``, reading each file once.

    ``header_row`` is the number of records before the header. ``names_by_header`` maps headers to
    column names, and ``paths`` limits the scan to the given files. ``must_match`` raises if no file
    matches. ``headers_only`` returns only the header records, which is much cheaper.
    """
    require_folder(spark, root)
    lines_df = scan_lines(spark, paths or [root], build_file_filter_options(keywords))
    if must_match and not has_input_files(lines_df):
        expected_keywords = " or ".join(map(repr, keywords))
        raise NoMatchingFilesError(
            f"No CSV file below {root} has {expected_keywords} in its name"
        )
    visible_df = lines_df.filter(is_visible(spark, root, col("_metadata.file_path")))
    header_no = header_row + 1
    if headers_only:
        records_df = read_nth_record(visible_df, header_no, encoding)
    else:
        records_df = read_records(visible_df, encoding)
    records_df = records_df.withColumn("source_seq", col("record_no") - header_no)
    unique_names_sql = "transform(names, (name, at) -> IF(array_position(names, name) > at, name, NULL))"
    headers_df = (
        with_lineage(records_df.filter(f"record_no = {header_no:d}"), root)
        .selectExpr("uri", "file_path", *SOURCE_FILE, "cells AS header")
        .withColumn("names", clean_header("header", names_by_header))
        .withColumn("names", expr(unique_names_sql))
    )
    return CsvFiles(stage(headers_df), records_df.drop("record_no"))


def _make_unique_column_names(names: Sequence[str]) -> list[str]:
    """Add a numeric suffix to duplicate and empty column names, e.g. ``a (2)``.

    Spark column names are case-insensitive and must be non-empty. Cleaned header names contain no
    spaces, so the part before the space is always the header name.
    """
    name_counts: Counter[str] = Counter()
    columns = []
    for name in names:
        name_counts[name.lower()] += 1
        occurrence = name_counts[name.lower()]
        columns.append(name if name and occurrence == 1 else f"{name} ({occurrence})")
    return columns


def open_dataset(
    spark: SparkSession,
    root: str,
    dataset: Dataset,
    form: CsvForm | None = None,
    **options: Any,
) -> CsvFiles:
    """Call ``open_csv_files`` for a known dataset, accepting Chinese or English headers."""
    form = form or CsvForm()
    return open_csv_files(
        spark,
        root,
        [form.keyword or dataset.keyword],
        header_row=form.header_row,
        encoding=form.encoding,
        names_by_header=dataset.names_by_header,
        **options,
    )


def read_dataset(
    spark: SparkSession,
    root: str,
    dataset: Dataset,
    added: ExtraColumnMode = ExtraColumnMode.KEEP,
    **options: Any,
) -> DataFrame:
    """Read the raw rows of a known dataset from files in the default CSV format."""
    return open_dataset(spark, root, dataset, **options).table(dataset.columns, added)


def scan_csv(
    spark: SparkSession,
    root: str,
    keyword: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    **options: Any,
) -> DataFrame:
    """Return cleaned CSV records with all columns, passing ``options`` to ``open_csv_files``."""
    return (
        open_csv_files(spark, root, [keyword], **options)
        .cleaned(missing_tokens)
        .table()
    )


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write CSV files with a header row to a new folder, renaming columns by ``headers`` if given.

    Numbers are written as unrounded plain decimals. For a sorted DataFrame, file name order
    matches the sort order.
    """

    def format_column(column: str, data_type: str) -> str:
        if data_type != "double":
            return column
        plain_decimal = f"format_number({column}, '{_PLAIN_DECIMAL_FORMAT}')"
        return f"IF(contains(string({column}), 'E'), {plain_decimal}, string({column}))"

    formatted_df = df.selectExpr(
        *(format_column(quote(name), data_type) for name, data_type in df.dtypes)
    )
    renamed_df = formatted_df.toDF(
        *((headers or {}).get(name, name) for name in df.columns)
    )
    renamed_df.write.options(**_SPREADSHEET_CSV_OPTIONS).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. Empty strings are read as null."""
    reader = spark.read.options(
        **_SPREADSHEET_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    return reader.schema(schema).csv(escape_glob(path))
