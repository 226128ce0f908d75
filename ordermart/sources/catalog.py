"""Catalog of job inputs, accessed by name.

A *data folder* contains one Parquet table ``<name>.parquet`` per input: three stores, three exports
pending load, five lookups, and two archived download folders: ``inbox_files`` (exports) and
``download_files`` (exports and lookups). Each job reads only the tables it needs.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.errors import MalformedValuesError
from ordermart.functions.cells import parse_cell
from ordermart.functions.quoting import literal, quote_identifiers
from ordermart.operators.cleaning import (
    clean_rows,
    parse_and_report,
    parse_columns,
    require_columns,
    union_by_name,
)
from ordermart.schemas import EXPORTS, FILE_ORDER, LOOKUPS, Export, FieldKind, Lookup
from ordermart.session import run_concurrently
from ordermart.sources.csv_files import read_dataset
from ordermart.sources.downloads import unpack_files
from ordermart.sources.tables import ParquetTable
from ordermart.workspace import new_folder, scratch

# Year assumed for the downloads in a data folder, since their file names omit it.
DEFAULT_YEAR = 2024


class Stores(NamedTuple):
    """The three append-only stores. In each, ``row_id`` gives the insertion order."""

    orders: DataFrame
    settlements: DataFrame
    refunds: DataFrame


class Lookups(NamedTuple):
    """The five manually maintained lookup tables, as returned by ``prepare_lookup``."""

    coupons: DataFrame
    affiliates: DataFrame
    place_aliases: DataFrame
    cities: DataFrame
    products: DataFrame


def get_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    return ParquetTable(spark, f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return get_table(spark, data_dir, name).read()


def read_stores(spark: SparkSession, data_dir: str) -> Stores:
    read_actions = (
        partial(read_table, spark, data_dir, export.store) for export in EXPORTS
    )
    return Stores(*run_concurrently(spark, *read_actions))


def conform_store(df: DataFrame, export: Export) -> DataFrame:
    """Conform a store from a database or external tool to the expected column names and types.

    Chinese column names are translated. Without a ``row_id`` the insertion order is unknown, so a
    row hash is used as a deterministic tiebreaker. The hash is negative, so rows loaded later sort
    after these.
    """
    df = df.withColumnsRenamed(
        {field.header: field.name for field in export.store_fields}
    )
    source_types = dict(df.dtypes)
    casts = {
        field.name: (
            parse_cell(field.name, field.kind)
            if source_types[field.name] == FieldKind.TEXT.value
            else expr(f"CAST({field.name} AS {field.kind.value})")
        )
        for field in export.store_fields
        if source_types.get(field.name, field.kind.value) != field.kind.value
    }
    row_hash_sql = (
        f"-1 - shiftrightunsigned(xxhash64({quote_identifiers(source_types)}), 1)"
    )
    row_id_sql = "bigint(row_id)" if "row_id" in source_types else row_hash_sql
    return df.withColumns({**casts, "row_id": expr(row_id_sql)})


def prepare_lookup(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Clean a lookup, parse its values and drop its purely descriptive columns.

    Malformed numbers become null. Rows that differ only in a dropped column are not deduplicated.
    """
    require_columns(df, lookup.kept_kinds, lookup.name)
    typed_df = parse_columns(clean_rows(df), lookup.kept_kinds)
    if not lookup.extensible:
        return typed_df.select(*lookup.kept_kinds)
    return typed_df.drop(
        *FILE_ORDER, *(field.name for field in lookup.fields if not field.kept)
    )


def find_malformed_cells(raw_lookups: Mapping[Lookup, DataFrame]) -> DataFrame:
    """Return the raw lookup cells that ``prepare_lookup`` cannot parse, with their row keys."""

    def find_in_lookup(lookup: Lookup, df: DataFrame) -> DataFrame:
        require_columns(df, lookup.kept_kinds, lookup.name)
        first_key, second_key, *_ = *lookup.keys, "string(NULL)"
        return parse_and_report(clean_rows(df), lookup.kept_kinds).selectExpr(
            f"{literal(lookup.name)} AS lookup",
            f"{first_key} AS key_1",
            f"{second_key} AS key_2",
            "inline(malformed)",
        )

    return union_by_name(
        find_in_lookup(*entry) for entry in raw_lookups.items() if entry[0].has_numbers
    )


def fail_on_malformed_lookups(
    raw_lookups: Mapping[Lookup, DataFrame], max_examples: int = 5
) -> None:
    """Raise ``MalformedValuesError`` with examples if ``find_malformed_cells`` returns any rows."""
    examples = [
        f"{row.lookup} {row.key_1!r}: {row.cell!r} in {row.column_name} is no {row.problem}"
        for row in find_malformed_cells(raw_lookups).take(max_examples)
    ]
    if examples:
        raise MalformedValuesError(
            "\n  ".join(["Malformed lookup values, among them:", *examples])
        )


def read_numeric_lookups(spark: SparkSession, data_dir: str) -> dict[Lookup, DataFrame]:
    """Read the lookups that have numeric columns, as raw strings."""
    return {
        lookup: read_table(spark, data_dir, lookup.name)
        for lookup in LOOKUPS
        if lookup.has_numbers
    }


def read_lookup(spark: SparkSession, data_dir: str, lookup: Lookup) -> DataFrame:
    return prepare_lookup(read_table(spark, data_dir, lookup.name), lookup)


def read_lookups(spark: SparkSession, data_dir: str, strict: bool = False) -> Lookups:
    """Read all five lookups. With ``strict``, malformed numbers raise instead of becoming null."""
    if strict:
        fail_on_malformed_lookups(read_numeric_lookups(spark, data_dir))
    read_actions = (partial(read_lookup, spark, data_dir, lookup) for lookup in LOOKUPS)
    return Lookups(*run_concurrently(spark, *read_actions))


def import_lookups(
    spark: SparkSession,
    root: str,
    data_dir: str,
    label: str | None = None,
    strict: bool = False,
) -> Lookups:
    """Import the lookups from CSV files under ``root`` into a data folder and return them.

    With ``strict``, a malformed number raises before anything is written.
    """
    tables = [get_table(spark, data_dir, lookup.name) for lookup in LOOKUPS]
    if not all(table.has(label) for table in tables):
        with scratch(spark):
            read_actions = (
                partial(read_dataset, spark, root, lookup) for lookup in LOOKUPS
            )
            raw_dfs = run_concurrently(spark, *read_actions)
            if strict:
                fail_on_malformed_lookups(dict(zip(LOOKUPS, raw_dfs)))
            write_actions = (
                partial(table.replace, df, label) for table, df in zip(tables, raw_dfs)
            )
            run_concurrently(spark, *write_actions)
    return read_lookups(spark, data_dir)


def restore_inbox(
    spark: SparkSession, data_dir: str, archive: str = "inbox_files"
) -> str:
    """Unpack an archived download folder from a data folder and return the restored path."""
    root = new_folder(spark, "inbox")
    unpack_files(read_table(spark, data_dir, archive), root)
    return root
