"""Load exports into their stores.

Orders, settlements and refund claims share one pipeline, configured by their ``Export``: clean
the strings, parse types, reject rows with missing required values, keep the latest version of each
line, and append. Rejected rows and malformed cells are written to a quarantine table.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, get, lit, when, xxhash64

from ordermart.errors import MalformedValuesError, OrderMartError
from ordermart.functions.paths import parse_download_time, extract_shop
from ordermart.functions.quoting import literal, quote_identifiers
from ordermart.operators.cleaning import (
    nullify_marker,
    deduplicate_per_file,
    drop_blank_rows,
    nullify_tokens,
    forward_fill_marker,
    parse_and_report,
    require_columns,
    union_by_name,
)
from ordermart.operators.joins import find_hot_keys, is_broadcastable, anti_join
from ordermart.operators.latest import latest_per_key
from ordermart.operators.packing import pack_cells, unpack_cells
from ordermart.operators.screening import split_by_keys
from ordermart.plans.current import LINE_KEY, compute_net_settlements
from ordermart.plans.inbox import fail_on_missing_columns
from ordermart.schemas import (
    EXPORTS,
    FAILED_FETCH,
    FILE_ORDER,
    ORDERS,
    REFUNDS,
    SETTLEMENTS,
    SOURCE_FILE,
    Export,
)
from ordermart.session import run_concurrently
from ordermart.sources.catalog import (
    DEFAULT_YEAR,
    Stores,
    conform_store,
    read_table,
    restore_inbox,
)
from ordermart.sources.csv_files import ExtraColumnMode, CsvForm, open_dataset
from ordermart.sources.database import (
    Database,
    DatabaseTable,
    default_database,
    overlong_columns,
)
from ordermart.sources.tables import (
    ParquetTable,
    Store,
    compute_content_label,
    compute_label,
)
from ordermart.workspace import checkpoint, new_folder, scratch, stage

logger = logging.getLogger(__name__)

# The order columns that reporting reads from a database.
REPORTING_COLUMNS = (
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
    "list_price",
    "purchase_price",
    "amount_payable",
    "shipping_fee",
    "amount_received",
    "refund_requested_at",
    "refund_updated_at",
    "refund_amount",
    "refund_reason",
    "discount_detail",
    "buyer_reviewed",
    "downloaded_at",
)

# Partition key that co-locates all versions of a line, and duplicates of a row with no line ID.
_GROUP_HASH_EXPR = (
    f"hash(coalesce(nullif(sub_order_id, {literal(FAILED_FETCH)}), source_dir || source_file)) "
    "AS _group"
)
_IS_INVALID = "rejection IS NOT NULL OR size(malformed) > 0"


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading an export.

    ``year`` supplies the year for download times in file names. It may be a column expression if
    a folder spans several years. ``strict`` fails on a malformed value or missing column instead
    of reading null. ``pad_failed_fetches`` forward-fills failed fetches instead of nulling them.
    ``label`` makes the load idempotent per table. ``form`` is the CSV format, and ``added``
    controls whether records that differ only in extra columns count as distinct. ``read_once``
    disables the pre-scan of line IDs; that scan can save a shuffle but is only cheap on a
    columnar table.
    """

    year: int | Column = field(default_factory=lambda: date.today().year)
    strict: bool = False
    pad_failed_fetches: bool = False
    label: str | None = None
    form: CsvForm = field(default_factory=CsvForm)
    added: ExtraColumnMode = ExtraColumnMode.COMPARE
    read_once: bool = False


def clean_export(
    rows: DataFrame, export: Export, options: LoadOptions, grouped: bool = False
) -> DataFrame:
    """Clean raw rows, deduplicate them per file and add ``shop``.

    For snapshots, also replace failed-fetch markers and add ``downloaded_at``. If ``grouped``,
    partition by an additional ``_group`` column that co-locates the rows of each line.
    """
    require_columns(rows, [*FILE_ORDER, *export.kept_kinds], export.name)
    non_blank = drop_blank_rows(nullify_tokens(rows, options.form.missing_tokens))
    if grouped:
        cleaned = _deduplicate_in_groups(non_blank)
    elif export.snapshots and not options.read_once and not is_broadcastable(rows):
        cleaned = _clean_with_bloom_filter(rows, options.form.missing_tokens)
    else:
        cleaned = deduplicate_per_file(non_blank)
    if export.snapshots:
        cleaned = (
            forward_fill_marker(cleaned)
            if options.pad_failed_fetches
            else nullify_marker(cleaned)
        )
        cleaned = cleaned.withColumn("downloaded_at", parse_download_time(options.year))
    return cleaned.withColumn("shop", extract_shop())


def _select_line_ids(rows: DataFrame, options: LoadOptions) -> DataFrame:
    """Select the source file and line ID of each raw row without reading the other columns."""
    return nullify_tokens(
        rows.select(*SOURCE_FILE, *LINE_KEY), options.form.missing_tokens
    )


def _clean_with_bloom_filter(
    rows: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Return the same rows as ``clean_rows``, shuffling only potential duplicates.

    A row whose line ID is unique within its file has no duplicates, so it can skip the shuffle.
    Rows are split before cleaning so that each branch cleans only its own rows.
    """
    line_id = col("sub_order_id")
    key = "_line_in_file"
    keyed = rows.withColumn(
        key, xxhash64(*SOURCE_FILE, when(~line_id.isin(list(missing_tokens)), line_id))
    )
    duplicate_keys = stage(keyed.groupBy(key).count().filter("count > 1"))
    duplicate_candidates, unique_rows = (
        drop_blank_rows(nullify_tokens(df.drop(key), missing_tokens))
        for df in split_by_keys(keyed, duplicate_keys, key)
    )
    return unique_rows.unionByName(deduplicate_per_file(duplicate_candidates))


def _deduplicate_in_groups(rows: DataFrame) -> DataFrame:
    """Repartition by ``_group`` and deduplicate per file, packing strings for the shuffle."""
    string_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in FILE_ORDER
    ]
    packed = pack_cells(
        rows.selectExpr("*", _GROUP_HASH_EXPR), string_columns
    ).repartition("_group")
    return unpack_cells(deduplicate_per_file(packed), string_columns)


def validate_export(rows: DataFrame, export: Export, options: LoadOptions) -> DataFrame:
    """Clean and parse rows, adding each row's ``malformed`` cells and any ``rejection`` reason."""
    return _validate_cleaned_rows(clean_export(rows, export, options), export)


def _validate_cleaned_rows(
    cleaned: DataFrame, export: Export, *passthrough_columns: str
) -> DataFrame:
    parsed = parse_and_report(cleaned, export.kept_kinds)
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN 'no {name}'" for name in export.required
    )
    return parsed.selectExpr(
        *FILE_ORDER,
        *export.store_columns,
        "malformed",
        f"CASE {when_clauses} END AS rejection",
        *passthrough_columns,
    )


def validate_and_deduplicate_export(
    rows: DataFrame, export: Export, options: LoadOptions
) -> DataFrame:
    """Validate rows and select the latest snapshot versions within the deduplication shuffle.

    Selected rows are flagged ``is_accepted``; other rows are kept only if they need quarantining.
    If a hot line key would overload a task, fall back to ``validate_export``. That function and
    ``get_accepted_rows`` each need a shuffle, but both reduce the row count before shuffling.
    """
    require_columns(rows, [*FILE_ORDER, *export.kept_kinds], export.name)
    if not export.snapshots or options.pad_failed_fetches or options.read_once:
        return validate_export(rows, export, replace(options, read_once=True))
    if not is_broadcastable(rows) and find_hot_keys(
        _select_line_ids(rows, options).selectExpr(_GROUP_HASH_EXPR), ["_group"]
    ):
        return validate_export(rows, export, replace(options, read_once=True))

    validated = _validate_cleaned_rows(
        clean_export(rows, export, options, grouped=True), export, "_group"
    )
    latest_first = ", ".join(
        f"{name} DESC NULLS FIRST" for name in (*export.version_order, *FILE_ORDER)
    )
    window = f"PARTITION BY _group, {quote_identifiers(LINE_KEY)} ORDER BY rejection NULLS FIRST, {latest_first}"
    is_accepted_expr = (
        f"row_number() OVER ({window}) = 1 AND rejection IS NULL AS is_accepted"
    )
    return (
        validated.selectExpr("*", is_accepted_expr)
        .filter(f"is_accepted OR {_IS_INVALID}")
        .drop("_group")
    )


def get_accepted_rows(validated: DataFrame, export: Export) -> DataFrame:
    """Return the validated rows to append, retaining their file order columns."""
    rows = validated.filter("rejection IS NULL").drop("rejection", "malformed")
    if "is_accepted" in rows.columns:
        return rows.filter("is_accepted").drop("is_accepted")
    if not export.version_order:
        return rows
    return latest_per_key(rows, LINE_KEY, [*export.version_order, *FILE_ORDER])


def build_quarantine_entries(validated: DataFrame, export: Export) -> DataFrame:
    """Build one entry per rejected row and per malformed cell, with file, position and reason.

    ``content`` holds the row as JSON or the raw cell value.
    """
    row_json = f"to_json(struct({quote_identifiers(export.store_columns)}))"
    row_entry = f"struct('row' AS scope, rejection AS reason, {row_json} AS content)"
    cell_reason = "'malformed ' || bad.problem || ' in ' || bad.column_name"
    cell_entry = (
        f"struct('cell' AS scope, {cell_reason} AS reason, bad.cell AS content)"
    )
    entries = f"IF(rejection IS NULL, array(), array({row_entry})) || transform(malformed, bad -> {cell_entry})"
    return validated.selectExpr(
        f"{literal(export.name)} AS dataset", *FILE_ORDER, f"inline({entries})"
    )


def fail_on_malformed_cells(validated: DataFrame, max_examples: int = 5) -> None:
    """Raise an error with examples if any of the checkpointed rows has ``malformed`` cells."""
    examples = validated.selectExpr(*FILE_ORDER, "inline(malformed)").take(max_examples)
    if examples:
        messages = (
            f"{row.source_dir}/{row.source_file}, row {row.source_seq}: "
            f"{row.cell!r} in {row.column_name} is no {row.problem}"
            for row in examples
        )
        raise MalformedValuesError(
            "\n  ".join(["Malformed values, among them:", *messages])
        )


def with_row_ids(rows: DataFrame, export: Export, last_row_id: int) -> DataFrame:
    """Project accepted rows to the store schema; an increasing ``row_id`` replaces file order."""
    # IDs only break ties within a line. An order load has one row per line, so it skips the sort.
    ordered = rows if export.snapshots else rows.orderBy(*FILE_ORDER)
    return ordered.selectExpr(
        f"{last_row_id + 1:d}L + monotonically_increasing_id() AS row_id",
        *export.store_columns,
    )


def run_load(
    rows: DataFrame,
    export: Export,
    table: Store,
    quarantine: ParquetTable,
    options: LoadOptions,
) -> None:
    """Validate raw rows, atomically append accepted rows to ``table`` and quarantine failures."""
    if table.has(options.label) and quarantine.has(options.label):
        logger.info("%s: load %s is already done", export.name, options.label)
        return
    validated = checkpoint(validate_and_deduplicate_export(rows, export, options))
    if options.strict:
        fail_on_malformed_cells(validated)
    write_validated_rows(validated, export, table, quarantine, options.label)


def _validate_text_lengths(rows: DataFrame) -> DataFrame:
    """Return parsed rows in ``validate_export`` format, with a ``rejection`` for overlong text."""
    too_long = overlong_columns(rows.drop(*FILE_ORDER))
    reason = concat(lit("over-long text in "), get(too_long, 0))
    empty_malformed = array().cast(
        "array<struct<column_name: string, problem: string, cell: string>>"
    )
    return checkpoint(
        rows.withColumns({"rejection": reason, "malformed": empty_malformed})
    )


def write_validated_rows(
    validated: DataFrame,
    export: Export,
    table: Store,
    quarantine: ParquetTable,
    label: str | None,
) -> None:
    """Append accepted rows to ``table`` and validation failures to ``quarantine``.

    Expects the checkpointed output of ``validate_export`` or ``validate_and_deduplicate_export``.
    If the table limits text length, a line with overlong text is also quarantined, with no
    fallback to an older version.
    """
    accepted = get_accepted_rows(validated, export)
    entries = build_quarantine_entries(validated.filter(_IS_INVALID), export)
    if table.limits_text:
        length_validated = _validate_text_lengths(accepted)
        accepted = length_validated.filter("rejection IS NULL")
        entries = entries.unionByName(
            build_quarantine_entries(length_validated, export)
        )

    def write_accepted() -> None:
        table.append(with_row_ids(accepted, export, table.last_row_id()), label)

    def write_quarantine() -> None:
        counts = dict(
            quarantine.append(entries, label).groupBy("scope").count().collect()
        )
        logger.info(
            "%s: %d rows rejected and %d cells malformed; see %s",
            export.name,
            counts.get("row", 0),
            counts.get("cell", 0),
            quarantine.path,
        )

    run_concurrently(validated.sparkSession, write_accepted, write_quarantine)


class Warehouse:
    """Load destination that holds the stores as Parquet in ``folder`` or in a ``database``.

    Quarantine tables are always in the folder. With Parquet stores it is also a data folder.
    ``table_names`` overrides a store's database table name, e.g. to target an existing table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: Database | None = None,
        table_names: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.database = database
        self.mart_folder = f"{folder}/mart"
        self._table_names = table_names or {}

    def store(self, export: Export) -> Store:
        if self.database:
            name = self._table_names.get(export.store, export.store)
            headers = {
                store_field.name: store_field.header
                for store_field in export.store_fields
            }
            return DatabaseTable(self.spark, self.database, name, headers=headers)
        return ParquetTable(self.spark, f"{self.folder}/{export.store}.parquet")

    def quarantine(self, export: Export) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/quarantine/{export.name}")

    def read(self, export: Export) -> DataFrame:
        """Read a store, returning an empty DataFrame if nothing has been loaded yet."""
        store = self.store(export)
        if not store.exists():
            return self.spark.createDataFrame([], export.store_schema)
        return conform_store(store.read(), export)

    def read_all(self) -> Stores:
        """Read all three stores. Only orders must exist, since a shop may have no affiliates."""
        if not self.store(ORDERS).exists():
            raise OrderMartError(
                f"No orders have been loaded into the warehouse {self.folder}"
            )
        return Stores(*map(self.read, EXPORTS))

    def take_over(
        self,
        table: DataFrame | ParquetTable,
        export: Export,
        label: str = "starting-rows",
    ) -> None:
        """Import rows from an existing table that are not yet in the store, once per label.

        A new Parquet store preserves the source row IDs. Any other store assigns IDs after its
        own, in source order. Compatible ``ParquetTable`` files are copied directly to a new store.
        """
        store = self.store(export)
        if store.has(label):
            return
        if isinstance(table, ParquetTable):
            if not self.database and store.start_as_copy(
                table, export.store_schema, label
            ):
                return
            table = table.read()
        rows = conform_store(table, export)
        require_columns(rows, export.store_columns, export.store)
        rows = rows.selectExpr("row_id", *export.store_columns)
        if store.limits_text:
            lineage_exprs = [
                "'' AS source_dir",
                f"'{export.store}' AS source_file",
                "row_id AS source_seq",
            ]
            length_validated = _validate_text_lengths(
                rows.selectExpr("*", *lineage_exprs)
            )
            self.quarantine(export).append(
                build_quarantine_entries(length_validated, export), label
            )
            rows = length_validated.filter("rejection IS NULL").select(*rows.columns)
        if store.exists() or self.database:
            row_hash_expr = f"unhex(sha2(to_json(struct({quote_identifiers(export.store_columns)})), 256)) AS _row"
            new_rows = anti_join(
                rows.selectExpr("*", row_hash_expr),
                self.read(export).selectExpr(row_hash_expr),
                ["_row"],
            )
            row_id_expr = f"{store.last_row_id() + 1:d}L + monotonically_increasing_id() AS row_id"
            rows = new_rows.orderBy("row_id").selectExpr(
                row_id_expr, *export.store_columns
            )
        store.append(rows, label)

    def load(self, rows: DataFrame, export: Export, options: LoadOptions) -> None:
        """Load raw rows; see ``run_load``."""
        run_load(rows, export, self.store(export), self.quarantine(export), options)

    def load_files(
        self, root: str, exports: Sequence[Export], options: LoadOptions
    ) -> None:
        """Load the files under ``root``, one export at a time.

        Nothing is written unless every export has files. With a label, a restart reads only the
        files for incomplete loads.
        """
        with scratch(self.spark):
            pending_files = {
                export: open_dataset(self.spark, root, export, options.form)
                for export in exports
                if not self.store(export).has(options.label)
                or not self.quarantine(export).has(options.label)
            }
            if options.strict:
                for export, files in pending_files.items():
                    fail_on_missing_columns(files, export)
            for export, files in pending_files.items():
                rows = files.table(
                    export.columns, options.added, options.form.missing_tokens
                )
                self.load(rows, export, replace(options, read_once=True))


def read_pending_rows(
    spark: SparkSession, data_dir: str, export: Export, year: int
) -> DataFrame:
    """Return the rows a load from ``data_dir`` would append, with their file order columns."""
    rows = read_table(spark, data_dir, export.name)
    return get_accepted_rows(validate_export(rows, export, LoadOptions(year)), export)


def _load_table(
    spark: SparkSession,
    data_dir: str,
    export: Export,
    output: str | None,
    options: LoadOptions,
    database: Database | None = None,
) -> DataFrame:
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"), database)
    high_water_mark = warehouse.store(export).last_row_id()
    warehouse.load(read_table(spark, data_dir, export.name), export, options)
    return warehouse.read(export).filter(f"row_id > {high_water_mark}").drop("row_id")


def load_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Load the pending order exports and return the appended rows, one per line."""
    return _load_table(spark, data_dir, ORDERS, output, LoadOptions(year, strict))


def load_settlements(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load pending settlements that have a nickname and timestamp; return the appended rows."""
    return _load_table(spark, data_dir, SETTLEMENTS, output, LoadOptions(strict=strict))


def load_refunds(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the latest completed claim for each line and return the appended rows."""
    return _load_table(spark, data_dir, REFUNDS, output, LoadOptions(strict=strict))


def load_orders_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Load the order files of the download folder and return the order store."""
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"))
    options = LoadOptions(year, added=ExtraColumnMode.DROP)
    warehouse.load_files(restore_inbox(spark, data_dir), [ORDERS], options)
    return warehouse.read(ORDERS).drop("row_id")


def _compute_inbox_label(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Derive a load label from the inbox content.

    Without ``output``, the target is a new folder with no previous runs, so a constant suffices.
    """
    return (
        compute_content_label(read_table(spark, data_dir, "inbox_files"))
        if output
        else "first"
    )


def load_affiliate_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    label: str | None = None,
) -> DataFrame:
    """Load the settlement files, then the refund files, and return net settlements per line.

    Without a ``label``, the same files resume the previous load and new files start a new one.
    """
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"))
    options = LoadOptions(label=label or _compute_inbox_label(spark, data_dir, output))
    warehouse.load_files(
        restore_inbox(spark, data_dir), [SETTLEMENTS, REFUNDS], options
    )
    return compute_net_settlements(warehouse.read(SETTLEMENTS), warehouse.read(REFUNDS))


def backfill_archived_refunds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keyword: str = "archive",
    header_row: int = 2,
    encoding: str = "GBK",
) -> DataFrame:
    """Load the current refund files, then the archived ones, into one store; return its rows."""
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"))
    root = restore_inbox(spark, data_dir)
    content_label = _compute_inbox_label(spark, data_dir, output)
    for csv_format in (CsvForm(), CsvForm(keyword, encoding, header_row)):
        warehouse.load_files(
            root,
            [REFUNDS],
            LoadOptions(
                label=compute_label(content_label, csv_format), form=csv_format
            ),
        )
    return warehouse.read(REFUNDS).drop("row_id")


def get_stored_versions(stores: Stores) -> DataFrame:
    """Union the three stores, returning each row's IDs, version timestamp and main amount."""
    columns_by_dataset = {
        "orders": ("downloaded_at", "amount_payable"),
        "settlements": ("settled_at", "commission"),
        "refunds": ("claim_completed_at", "returned_commission"),
    }
    return union_by_name(
        rows.selectExpr(
            f"'{dataset}' AS dataset",
            "shop",
            "order_id",
            "sub_order_id",
            f"{timestamp_column} AS version_at",
            f"{amount_column} AS amount",
        )
        for rows, (dataset, (timestamp_column, amount_column)) in zip(
            stores, columns_by_dataset.items()
        )
    )


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    database: Database | None = None,
) -> DataFrame:
    """Load the pending orders into a SQL database and read back the reporting columns.

    If ``database`` is omitted, ``default_database`` is used.
    """
    database = database or default_database(spark)
    loaded = _load_table(spark, data_dir, ORDERS, output, LoadOptions(year), database)
    return loaded.selectExpr(*REPORTING_COLUMNS)
