"""Full and incremental mart refreshes from pending exports.

Each stage publishes under a label, so a restart skips completed stages. Unless the caller supplies
a label, it is derived from the content of the stage's input, so new input is never mistaken for
input that was already processed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import is_broadcastable, matching, shuffle_semi_join
from ordermart.operators.screening import bloom_filter_by_keys
from ordermart.plans.current import LINE_KEY, normalize_line_ids
from ordermart.plans.loads import LoadOptions, Warehouse
from ordermart.plans.mart import lines_with_deals, mart_rows, run_mart
from ordermart.schemas import EXPORTS, LOOKUPS, Export
from ordermart.session import WIDE_ROW_SETTINGS, run_concurrently, temporary_settings
from ordermart.sources.catalog import (
    DEFAULT_YEAR,
    Lookups,
    Stores,
    import_lookups,
    read_lookups,
    read_table,
    restore_inbox,
    get_table,
)
from ordermart.sources.tables import (
    BatchFolder,
    KeyedTable,
    compute_content_label,
    compute_label,
)
from ordermart.workspace import new_folder, scratch, stage

_STORE_NAMES = tuple(export.store for export in EXPORTS)
# The tables that a mart is built from.
MART_INPUTS = (*_STORE_NAMES, *(lookup.name for lookup in LOOKUPS))
_INPUTS = (*MART_INPUTS, *(export.name for export in EXPORTS))
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"


def compute_table_labels(
    spark: SparkSession, data_dir: str, names: tuple[str, ...], output: str | None
) -> dict[str, str]:
    """Compute a label that fingerprints each table's content.

    Stores are large and append-only, so they are fingerprinted by their files rather than their
    rows. A run without ``output`` writes to a new folder and only needs placeholder labels.
    """

    def compute_table_label(name: str) -> str:
        table = get_table(spark, data_dir, name)
        return (
            table.files_label()
            if name in _STORE_NAMES
            else compute_content_label(table.read())
        )

    if output is None:
        return dict.fromkeys(names, "first")
    return dict(
        zip(
            names,
            run_concurrently(
                spark, *(partial(compute_table_label, name) for name in names)
            ),
        )
    )


def publish_mart(
    warehouse: Warehouse, root: str, options: LoadOptions, chinese_headers: bool = False
) -> DataFrame:
    """Publish and return the warehouse's mart, using the lookup files under ``root``."""
    stores = warehouse.read_all()
    lookups = import_lookups(
        warehouse.spark, root, warehouse.folder, options.label, options.strict
    )
    return run_mart(
        stores, lookups, warehouse.mart_folder, options.label, chinese_headers
    )


def refresh_from_downloads(
    warehouse: Warehouse, root: str, options: LoadOptions, chinese_headers: bool = False
) -> DataFrame:
    """Run the daily refresh: load all files under ``root``, then publish and return the mart."""
    lookups = import_lookups(
        warehouse.spark, root, warehouse.folder, options.label, options.strict
    )
    warehouse.load_files(root, EXPORTS, options)
    stores = warehouse.read_all()
    return run_mart(
        stores, lookups, warehouse.mart_folder, options.label, chinese_headers
    )


def store_whole_mart(
    mart: KeyedTable, stores: Stores, lookups: Lookups, content: str
) -> str:
    """Rebuild the mart unless its last full build matches ``content``; return the build label."""
    build_labels = [label for label in mart.labels() if label.startswith("whole-")]
    if build_labels and build_labels[-1].endswith(content):
        return build_labels[-1]
    label = f"whole-{len(build_labels) + 1}-{content}"
    with scratch(stores.orders.sparkSession):
        mart.replace(_build_staged_mart_rows(lines_with_deals(stores), lookups), label)
    return label


def _build_staged_mart_rows(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Stage the lines without the report-only ``discount_detail`` column and build mart rows."""
    return mart_rows(stage(lines.drop("discount_detail")), lookups)


def _normalize_store_line_ids(stores: Stores) -> Stores:
    """Normalize settlement and refund line IDs to the format used by the order store."""
    return Stores(
        stores.orders,
        normalize_line_ids(stores.settlements),
        normalize_line_ids(stores.refunds),
    )


def _bloom_filter_stores(stores: Stores, wanted: DataFrame) -> Stores:
    """Prefilter the stores with a Bloom filter if ``wanted`` has too many line IDs to broadcast.

    Some rows for other lines may remain as false positives.
    """
    if is_broadcastable(wanted):
        return stores
    return Stores(
        *bloom_filter_by_keys(_normalize_store_line_ids(stores), wanted, *LINE_KEY)
    )


def _get_lines_by_ids(stores: Stores, wanted: DataFrame) -> DataFrame:
    """Return ``lines_with_deals`` for the ``wanted`` IDs, shuffling each stored row at most once.

    A broadcastable ID set filters the stores during the scan. A larger set would need an extra
    shuffle of the stores, so its semi-join reuses the shuffle that selects the latest versions.
    """
    if not is_broadcastable(wanted):
        return shuffle_semi_join(lines_with_deals(stores), wanted, *LINE_KEY)
    return lines_with_deals(
        Stores(
            *(
                matching(df, wanted, LINE_KEY)
                for df in _normalize_store_line_ids(stores)
            )
        )
    )


def rebuild_affected_orders(
    mart: KeyedTable,
    stores: Stores,
    increment: Stores,
    lookups: Lookups,
    label: str | None = None,
) -> DataFrame:
    """Replace the mart rows of orders affected by ``increment`` and return the new rows.

    ``mart`` is keyed by ``order_id``, and ``stores`` must already include the increment. Entire
    orders are rebuilt because a voucher may move to another line. When a line moves between
    orders, both its old and new orders are affected. Only the ID columns are read from the mart,
    and each store is read once.
    """
    normalized_increment = _normalize_store_line_ids(increment)
    with scratch(stores.orders.sparkSession):
        affected_line_ids = stage(
            union_by_name(
                df.select(*LINE_KEY) for df in normalized_increment
            ).distinct()
        )
        mart_keys = mart.read().select("order_id", *LINE_KEY)
        old_keys = stage(shuffle_semi_join(mart_keys, affected_line_ids, *LINE_KEY))
        # A line belongs to the maximum order_id across all of its versions.
        new_keys = (
            old_keys.unionByName(increment.orders.select("order_id", *LINE_KEY))
            .groupBy(*LINE_KEY)
            .agg(expr("max(order_id) AS order_id"))
        )
        affected_order_ids = stage(
            old_keys.unionByName(new_keys).select("order_id").distinct()
        )

        same_order_line_ids = matching(
            mart_keys, affected_order_ids, ["order_id"]
        ).select(*LINE_KEY)
        ids_to_rebuild = stage(
            affected_line_ids.unionByName(same_order_line_ids).distinct()
        )
        rebuilt_rows = _build_staged_mart_rows(
            _get_lines_by_ids(
                _bloom_filter_stores(stores, ids_to_rebuild), ids_to_rebuild
            ),
            lookups,
        )
        return mart.upsert(rebuilt_rows, label, also_clear=affected_order_ids)


def _import_stores(
    warehouse: Warehouse, data_dir: str, labels: Mapping[str, str]
) -> Stores:
    """Import the stores in ``data_dir`` into the warehouse and return the warehouse's stores."""

    def import_store(export: Export) -> DataFrame:
        table = get_table(warehouse.spark, data_dir, export.store)
        warehouse.take_over(table, export, f"stored-{labels[export.store]}")
        return warehouse.read(export)

    return Stores(
        *run_concurrently(
            warehouse.spark, *(partial(import_store, export) for export in EXPORTS)
        )
    )


def _load_exports(
    warehouse: Warehouse, data_dir: str, year: int, labels: list[str]
) -> Stores:
    """Load the three exports concurrently and return the updated stores."""

    def load_export(export: Export, label: str) -> DataFrame:
        df = read_table(warehouse.spark, data_dir, export.name)
        warehouse.load(df, export, LoadOptions(year, label=label))
        return warehouse.read(export)

    load_tasks = (
        partial(load_export, export, label) for export, label in zip(EXPORTS, labels)
    )
    with temporary_settings(warehouse.spark, WIDE_ROW_SETTINGS):
        return Stores(*run_concurrently(warehouse.spark, *load_tasks))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    label: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all pending exports into copies of the stores, then rebuild the mart and reports.

    With ``strict``, a malformed number in a lookup fails the job before anything is written.
    """
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"))
    lookups = read_lookups(spark, data_dir, strict)
    labels = compute_table_labels(spark, data_dir, _INPUTS, output)
    load_labels = [
        label or compute_label(labels[export.name], year) for export in EXPORTS
    ]
    _import_stores(warehouse, data_dir, labels)
    stores = _load_exports(warehouse, data_dir, year, load_labels)

    # Other jobs may load into the same warehouse, so the mart label must reflect their batches too.
    store_labels = [
        get_table(spark, warehouse.folder, export.store).latest().label
        for export in EXPORTS
    ]
    mart_batches = BatchFolder(spark, warehouse.mart_folder)
    return run_mart(
        stores,
        lookups,
        mart_batches.path,
        label or mart_batches.label_for(compute_label(labels, store_labels)),
    )


def refresh_mart_increment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    label: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the pending exports and rebuild only the affected orders in a stored mart.

    A full build runs first if the mart does not exist or the input stores or lookups have changed.
    With ``strict``, a malformed number in a lookup fails the job before anything is written. The
    job writes many files, so it uses zstd to save space unless the session sets a Parquet codec.
    """
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"))
    lookups = read_lookups(spark, data_dir, strict)
    labels = compute_table_labels(spark, data_dir, _INPUTS, output)
    load_labels = [
        label or compute_label(labels[export.name], year) for export in EXPORTS
    ]
    mart = KeyedTable(spark, f"{warehouse.folder}/mart_rows", ["order_id"])

    with temporary_settings(
        spark, {_PARQUET_CODEC_KEY: spark.conf.get(_PARQUET_CODEC_KEY, "zstd")}
    ):
        stores = _import_stores(warehouse, data_dir, labels)
        full_build_label = store_whole_mart(
            mart, stores, lookups, compute_label(*map(labels.get, MART_INPUTS))
        )
        stores = _load_exports(warehouse, data_dir, year, load_labels)
        tables = (
            get_table(spark, warehouse.folder, export.store) for export in EXPORTS
        )
        new_batches = (
            table.read_batches([table.find(load_label)])
            for table, load_label in zip(tables, load_labels)
        )
        return rebuild_affected_orders(
            mart,
            stores,
            Stores(*new_batches),
            lookups,
            compute_label(full_build_label, load_labels),
        )


def mart_from_downloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = DEFAULT_YEAR,
    strict: bool = False,
) -> DataFrame:
    """Run the daily mart refresh using only the export and lookup files in a download folder."""
    warehouse = Warehouse(spark, output or new_folder(spark, "warehouse"))
    root = restore_inbox(spark, data_dir, "download_files")
    return refresh_from_downloads(
        warehouse, root, LoadOptions(year, strict), chinese_headers=True
    )
