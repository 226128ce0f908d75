"""Streaming jobs for order exports and order snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.quoting import quote_identifiers
from ordermart.functions.times import truncate_to_hour
from ordermart.functions.values import money_sum, sku_or_default
from ordermart.operators.joins import matching, anti_join
from ordermart.plans.current import LINE_KEY, SNAPSHOT_ORDER
from ordermart.plans.loads import (
    LoadOptions,
    get_accepted_rows,
    validate_export,
    build_quarantine_entries,
)
from ordermart.schemas import FILE_ORDER, ORDERS, PRODUCTS, SOURCE_FILE
from ordermart.sources.catalog import DEFAULT_YEAR, read_lookup, read_table
from ordermart.sources.tables import KeyedTable, ParquetTable
from ordermart.streaming.job import StreamJob, consume, touching_days
from ordermart.streaming.replay import TableFeed, replay, replay_stores
from ordermart.workspace import stage


class OrderLoad(StreamJob):
    """Maintain the latest version of each order line from a stream of export rows.

    All rows of a file must arrive in the same micro-batch. Each micro-batch upserts its own latest
    versions without reading the table, which resolves the latest version across batches on read.
    """

    keys = LINE_KEY
    newest_by = (*ORDERS.version_order, *FILE_ORDER)

    def __init__(self, spark: SparkSession, folder: str | None, year: int):
        super().__init__(spark, folder)
        self._options = LoadOptions(year, read_once=True)
        self.quarantine = ParquetTable(spark, f"{self.folder}/quarantine")

    def updates(self, export_df: DataFrame) -> DataFrame:
        return export_df

    def apply(self, batch_df: DataFrame, label: str) -> None:
        validated_df = stage(
            validate_export(batch_df, ORDERS, self._options), self.spark
        )
        self.quarantine.append(build_quarantine_entries(validated_df, ORDERS), label)
        self.table.upsert(get_accepted_rows(validated_df, ORDERS), label)

    def result(self) -> DataFrame:
        return self.table.read().drop(*FILE_ORDER)


class HourlySales(StreamJob):
    """Aggregate paid sales per shop and hour from a stream of snapshots.

    State holds each order line's latest version and every hour it has contributed to. A second
    table stores each line's current contribution to those hours. Each micro-batch recomputes the
    affected hours from that table, reading only the days that contain them.
    """

    keys = ("shop", "hour_start")
    reads = (
        *LINE_KEY,
        *SNAPSHOT_ORDER,
        "shop",
        "paid_at",
        "amount_payable",
        "refund_amount",
    )

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        keys = ["day", *self.keys, *LINE_KEY]
        self._sales = KeyedTable(spark, f"{self.folder}/sales", keys, sort_by="day")

    def updates(self, snapshots: DataFrame) -> DataFrame:
        hour_key = "IF(paid_at IS NULL, NULL, struct(shop, hour_start))"
        sale = "struct(amount_payable AS amount, refund_amount AS refunds)"
        version = f"struct({quote_identifiers(SNAPSHOT_ORDER)}, {hour_key} AS hour, {sale} AS sale)"
        return (
            snapshots.withColumn("hour_start", truncate_to_hour("paid_at"))
            .groupBy(*LINE_KEY)
            .agg(
                expr(f"max({version}) AS latest"),
                expr(f"collect_set({hour_key}) AS hours"),
            )
            .selectExpr(*LINE_KEY, "latest", "explode(hours) AS hour")
            .selectExpr(
                "date(hour.hour_start) AS day",
                "hour.*",
                *LINE_KEY,
                "IF(hour <=> latest.hour, latest.sale, NULL) AS sale",
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if self._sales.has(label):
            consume(batch_df)
        changes = self._sales.upsert(batch_df, label)
        totals = (
            matching(
                self._sales.read(touching_days(changes, "day", "day")),
                changes,
                self.keys,
            )
            .selectExpr(*self.keys, "sale", "sale.*")
            .groupBy(*self.keys)
            .agg(
                expr("count(sale) AS lines"), money_sum("amount"), money_sum("refunds")
            )
        )
        self.table.upsert(
            totals.filter("lines > 0"), label, also_clear=totals.filter("lines = 0")
        )


class UnmappedProducts(StreamJob):
    """Track the items and SKUs in incoming snapshots that have no product group."""

    keys = PRODUCTS.keys
    reads = (*PRODUCTS.keys, *SNAPSHOT_ORDER, "item_title")

    def __init__(self, spark: SparkSession, folder: str | None, products: DataFrame):
        super().__init__(spark, folder)
        self._mapped = products.filter("product_group IS NOT NULL")

    def updates(self, snapshots: DataFrame) -> DataFrame:
        earliest = "min(struct(downloaded_at, row_id, order_id, item_title))"
        return (
            snapshots.filter("item_id IS NOT NULL")
            .groupBy("item_id", sku_or_default().alias("sku_id"))
            .agg(
                expr(f"{earliest} AS earliest"),
                expr("max(downloaded_at) AS last_seen_at"),
            )
            .selectExpr(
                *self.keys,
                "earliest.downloaded_at AS first_seen_at",
                "last_seen_at",
                "earliest.order_id",
                "earliest.item_title",
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Join after aggregating to avoid skew from best sellers: the join processes one row per
        # product rather than one per snapshot.
        self.table.upsert(anti_join(batch_df, self._mapped, self.keys), label)


class OverdueShipments(StreamJob):
    """Raise one alert per order line seen unshipped too long after payment, and track when it clears.

    A late-arriving snapshot can change both timestamps. State therefore holds each line's first
    overdue snapshot and the distinct download times at which it was seen shipped or closed.
    """

    keys = LINE_KEY
    reads = (
        *LINE_KEY,
        "downloaded_at",
        "row_id",
        "shop",
        "paid_at",
        "shipped_at",
        "closed_at",
    )

    def __init__(self, spark: SparkSession, folder: str | None = None, hours: int = 48):
        super().__init__(spark, folder)
        self._hours = hours

    def updates(self, snapshots: DataFrame) -> DataFrame:
        is_finished = "coalesce(shipped_at, closed_at) IS NOT NULL"
        is_past_deadline = f"downloaded_at - paid_at > INTERVAL '{self._hours:d}' HOUR"
        overdue_snapshot = (
            f"IF({is_finished}, NULL, struct(downloaded_at, row_id, shop, paid_at))"
        )
        return (
            snapshots.filter(f"{is_finished} OR {is_past_deadline}")
            .groupBy(*LINE_KEY)
            .agg(
                expr(f"min({overdue_snapshot}) AS raised"),
                expr(
                    f"collect_set(IF({is_finished}, downloaded_at, NULL)) AS finished_at"
                ),
            )
            .filter("raised IS NOT NULL")
            .selectExpr(
                *LINE_KEY,
                "raised.shop",
                "raised.paid_at",
                "raised.downloaded_at AS raised_at",
                "array_min(filter(finished_at, seen -> seen > raised.downloaded_at)) AS cleared_at",
            )
        )


def stream_order_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Replay the pending order exports file by file and return the current order lines."""
    job = OrderLoad(spark, output_dir, year)
    export_df = read_table(spark, data_dir, ORDERS.name)
    return replay(
        job,
        TableFeed(export_df, ORDERS.text_schema, f"{job.folder}/replay", SOURCE_FILE),
    )


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the snapshots as a stream and return the hourly sales totals."""
    return replay_stores(HourlySales(spark, output_dir), data_dir, ORDERS)


def stream_unmapped_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the snapshots as a stream and return the products that have no product group."""
    job = UnmappedProducts(spark, output_dir, read_lookup(spark, data_dir, PRODUCTS))
    return replay_stores(job, data_dir, ORDERS)


def stream_overdue_shipments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the snapshots as a stream and return the alerts for overdue shipments."""
    return replay_stores(OverdueShipments(spark, output_dir), data_dir, ORDERS)
