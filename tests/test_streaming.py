"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ordermart.expected import expected_sql
from ordermart.schemas import ORDERS, REFUNDS, SETTLEMENTS
from ordermart.sources.catalog import read_table
from ordermart.sources.filesystem import FileSystem
from ordermart.sources.tables import KeyedTable
from ordermart.streaming.commissions import (
    AffiliateBursts,
    DailyCommissions,
    NetCommissions,
)
from ordermart.streaming.orders import HourlySales, OrderLoad, OverdueShipments
from tests.support import assert_matches_sql, create_duckdb, make_df, rows_of


def run_with_restart_after_each_write(job, streams, monkeypatch) -> int:
    """Fail the job after each write, restart it until it completes and return the restart count."""
    original_rename = FileSystem.rename

    def rename_then_fail(self, source, target):
        original_rename(self, source, target)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(FileSystem, "rename", rename_then_fail)
        for restart_count in range(5):
            try:
                job.catch_up(*streams)
                return restart_count
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error)
    raise AssertionError("The job keeps writing the same batch")


CASES = {
    "net_commissions": (NetCommissions, [SETTLEMENTS, REFUNDS]),
    "stream_daily_commissions": (DailyCommissions, [SETTLEMENTS]),
    "stream_affiliate_bursts": (AffiliateBursts, [SETTLEMENTS]),
    "stream_hourly_sales": (HourlySales, [ORDERS]),
    "stream_overdue_shipments": (OverdueShipments, [ORDERS]),
}


def assert_correct_after_restarts(job, feeds, data_dir, query_name, monkeypatch):
    streams = [feed.stream() for feed in feeds]
    assert all(feed.deliver() for feed in feeds)
    job.catch_up(*streams)
    assert all(feed.deliver() for feed in feeds)
    assert run_with_restart_after_each_write(job, streams, monkeypatch) > 0
    assert_matches_sql(job.result(), create_duckdb(data_dir), expected_sql(query_name))


def collect_results_per_batch(spark, job, export, input_dir, batches):
    """Yield the job's sorted output rows after processing each batch of store rows."""
    for rows in batches:
        make_df(spark, export.store_schema, rows).write.mode("append").parquet(
            str(input_dir)
        )
        job.catch_up(
            spark.readStream.schema(export.store_schema).parquet(str(input_dir))
        )
        yield sorted(rows_of(job.result()))


def test_hourly_sales_applies_newer_snapshot_and_ignores_stale_snapshot(
    spark, tmp_path
):
    def make_snapshot_batch(day, hour):
        line = {"order_id": "A", "sub_order_id": "A1", "amount_payable": Decimal(hour)}
        times = {
            "downloaded_at": datetime(2024, 1, day),
            "paid_at": datetime(2024, 1, 1, hour, 5),
        }
        return [{"row_id": hour, **line, **times}]

    batches = [
        make_snapshot_batch(2, 8),
        make_snapshot_batch(3, 9),
        make_snapshot_batch(1, 10),
    ]
    results = collect_results_per_batch(
        spark, HourlySales(spark), ORDERS, tmp_path, batches
    )
    assert list(results) == [
        [(None, datetime(2024, 1, 1, hour), 1, hour, 0)] for hour in (8, 9, 9)
    ]


def test_late_arriving_deal_merges_two_sessions(spark, tmp_path):
    def make_deal(minute):
        created_at = datetime(2024, 1, 1) + timedelta(minutes=minute)
        return {"affiliate": "u", "sub_order_id": str(minute), "created_at": created_at}

    batches = [map(make_deal, (0, 1, 60, 61)), map(make_deal, (30, 0))]
    results = collect_results_per_batch(
        spark, AffiliateBursts(spark), SETTLEMENTS, tmp_path, batches
    )
    session_stats = [[session[-2:] for session in result] for result in results]
    assert session_stats == [[(2, False), (2, False)], [(5, True)]]


def rows_scanned(df) -> int:
    """Count the rows output by the DataFrame's Parquet scans after data skipping."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    row_count = 0
    for scan in map(scans.apply, range(scans.size())):
        scan.executeColumnar().count()
        row_count += scan.metrics().apply("numOutputRows").value()
    return row_count


@pytest.mark.parametrize(
    "job_class", [HourlySales, OverdueShipments, AffiliateBursts, OrderLoad]
)
def test_small_batch_does_not_scan_full_history(
    spark, tmp_path, job_class, monkeypatch
):
    def make_batch(start: int, end: int):
        timestamp_expr = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, int(id))"
        column_exprs = {
            **dict.fromkeys(("row_id", "source_seq", "order_id", "sub_order_id"), "id"),
            **dict.fromkeys(("paid_at", "created_at"), timestamp_expr),
            "downloaded_at": f"{timestamp_expr} + INTERVAL 3 DAYS",
            "affiliate": "'busy'",
            "source_file": "'order_export06010900.xlsx.csv'",
        }
        select_exprs = (
            f"CAST({column_exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in dtypes
        )
        return spark.range(start, end).selectExpr(*select_exprs)

    schemas = {AffiliateBursts: SETTLEMENTS.store_schema, OrderLoad: ORDERS.text_schema}
    schema = schemas.get(job_class, ORDERS.store_schema)
    dtypes = make_df(spark, schema, []).dtypes
    job = OrderLoad(spark, None, 2024) if job_class is OrderLoad else job_class(spark)
    original_read = KeyedTable.read
    recorded_reads = []

    def read_and_record(*args):
        recorded_reads.append(original_read(*args))
        return recorded_reads[-1]

    monkeypatch.setattr(KeyedTable, "read", read_and_record)
    for batch_df in (make_batch(0, 5000), make_batch(9000, 9001)):
        batch_df.write.mode("append").parquet(str(tmp_path))
        recorded_reads.clear()
        job.catch_up(spark.readStream.schema(schema).parquet(str(tmp_path)))
    assert (
        sum(map(rows_scanned, recorded_reads)) < 50
        and rows_scanned(job.result()) > 5000
    )
    assert job.result().count() == 5001
