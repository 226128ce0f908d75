"""Tests for physical plan properties that matter on a cluster but do not show in small results."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ordermart.analytics import affiliates, history, items, sales
from ordermart.operators.joins import lookup, matching, shuffle_semi_join
from ordermart.operators.ordering import sort_rows
from ordermart.plans import current, enrich, export, mart, quality, refresh
from ordermart.schemas import ORDERS, SOURCE_FILE
from ordermart.session import temporary_settings
from ordermart.sources.catalog import read_lookups, read_stores, read_table
from ordermart.workspace import stage
from tests.support import assert_rows_equal, make_df, rows_of, count_shuffled_wide_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        mart.profile_mart,
        quality.pad_failed_cells,
        quality.settlement_reconciliation,
        history.line_state_at_settlement,
        history.month_end_line_states,
        sales.sales_by_place,
        items.sku_price_periods,
        affiliates.commission_audit_sample,
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_or_single_partition(
    many_partitions, tiny_data, query
):
    plan = plan_of(query(many_partitions, tiny_data))
    assert not re.findall(r"Python|Pandas|Broadcast|Cartesian|SinglePartition", plan)


def test_versions_are_pruned_before_shuffle_and_joins_reuse_partitioning(
    many_partitions, tiny_data
):
    lines_df = current.read_lines(many_partitions, tiny_data)
    deals_df = current.net_commissions(many_partitions, tiny_data)
    plan = plan_of(current.with_affiliate_cost(lines_df, deals_df))
    assert (
        plan.count("Exchange")
        == len(re.findall(r"WindowGroupLimit .*Partial", plan))
        == 3
    )


def test_scan_prunes_unused_columns(spark, tiny_data):
    scan_match = re.search(
        r"parquet \[(.*?)\]", plan_of(items.item_rolling_sales(spark, tiny_data))
    )
    assert set(re.findall(r"(\w+)#", scan_match[1])) == {
        *current.SNAPSHOT_ORDER,
        "sub_order_id",
        "paid_at",
        "item_id",
        "quantity",
    }


def test_forward_fill_shuffles_each_row_once(many_partitions, tiny_data):
    orders_df = read_table(many_partitions, tiny_data, ORDERS.name)
    block_count = orders_df.select(*SOURCE_FILE).distinct().count()
    filled_df = quality.pad_failed_cells(many_partitions, tiny_data)
    dropped_count = orders_df.count() - filled_df.count()
    # Each block summary is shuffled twice: by source file, then back to its block.
    assert (
        0
        < count_shuffled_wide_rows(filled_df)
        <= orders_df.count() + dropped_count + 2 * block_count
    )


def test_export_shuffles_rows_twice(many_partitions, tiny_data):
    assert (
        plan_of(export.profile_order_export(many_partitions, tiny_data)).count(
            "hashpart"
        )
        == 2
    )


def test_export_filters_rows_before_cleaning_cells(many_partitions, tiny_data):
    plan = plan_of(export.profile_order_export(many_partitions, tiny_data))
    after_filter, _, before_filter = plan.rpartition("LeftSemi")
    assert "Generate" in after_filter and "Generate" not in before_filter


def test_export_sorts_staged_typed_lines_without_recomputing_them(
    spark, tiny_data, monkeypatch
):
    sort_inputs = []

    def record_and_sort(df, columns):
        sort_inputs.append((plan_of(df), dict(df.dtypes), df.inputFiles()))
        return sort_rows(df, columns)

    monkeypatch.setattr(export, "sort_rows", record_and_sort)
    assert not export.export_orders(spark, tiny_data).isEmpty()
    [(plan, dtypes, staged_files)] = sort_inputs
    assert "Exchange" not in plan and dtypes["price"] == "double"
    assert not any(Path(urlparse(uri).path).exists() for uri in staged_files)


def test_voucher_deduplication_and_row_ordering_share_one_shuffle_and_sort(
    many_partitions, tiny_data, monkeypatch
):
    monkeypatch.setattr(mart, "number_rows", plan_of)
    inputs = mart.read_mart_inputs(many_partitions, tiny_data)
    after_shuffle, before_shuffle = mart.build_numbered_mart(*inputs).split(
        "Exchange rangepartitioning"
    )
    assert (
        re.findall(r"- (Exchange|Sort) ", after_shuffle) == ["Sort"]
        and "Join" in before_shuffle
    )


def test_voucher_deduplication_reuses_coupon_join_shuffle(many_partitions):
    lines_df = many_partitions.range(900).selectExpr(
        "string(IF(id % 3 = 0, 0, id)) AS order_id",
        "string(id) AS sub_order_id",
        "id ordered_at",
    )
    coupons_df = many_partitions.range(900).selectExpr(
        "string(id) AS order_id", "1 voucher_amount"
    )
    result_df = enrich.deduplicate_voucher_amount(
        enrich.attach_vouchers(lines_df, coupons_df), ["voucher_amount"]
    )
    assert "Exchange" not in plan_of(result_df).partition("Join")[0]
    assert rows_of(result_df.selectExpr("count(*)", "sum(voucher_amount)")) == [
        (900, 601)
    ]


def test_filtering_by_many_line_ids_does_not_reshuffle_stores(
    many_partitions, awkward_data
):
    stores = read_stores(many_partitions, awkward_data)
    line_ids_df = stage(
        stores.orders.select("sub_order_id").where("crc32(sub_order_id) % 2 = 0")
    )
    all_lines_df = mart.lines_with_deals(stores)
    filtered_df = refresh._get_lines_by_ids(stores, line_ids_df)
    assert (
        plan_of(filtered_df).count("Exchange")
        == plan_of(all_lines_df).count("Exchange") + 1
    )
    assert_rows_equal(
        filtered_df, rows_of(matching(all_lines_df, line_ids_df, ["sub_order_id"]))
    )


@pytest.mark.parametrize("keys", [["a", "a", "c"], ["b", None, None]])
def test_shuffle_semi_join_preserves_duplicates_and_matches_null_keys(
    many_partitions, keys
):
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None)]
    keys_df = make_df(many_partitions, "k string", zip(keys))
    matched_df = shuffle_semi_join(
        make_df(many_partitions, "n int, k string", rows), keys_df, "k"
    )
    assert_rows_equal(matched_df, [row for row in rows if row[1] in keys])


@pytest.mark.parametrize("join", [lookup, matching])
def test_skew_join_splits_hot_key_even_when_other_side_is_aggregated(spark, join):
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 20_000,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 20_000,
    }.items():
        session.conf.set(key, value)
    facts_df = session.range(0, 60_000, 1, 8).selectExpr(
        "nullif(string(IF(id % 3 = 0, 0, id)), '1') AS k", "md5(string(id)) AS payload"
    )
    joined_df = join(facts_df, facts_df.groupBy("k").count(), ["k"])
    aggregated_df = joined_df.groupBy("k").agg(
        dict.fromkeys(joined_df.columns[1:], "max")
    )
    aggregated_df.collect()
    assert "skew=true" in plan_of(aggregated_df)


def test_run_mart_reads_each_stored_order_once(spark, tiny_data, tmp_path):
    stores = read_stores(spark, tiny_data)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_stores = stores._replace(
        orders=stores.orders.mapInArrow(count_rows, stores.orders.schema)
    )
    mart.run_mart(instrumented_stores, read_lookups(spark, tiny_data), str(tmp_path))
    assert rows_read.value == stores.orders.count()


def test_product_join_spreads_hot_key_across_partitions(many_partitions):
    lines_df = many_partitions.range(30_000).selectExpr(
        "string(id) AS sub_order_id",
        "string(IF(id % 3 = 0, 0, id)) item_id",
        "string(NULL) sku_id",
    )
    products_df = many_partitions.range(30_000).selectExpr(
        "string(id) item_id", "'-' sku_id", "id"
    )
    settings = {"spark.sql.shuffle.partitions": 24, "spark.sql.adaptive.enabled": False}
    with temporary_settings(many_partitions, settings):
        joined_df = enrich.attach_products(lines_df, products_df)
        joined_df = joined_df.selectExpr("spark_partition_id() AS task", "id")
        partition_counts = joined_df.groupBy("task").agg({"id": "count"}).collect()
    assert (
        sum(n for _, n in partition_counts) == 30_000
        and max(n for _, n in partition_counts) < 3000
    )
