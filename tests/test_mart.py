"""Tests for building the mart from Chinese-language downloads and refreshing it."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import crc32, lit

from ordermart.cli import main
from ordermart.errors import MalformedValuesError
from ordermart.expected import expected_sql
from ordermart.plans import edits, mart, refresh
from ordermart.plans.current import read_lines
from ordermart.plans.loads import Warehouse, read_pending_rows
from ordermart.plans.merges import merge_lines, merge_roster
from ordermart.schemas import AFFILIATES, EXPORTS, LOOKUPS, ORDERS
from ordermart.sources.catalog import (
    Stores,
    read_lookup,
    read_lookups,
    read_stores,
    read_table,
)
from ordermart.sources.tables import BatchFolder, KeyedTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_data_folder,
    create_duckdb,
    make_df,
    create_inbox_duckdb,
    read_csv_folder,
    rows_of,
    register_lookup_files,
    write_files,
)

ORDER_HEADER = "订单号,子订单号,拍下时间,退款金额,省,市,区,商品数字ID,SKU ID,数量\n"
DOWNLOADS = {
    "orders/甲店/order_export06010900.xlsx.csv": ORDER_HEADER
    + "A,A1,2024-5-1,,P1,C1,D1,10,S1,1\n"
    + "A,A2,2024-5-1,,P1,C1,D1,11,,1\n"
    + "B,B1,2024-5-2,,P2,CX,DX,10,S1,1\n"
    + "C,C1,2024-5-3,,P3,C9,获取失败,99,--,0\n",
    "orders/甲店/order_export06020900.xlsx.csv": ORDER_HEADER
    + "A,A1,2024-5-1,0.00,P1,C1,D1,10,S1,1\n",
    "affiliate/甲店/结算明细_06.csv": (
        "淘宝子订单编号,淘客结算时间,来源或淘客昵称,团长名称,实际成交价格,佣金,服务费金额\n"
        "A1\t,2024-6-1,u,L1,90,9,1\nA1\t,2024-6-2,u,L1,100,10,2\nB1\t,2024-6-1,u,L2,20,2,\n"
    ),
    "affiliate/甲店/维权_06.csv": (
        "淘宝子订单编号,维权完成时间,维权退款金额,应退回佣金,应退回服务费\n"
        "A1\t,2024-6-1,10,1,0.2\nA1,2024-6-2,30,3,0.6\nZ1\t,2024-6-1,5,0.5,0.1\n"
    ),
    "lists/coupon.csv": "订单号,优惠分组,购物券类型,购物券金额,备注\nA,G1,V,5,x\nB,,,,\n",
    "lists/taoke_info.csv": "淘客昵称,备注\nu,金牌\n,自然流量\n",
    "lists/city_un.csv": "标识a,对应省,对应市\nP2DX,P2,CY\nP2CY,P2,C2\nP2C2,P9,C9\n",
    "lists/geo_city.csv": "省份,城市,省份简称\nP1,C1,p1\nP2,C2,p2\n",
    "lists/product.csv": "商品ID,SKU ID,商品分组,备注\n10,S1,g10,热销\n11,-,g11,\n9,9-,g9,\n",
}


def read_csv_columns(folder: Path, *columns: str) -> list[str]:
    return [
        ",".join(row[column] for column in columns or row)
        for row in read_csv_folder(folder)
    ]


def test_cli_reports_errors_and_lists_queries(spark, tmp_path, capsys):
    assert main(["load-orders", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "has 'xlsx' in its name" in capsys.readouterr().err
    assert main(["query", "download_gaps", str(tmp_path), "--set", "days=3"]) == 1
    assert "download_gaps takes: hours, year" in capsys.readouterr().err
    assert main(["build-mart", str(tmp_path), str(tmp_path / "out")]) == 1
    assert "No orders have been loaded" in capsys.readouterr().err
    assert main(["list"]) == 0
    assert "daily_shop_sales" in capsys.readouterr().out


def test_wrong_file_encoding_is_detected_before_loading(spark, tmp_path, capsys):
    files = {
        "o/s/1.xlsx.csv": ORDER_HEADER.encode("gbk"),
        "o/s/2.xlsx.csv": "",
        "coupon.csv": "a",
    }
    input_dir = write_files(tmp_path / "in", files)
    assert main(["check-downloads", input_dir, "--csv", str(tmp_path / "check")]) == 0
    report_rows = read_csv_columns(tmp_path / "check", "dataset", "header_cells")
    assert sorted(report_rows) == ["coupons,1", "order_exports,0", "order_exports,10"]

    assert main(["load-orders", input_dir, str(tmp_path / "out"), "--strict"]) == 1
    message = capsys.readouterr().err
    assert "1.xlsx.csv lacks amount_payable" in message and "2.xlsx.csv" not in message
    assert not (tmp_path / "out").exists()


def test_compaction_is_idempotent(spark, awkward_data, tmp_path):
    output_arg = f"output={tmp_path}/{ORDERS.store}.parquet"
    for data_dir in (awkward_data, str(tmp_path)):
        assert (
            main(["query", "current_order_lines", data_dir, "--set", output_arg]) == 0
        )
    stored_df = read_table(spark, str(tmp_path), ORDERS.store).drop("row_id")
    assert_matches_sql(
        stored_df, create_duckdb(awkward_data), expected_sql("current_order_lines")
    )


def test_mart_is_correct_and_sorted_across_partitions(
    many_partitions, awkward_data, tmp_path
):
    mart_df = mart.build_mart(many_partitions, awkward_data, str(tmp_path))
    assert_matches_sql(mart_df, create_duckdb(awkward_data), expected_sql("build_mart"))
    mart_dir = Path(BatchFolder(many_partitions, str(tmp_path)).latest().path) / "mart"
    csv_rows = read_csv_folder(mart_dir)
    assert (
        len(list(mart_dir.glob("*.csv"))) > 1 and list(csv_rows[0]) == mart_df.columns
    )
    assert [int(row["row_no"]) for row in csv_rows] == list(range(mart_df.count()))


def test_interrupted_refresh_preserves_previous_mart_and_resumes(
    spark, tiny_data, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    connection = create_duckdb(tiny_data)
    mart_folder = BatchFolder(spark, f"{output_dir}/mart")
    mart.run_mart(
        read_stores(spark, tiny_data), read_lookups(spark, tiny_data), mart_folder.path
    )

    def interrupt(df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(mart, "unmapped_products", interrupt)
        refresh.full_refresh(spark, tiny_data, output_dir)
    previous_df = read_table(spark, mart_folder.latest().path, "mart")
    assert_matches_sql(previous_df, connection, expected_sql("build_mart"))

    for _ in range(2):
        refreshed_df = refresh.full_refresh(spark, tiny_data, output_dir)
        assert_matches_sql(refreshed_df, connection, expected_sql("full_refresh"))
    tables = [
        mart_folder,
        *(Warehouse(spark, output_dir).store(export) for export in EXPORTS),
    ]
    assert [len(table.batches()) for table in tables] == [2, 2, 2, 2]


def test_incremental_refresh_matches_full_refresh(spark, awkward_data, tmp_path):
    for _ in range(2):
        refresh.refresh_mart_increment(spark, awkward_data, str(tmp_path))
    stored_df = KeyedTable(spark, f"{tmp_path}/mart_rows", ["order_id"]).read()
    expected_query = f"SELECT * EXCLUDE (row_no) FROM ({expected_sql('full_refresh')})"
    assert_matches_sql(stored_df, create_duckdb(awkward_data), expected_query)


def test_incremental_refresh_prunes_before_shuffle(
    many_partitions, tiny_data, tmp_path, monkeypatch
):
    rows = [
        {"row_id": n, "order_id": str(n // 2), "sub_order_id": str(n)}
        for n in range(4000)
    ]
    deals = [
        {**row, "sub_order_id": f"{row['sub_order_id']}\t", "leader": "L"}
        for row in rows
    ]
    schemas = (export.store_schema for export in EXPORTS)
    stores = Stores(
        *(
            make_df(many_partitions, *args)
            for args in zip(schemas, (rows, deals, deals))
        )
    )
    table = KeyedTable(many_partitions, str(tmp_path), ["order_id"])
    table.replace(stores.orders.select("order_id", "sub_order_id"))
    shuffled_row_counts = []

    def spy_lines_with_deals(input_stores):
        shuffled_row_counts.extend(df.count() for df in input_stores)
        return mart.lines_with_deals(input_stores)

    monkeypatch.setattr(refresh, "lines_with_deals", spy_lines_with_deals)
    new_records = Stores(*(df.filter("row_id % 40 = 0") for df in stores))
    lookups = read_lookups(many_partitions, tiny_data)
    rebuilt_df = refresh.rebuild_affected_orders(table, stores, new_records, lookups)
    expected = [(str(n), "L") for n in range(4000) if n % 40 < 2]
    assert_rows_equal(rebuilt_df.select("sub_order_id", "leader"), expected)
    assert len(shuffled_row_counts) == 3 and max(shuffled_row_counts) < 500


def test_merge_is_idempotent_except_for_action_column(spark, awkward_data):
    lines = read_lines(spark, awkward_data), read_pending_rows(
        spark, awkward_data, ORDERS, 2024
    )
    roster = read_lookup(spark, awkward_data, AFFILIATES), mart.read_roster(
        spark, awkward_data
    )
    for merge, (target_df, source_df) in ((merge_lines, lines), (merge_roster, roster)):
        merged_df = merge(target_df, source_df)
        assert_rows_equal(
            merge(merged_df, source_df).drop("action"),
            rows_of(merged_df.drop("action")),
        )


def test_mart_from_downloads_matches_full_refresh_of_empty_stores(spark, small_data):
    connection = create_inbox_duckdb(small_data, archive="download_files")
    for store in (export.store for export in EXPORTS):
        empty_query = f"FROM '{small_data}/{store}.parquet' WHERE false"
        connection.execute(f"CREATE OR REPLACE VIEW {store} AS {empty_query}")
    for lookup in LOOKUPS:
        register_lookup_files(connection, small_data, lookup)
    expected_columns = connection.sql(expected_sql("full_refresh")).columns
    mart_df = refresh.mart_from_downloads(spark, small_data)
    # Exclude row_no: extra columns in the files affect row numbering within an order line.
    expected_query = f"SELECT * EXCLUDE (row_no) FROM ({expected_sql('full_refresh')})"
    assert_matches_sql(
        mart_df.select(*expected_columns[1:]), connection, expected_query
    )


@pytest.mark.parametrize("job", [refresh.full_refresh, refresh.refresh_mart_increment])
def test_refresh_applies_next_day_input_to_existing_mart(
    spark, tiny_data, tmp_path, job
):
    def read_input(name: str):
        return read_table(spark, tiny_data, name)

    orders_df = read_input(ORDERS.name)
    is_day1 = crc32("source_file") % 2 == 0
    day1_tables = {
        ORDERS.name: orders_df.filter(is_day1),
        ORDERS.store: read_input(ORDERS.store).filter(crc32("sub_order_id") % 9 > 0),
        "products": read_input("products").withColumn(
            "product_group", lit("to be edited")
        ),
    }
    output_dir = str(tmp_path / "out")
    job(spark, make_data_folder(tmp_path / "1", tiny_data, **day1_tables), output_dir)
    day2_dir = make_data_folder(
        tmp_path / "2", tiny_data, order_exports=orders_df.filter(~is_day1)
    )
    mart_df = job(spark, day2_dir, output_dir)
    if job is refresh.refresh_mart_increment:
        mart_df = KeyedTable(spark, f"{output_dir}/mart_rows", ["order_id"]).read()
    expected_query = f"SELECT * EXCLUDE (row_no) FROM ({expected_sql('full_refresh')})"
    assert_matches_sql(mart_df.drop("row_no"), create_duckdb(tiny_data), expected_query)


def test_reverted_content_is_published_as_new_batch(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    for content in ("a", "a", "b", "a"):
        folder.publish(lambda path: Path(path).mkdir(), folder.label_for(content))
    assert [batch.label for batch in folder.batches()] == ["a-1", "b-2", "a-3"]


@pytest.mark.parametrize(
    "job", [mart.build_mart, refresh.full_refresh, refresh.mart_from_downloads]
)
def test_strict_jobs_fail_on_malformed_lookup_before_writing(
    spark, awkward_data, tmp_path, job
):
    with pytest.raises(MalformedValuesError, match="Malformed lookup values"):
        job(spark, awkward_data, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("size", ["small_data", "awkward_data"])
def test_lookup_edits_match_full_rebuild_after_interruption(
    request, spark, size, tmp_path, monkeypatch
):
    data_dir = request.getfixturevalue(size)
    connection = create_duckdb(data_dir)
    expected_query = f"SELECT * EXCLUDE (row_no) FROM ({expected_sql('build_mart')})"
    columns = connection.sql(expected_query).columns
    snapshots = []
    for edited_lookups in ((), LOOKUPS[1:]):
        for lookup in edited_lookups:
            register_lookup_files(connection, data_dir, lookup)
        snapshots.append(defaultdict(list))
        for row in connection.execute(expected_query).fetchall():
            snapshots[-1][row[1]].append(row)
    expected = []
    for line_id, old in snapshots[0].items():
        if Counter(old) != Counter(new := snapshots[1][line_id]):
            values = zip(columns, zip(*old), zip(*new))
            changed = sorted(
                name for name, before, after in values if set(before) != set(after)
            )
            amount = old[0][columns.index("amount_payable")]
            expected.append(
                (line_id, old[0][0], amount, len(old), len(new), ",".join(changed))
            )
    assert 0 < len(expected) < len(snapshots[0])

    def interrupt(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt)
        edits.apply_lookup_edits(spark, data_dir, str(tmp_path))
    for _ in range(2):
        assert_rows_equal(
            edits.apply_lookup_edits(spark, data_dir, str(tmp_path)), expected
        )
    stored_df = KeyedTable(spark, f"{tmp_path}/mart_lines", ["sub_order_id"]).read()
    assert_matches_sql(stored_df, connection, expected_query)
