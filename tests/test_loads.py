"""Tests for load and export behavior beyond row computation. Malformed values are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pytest

from ordermart.cli import main
from ordermart.errors import (
    MalformedValuesError,
    MissingColumnsError,
    NoMatchingFilesError,
)
from ordermart.expected import expected_sql
from ordermart.plans import loads
from ordermart.plans.current import compute_net_settlements
from ordermart.plans.export import run_export
from ordermart.plans.loads import LoadOptions, Warehouse, load_affiliate_files
from ordermart.plans.merges import upsert_order_lines
from ordermart.schemas import FAILED_FETCH, ORDERS, REFUNDS, SETTLEMENTS
from ordermart.session import temporary_settings
from ordermart.sources.filesystem import FileSystem
from ordermart.sources.tables import BatchFolder, ParquetTable
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb,
    make_df,
    read_csv_folder,
    rows_of,
    count_shuffled_wide_rows,
    write_files,
)

ORDER_FILE_NAME = "order_export06010900.xlsx.csv"


def make_order_rows(spark, *rows):
    """Build raw order rows for one file, with an extra column that clashes with an internal one."""
    defaults = {
        "source_dir": "orders/shop",
        "source_file": ORDER_FILE_NAME,
        "order_id": "A",
    }
    records = [
        {**defaults, "source_seq": seq, **row} for seq, row in enumerate(rows, start=1)
    ]
    return make_df(spark, f"{ORDERS.text_schema}, shop string", records)


def test_rejected_rows_and_malformed_cells_are_quarantined(spark, tmp_path):
    raw_df = make_order_rows(
        spark,
        {"sub_order_id": "007", "price": "1.005", "quantity": "x"},
        {"sub_order_id": FAILED_FETCH},
        {"sub_order_id": "8", "source_file": "draft.xlsx.csv"},
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load(raw_df, ORDERS, LoadOptions(2024))

    stored = rows_of(
        warehouse.read(ORDERS), "shop", "sub_order_id", "price", "quantity"
    )
    assert stored == [("shop", "007", Decimal("1.01"), None)]
    entries = warehouse.quarantine(ORDERS).read().orderBy("source_seq").collect()
    assert [
        (entry.source_file, entry.source_seq, entry.reason) for entry in entries
    ] == [
        (ORDER_FILE_NAME, 1, "malformed count in quantity"),
        (ORDER_FILE_NAME, 2, "no sub_order_id"),
        ("draft.xlsx.csv", 3, "no downloaded_at"),
    ]
    assert (entries[0].content, json.loads(entries[2].content)["sub_order_id"]) == (
        "x",
        "8",
    )


@pytest.mark.parametrize(("hot_rows", "shuffles"), [(0, 1), (200, 2)])
def test_order_load_shuffles_once_unless_keys_are_skewed(
    many_partitions, hot_rows, shuffles
):
    raw_df = make_order_rows(
        many_partitions,
        *({"sub_order_id": "a", "quantity": quantity} for quantity in ("x", "2", "x")),
        {"sub_order_id": "a", "order_id": None},
        *({"sub_order_id": missing} for missing in (None, "--", FAILED_FETCH)),
        *({"sub_order_id": str(i)} for i in range(400)),
        *({"sub_order_id": "0", "quantity": str(i)} for i in range(hot_rows)),
    )
    validated_df = loads.validate_and_deduplicate_export(
        raw_df, ORDERS, LoadOptions(2024)
    )
    accepted_df = loads.get_accepted_rows(validated_df, ORDERS)
    assert (
        accepted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == shuffles
    )

    expected_seqs = {"a": 2, **{str(i): 8 + i for i in range(400)}}
    expected_seqs["0"] = 407 + hot_rows if hot_rows else 8
    assert_rows_equal(
        accepted_df.select("sub_order_id", "source_seq"), expected_seqs.items()
    )
    entries_df = loads.build_quarantine_entries(validated_df, ORDERS).select(
        "source_seq", "scope"
    )
    assert_rows_equal(entries_df, [(1, "cell"), (4, "row"), (5, "row"), (7, "row")])


def test_order_load_shuffle_size_stays_close_to_raw_text_size(many_partitions):
    raw_df = make_order_rows(
        many_partitions, *({"sub_order_id": str(i)} for i in range(400))
    )
    with temporary_settings(many_partitions, {"spark.sql.adaptive.enabled": False}):
        validated_df = loads.validate_and_deduplicate_export(
            raw_df, ORDERS, LoadOptions(2024)
        )
        assert len(validated_df.collect()) == 400
    plan_node = validated_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("dataSize").value() < 400 * 300


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_deduplication_shuffles_only_duplicate_keys(
    many_partitions, tmp_path, hot_rows
):
    make_order_rows(
        many_partitions,
        *({"sub_order_id": "a", "quantity": quantity} for quantity in ("1", "2", "1")),
        *({"sub_order_id": "b", "quantity": missing} for missing in (None, "--")),
        *({"sub_order_id": str(i)} for i in range(400)),
        *({"sub_order_id": "0", "quantity": str(i)} for i in range(hot_rows)),
    ).write.parquet(f"{tmp_path}/{ORDERS.name}.parquet")
    pending_df = loads.read_pending_rows(many_partitions, str(tmp_path), ORDERS, 2024)
    assert 400 < count_shuffled_wide_rows(pending_df) < 440 + hot_rows

    expected_seqs = {"a": 2, "b": 4, **{str(i): 6 + i for i in range(400)}}
    expected_seqs["0"] = 405 + hot_rows if hot_rows else 6
    assert_rows_equal(
        pending_df.select("sub_order_id", "source_seq"), expected_seqs.items()
    )


def test_deduplicates_rows_with_missing_key_or_source_file(many_partitions):
    raw_df = make_order_rows(
        many_partitions,
        *(
            {"sub_order_id": missing}
            for missing in (None, "--", FAILED_FETCH, FAILED_FETCH)
        ),
        *[{"sub_order_id": "a", "source_dir": None, "source_file": None}] * 2,
        *[{"sub_order_id": "b", "source_seq": 7}] * 2,
        {"sub_order_id": "b", "source_dir": "orders/other"},
        {"order_id": "--"},
    )

    def get_retained_seqs(df):
        return loads.clean_export(df, ORDERS, LoadOptions(2024)).select("source_seq")

    assert_rows_equal(get_retained_seqs(raw_df), zip([1, 3, 5, 7, 9]))
    assert_rows_equal(get_retained_seqs(raw_df.filter("source_seq > 8")), [(9,)])
    assert_rows_equal(get_retained_seqs(raw_df.filter("source_seq > 10")), [])


def test_upsert_without_broadcast_matches_reference_sql(many_partitions, awkward_data):
    merged_df = upsert_order_lines(many_partitions, awkward_data)
    assert_matches_sql(
        merged_df, create_duckdb(awkward_data), expected_sql("upsert_order_lines")
    )


def make_stored_claims(spark):
    claims = [
        {"row_id": row_id, "shop": "shop", "sub_order_id": "1"} for row_id in (4, 7, 7)
    ]
    return make_df(spark, REFUNDS.store_schema, claims)


def read_parquet_bytes(folder):
    return sorted(path.read_bytes() for path in Path(folder).glob("*.parquet"))


def test_store_bootstrap_copies_active_files_without_rewriting(spark, tmp_path):
    source = ParquetTable(spark, tmp_path / "old [1] 5%+")
    claims_df = make_stored_claims(spark)
    source.append(claims_df.limit(1))
    source.replace(claims_df.repartition(2))
    warehouse = Warehouse(spark, str(tmp_path / "new 5%+"))
    for label in ("first", "first", "second"):
        warehouse.take_over(source, REFUNDS, label)
        assert_rows_equal(warehouse.read(REFUNDS), rows_of(claims_df))
    copied_batch = warehouse.store(REFUNDS).find("first")
    assert (
        read_parquet_bytes(copied_batch.path)
        == read_parquet_bytes(source.latest().path)
        != []
    )


@pytest.mark.parametrize(
    "obstacle", ["other names", "other types", "partitions", "unreachable"]
)
def test_store_bootstrap_falls_back_to_rewriting_rows(
    spark, tmp_path, monkeypatch, obstacle
):
    claims_df = make_stored_claims(spark)
    writers = {
        "other names": claims_df.withColumnsRenamed(REFUNDS.headers_by_name).write,
        "other types": claims_df.withColumn(
            "row_id", claims_df.row_id.cast("int")
        ).write,
        "partitions": claims_df.write.partitionBy("shop"),
        "unreachable": claims_df.write,
    }
    writers[obstacle].parquet(str(tmp_path / "old"))
    if obstacle == "unreachable":
        monkeypatch.setattr(
            FileSystem, "arrow_uri", lambda self, path: "unknown://host/file"
        )
    warehouse = Warehouse(spark, str(tmp_path / "new"))
    warehouse.take_over(ParquetTable(spark, tmp_path / "old"), REFUNDS)
    stored_df = warehouse.store(REFUNDS).read()
    assert stored_df.dtypes == claims_df.dtypes
    assert_rows_equal(stored_df, rows_of(claims_df))


def test_strict_jobs_fail_before_writing(spark, tmp_path):
    raw_df = make_order_rows(spark, {"sub_order_id": "1", "price": "1,2"})
    options = LoadOptions(2024, True)
    with pytest.raises(MalformedValuesError, match="row 1: '1,2' in price is no money"):
        Warehouse(spark, str(tmp_path)).load(raw_df, ORDERS, options)
    with pytest.raises(MalformedValuesError):
        run_export(raw_df, str(tmp_path), options)
    assert not list(tmp_path.iterdir())


def test_load_fails_on_missing_column(spark, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="order_exports lacks the needed columns: price"
    ):
        Warehouse(spark, str(tmp_path)).load(
            make_order_rows(spark).drop("price"), ORDERS, LoadOptions()
        )


def test_affiliate_load_resumes_after_interruption_between_writes(
    spark, tmp_path, monkeypatch
):
    settlements_csv = (
        "淘宝子订单编号,来源或淘客昵称,淘客结算时间,佣金\nA1\t,u,2024-6-1,10\n"
    )
    claims_csv = (
        "淘宝子订单编号,维权完成时间,应退回佣金\nA1,2024-10-1,3\nA1,2024-9-1,1\n"
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    input_dir = write_files(tmp_path / "in", {"a/s/结算明细.csv": settlements_csv})

    def run_load(label):
        warehouse.load_files(
            input_dir, [SETTLEMENTS, REFUNDS], LoadOptions(label=label)
        )

    def get_counts_and_commissions():
        stores = warehouse.read(SETTLEMENTS), warehouse.read(REFUNDS)
        commissions = rows_of(
            compute_net_settlements(*stores), "sub_order_id", "net_commission"
        )
        return [store.count() for store in stores], commissions

    with pytest.raises(NoMatchingFilesError):
        run_load("june")
    assert not warehouse.store(SETTLEMENTS).exists()

    def load_then_interrupt(df, export, options):
        Warehouse.load(warehouse, df, export, options)
        raise InterruptedError

    write_files(tmp_path / "in", {"a/s/维权.csv": claims_csv})
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "load", load_then_interrupt)
        run_load("june")
    assert get_counts_and_commissions() == ([1, 0], [("A1", 10)])
    run_load("june")
    assert get_counts_and_commissions() == ([1, 1], [("A1", 7)])
    run_load("again")
    assert get_counts_and_commissions() == ([2, 2], [("A1", 7)])


def test_affiliate_load_appends_new_files_and_skips_loaded_files(spark, tmp_path):
    for day in (1, 2):
        files = {
            "a/s/结算明细.csv": f"sub_order_id,affiliate,settled_at\nA{day},u,2024-6-1\n",
            "a/s/维权.csv": "",
        }
        rows = [(path, text.encode()) for path, text in files.items()]
        archive_df = make_df(spark, "file_path string, file_bytes binary", rows)
        archive_df.write.parquet(f"{tmp_path}/{day}/inbox_files.parquet")
    for day in (1, 2, 2):
        commissions_df = load_affiliate_files(
            spark, f"{tmp_path}/{day}", f"{tmp_path}/out"
        )
    assert_rows_equal(commissions_df.select("sub_order_id"), [("A1",), ("A2",)])
    assert Warehouse(spark, f"{tmp_path}/out").read(SETTLEMENTS).count() == 2


def test_records_differing_only_in_extra_column_are_not_deduplicated(spark, tmp_path):
    notes = ["a", "b", "b", "", "--"]
    csv_text = "affiliate,settled_at,note\n" + "".join(
        f"u,2024-6-1,{note}\n" for note in notes
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    input_dir = write_files(tmp_path / "in", {"结算明细.csv": csv_text})
    warehouse.load_files(input_dir, [SETTLEMENTS], LoadOptions())
    assert warehouse.read(SETTLEMENTS).count() == 3


def test_loads_files_with_custom_encoding_and_header_row(spark, tmp_path):
    csv_text = "存档\n\n单位:元\n维权状态,维权完成时间,应退回佣金\n成功,2024-6-1,无\n"
    input_dir = write_files(tmp_path / "in", {"a/店/old.csv": csv_text.encode("gbk")})
    format_args = [
        "--keyword",
        "old",
        "--encoding",
        "GBK",
        "--header-row",
        "2",
        "--missing-token",
        "无",
    ]
    assert (
        main(["load", input_dir, str(tmp_path / "out"), REFUNDS.store, *format_args])
        == 0
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    stored = rows_of(
        warehouse.read(REFUNDS), "shop", "claim_status", "returned_commission"
    )
    assert (
        stored == [("店", "成功", None)]
        and warehouse.quarantine(REFUNDS).read().isEmpty()
    )


def test_export_is_sorted_unrounded_and_preserves_extra_columns(
    many_partitions, tmp_path
):
    note = ' a, "b"\n\\ '
    raw_df = make_order_rows(
        many_partitions,
        *({"sub_order_id": str(i), "price": "1.005"} for i in range(30)),
        {"sub_order_id": "007", "shop": note},
        {"sub_order_id": "007", "image_url": "loses to a missing link"},
    )
    run_export(raw_df, str(tmp_path), LoadOptions(2024), chinese_headers=True)

    batch_dir = Path(BatchFolder(many_partitions, str(tmp_path)).latest().path)
    csv_rows = read_csv_folder(batch_dir / "orders")
    assert [row["子订单号"] for row in csv_rows] == sorted(
        [*map(str, range(30)), "007"]
    )
    assert (csv_rows[0]["价格"], csv_rows[1]["shop"]) == ("1.005", note)
    counts = {
        row["column_name"]: row["non_null"]
        for row in read_csv_folder(batch_dir / "profile")
    }
    assert (counts["order_id"], counts["price"], counts["shop"]) == ("31", "30", "1")


def test_export_ranks_duplicates_by_first_occurrence(many_partitions, tmp_path):
    raw_df = make_order_rows(
        many_partitions,
        *({"sub_order_id": "a", "quantity": quantity} for quantity in ("1", "2", "1")),
        *({"sub_order_id": missing} for missing in (None, "--", FAILED_FETCH)),
        {"sub_order_id": "a", "order_id": None},
        {"sub_order_id": "b", "quantity": "x", "shop": "kept"},
    ).withColumnRenamed("shop", "added (2); a.b")
    exported_df = run_export(raw_df, str(tmp_path), LoadOptions(2024))
    actual_df = exported_df.select("sub_order_id", "quantity", "`added (2); a.b`")
    assert_rows_equal(actual_df, [("a", 2, None), ("b", None, "kept")])
    empty_df = run_export(
        raw_df.filter("order_id IS NULL"), str(tmp_path), LoadOptions(2024)
    )
    assert empty_df.isEmpty() and empty_df.dtypes == exported_df.dtypes
