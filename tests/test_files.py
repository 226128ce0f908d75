"""Test download directories and CSV I/O against Python's ``csv`` reader. Malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import re
from random import Random

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.errors import NoMatchingFilesError
from ordermart.expected import expected_sql
from ordermart.plans import inbox, loads
from ordermart.schemas import EXPORTS, LOOKUPS, ORDERS, REFUNDS, SETTLEMENTS
from ordermart.session import temporary_settings
from ordermart.sources.catalog import restore_inbox
from ordermart.sources.csv_files import (
    open_csv_files,
    read_dataset,
    read_written_csv,
    scan_csv,
    write_csv,
)
from ordermart.sources.downloads import find_files, unpack_files
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_duckdb,
    records_to_table,
    make_df,
    create_inbox_duckdb,
    read_inbox_records,
    map_cells_by_header,
    parse_csv,
    replace_table,
    rows_of,
    write_files,
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_expected_records(records: list[list[str]]) -> dict[int, dict[str, str]]:
    """Return non-blank data records keyed by position, keeping only the first of any duplicates."""
    unique_records = {}
    for position, record in enumerate(records[1:], start=1):
        cells = map_cells_by_header(records[0], record)
        if cells and cells not in unique_records.values():
            unique_records[position] = cells
    return unique_records


def test_scan_csv_files_matches_python_reader(spark, data_dir):
    expected = [
        (path, position, name, cell)
        for path, records in read_inbox_records(data_dir, ORDERS.keyword).items()
        for position, cells in compute_expected_records(records).items()
        for name, cell in cells.items()
    ]
    assert expected
    assert_rows_equal(inbox.scan_csv_files(spark, data_dir), expected)


def test_scan_legacy_files_matches_python_reader(spark, data_dir):
    expected = [
        (path, position, *map(cells.get, REFUNDS.columns))
        for path, records in read_inbox_records(data_dir, "archive", "gbk").items()
        for position, cells in compute_expected_records(records[2:]).items()
    ]
    assert expected
    assert_rows_equal(inbox.scan_legacy_files(spark, data_dir), expected)


def test_header_drift_report(spark, data_dir):
    expected = []
    for path, records in read_inbox_records(data_dir, ORDERS.keyword).items():
        header = records[0] if records else []
        names = [re.sub("[ '\"]", "", cell) for cell in header]
        normalized_count = sum(cell != name for cell, name in zip(header, names))
        missing, extra = set(ORDERS.columns) - set(names), set(names) - set(
            ORDERS.columns
        )
        column_lists = (",".join(sorted(columns)) for columns in (missing, extra))
        expected.append((path, len(header), normalized_count, *column_lists))
    assert_rows_equal(inbox.header_drift_report(spark, data_dir), expected)


def test_order_load_from_files(spark, data_dir):
    orders_df = loads.load_orders_from_files(spark, data_dir)
    connection = create_inbox_duckdb(data_dir, added_count=False)
    assert_matches_sql(orders_df, connection, expected_sql("load_orders"))


def test_affiliate_load_from_files(spark, data_dir):
    connection = create_inbox_duckdb(data_dir)
    row_id_expr = (
        "row_number() OVER (ORDER BY source_dir, source_file, source_seq) AS row_id"
    )
    for export, query_name in (
        (SETTLEMENTS, "accepted_settlements"),
        (REFUNDS, "accepted_refunds"),
    ):
        view_sql = f"SELECT *, {row_id_expr} FROM ({expected_sql(query_name)})"
        connection.execute(f"CREATE OR REPLACE VIEW {export.store} AS {view_sql}")
    commissions_df = loads.load_affiliate_files(spark, data_dir)
    assert_matches_sql(commissions_df, connection, expected_sql("net_commissions"))


def test_backfill_unions_archived_and_current_refunds(spark, data_dir):
    connection, expected = create_duckdb(data_dir), []
    for keyword, encoding, skip_rows in (
        (REFUNDS.keyword, "utf-8-sig", 0),
        ("archive", "gbk", 2),
    ):
        records_by_path = read_inbox_records(data_dir, keyword, encoding)
        records_by_path = {
            path: records[skip_rows:] for path, records in records_by_path.items()
        }
        replace_table(
            connection,
            REFUNDS.name,
            records_to_table(records_by_path, REFUNDS, REFUNDS.columns),
        )
        expected += connection.execute(expected_sql("load_refunds")).fetchall()
    assert_rows_equal(loads.backfill_archived_refunds(spark, data_dir), expected)


def find_expected_damaged_records(path: str, content: bytes) -> list[tuple]:
    # If the file ends inside a quoted field, an appended line extends it instead of adding a record.
    is_truncated = len(parse_csv(content + b"\nend")) == len(parse_csv(content))
    reader = csv.reader(
        io.StringIO(content.decode("utf-8-sig", "replace"), newline="\n")
    )
    record_ends = [(record, reader.line_num) for record in reader]
    records = [
        (record, end + 1)
        for (record, _), (_, end) in zip(record_ends, [(0, 0), *record_ends])
        if record
    ]
    damaged_records = []
    for seq, (record, line_no) in enumerate(records):
        field_counts = len(record), len(records[0][0])
        problems = {
            "short": field_counts[0] < field_counts[1],
            "surplus": field_counts[0] > field_counts[1],
            "undecodable": "\ufffd" in "".join(record),
            "cut_off": is_truncated and seq == len(records) - 1,
        }
        damaged_records += [
            (path, seq, name, line_no, *field_counts)
            for name in filter(problems.get, problems)
        ]
    return damaged_records


def test_reports_damaged_records(spark, data_dir):
    contents = dict(
        zip(*pq.read_table(f"{data_dir}/download_files.parquet").to_pydict().values())
    )
    paths = {
        path
        for dataset in (*EXPORTS, *LOOKUPS)
        for path in read_inbox_records(
            data_dir, dataset.keyword, archive="download_files"
        )
    }
    expected = [
        row
        for path in paths
        for row in find_expected_damaged_records(path, contents[path])
    ]
    assert len({row[2] for row in expected}) == 4
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        assert_rows_equal(inbox.damaged_file_records(spark, data_dir), expected)


@pytest.mark.parametrize("split_bytes", [37, 10**8], ids=["many splits", "one split"])
def test_parsing_random_text_matches_python_reader(spark, tmp_path, split_bytes):
    rng = Random(1)
    tokens = [
        "a",
        "中",
        ",",
        ",",
        '"',
        '"',
        '""',
        " ",
        "\\",
        "\n",
        "\n",
        "\r\n",
        "#",
        "\0",
        "\t",
    ]
    files = {f"{i}.csv": "".join(rng.choices(tokens, k=400)) for i in range(8)}
    expected_records = {name: parse_csv(text.encode()) for name, text in files.items()}

    # Small splits put partition boundaries throughout the file, including inside quoted fields.
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        full_scan = open_csv_files(
            spark, write_files(tmp_path, files), [""], header_row=2
        )
        header_scan = open_csv_files(
            spark, str(tmp_path), [""], header_row=2, headers_only=True
        )
    for headers_df in (full_scan.headers, header_scan.headers):
        assert_rows_equal(
            headers_df.select("source_file", "header"),
            [(name, rows[2]) for name, rows in expected_records.items()],
        )
    assert_rows_equal(
        full_scan.records.selectExpr(
            "substring_index(uri, '/', -1)", "source_seq", "cells"
        ),
        [
            (name, *row)
            for name, rows in expected_records.items()
            for row in enumerate(rows, start=-2)
        ],
    )


def test_file_truncated_at_any_offset_preserves_last_cell(spark, tmp_path):
    text = 'a,b\r\n1,"two\r\n\r\n""lines""\n"\r\n'
    files = {
        f"{end}{len(bom)}.csv": bom + text[:end]
        for end in range(1, len(text) + 1)
        for bom in ("", "\ufeff")
    }
    records_df = open_csv_files(spark, write_files(tmp_path, files), [""]).records
    assert_rows_equal(
        records_df.selectExpr("substring_index(uri, '/', -1)", "cells"),
        [
            (name, row)
            for name, content in files.items()
            for row in parse_csv(content.encode())
        ],
    )


@pytest.mark.parametrize(
    "form", [{"keyword": "维权"}, {"keyword": "archive", "encoding": "GBK"}]
)
def test_scan_result_is_independent_of_split_size(
    spark, many_partitions, awkward_data, form
):
    root = restore_inbox(spark, awkward_data)
    with temporary_settings(
        many_partitions, {"spark.sql.files.maxPartitionBytes": 1500}
    ):
        multi_split_df = scan_csv(many_partitions, root, **form)
    assert_rows_equal(multi_split_df, rows_of(scan_csv(spark, root, **form)))


def test_long_cell_is_not_truncated(spark, tmp_path):
    cell = 'say "hi",\n' * 3000 + '"' * 50_000
    root = write_files(
        tmp_path, {"k.csv": 'a,b\n"' + cell.replace('"', '""') + '",end\n\r\n\n'}
    )
    assert rows_of(scan_csv(spark, root, "k"), "a", "b") == [(cell, "end")]


def test_supports_arbitrary_column_count(spark, tmp_path):
    column_counts = enumerate([64, 2100])
    headers = {
        f"k{n}.csv": [f"c{n}_{i}" for i in range(count)] for n, count in column_counts
    }
    files = {
        path: ",".join(columns) + "\n" + ",".join(f'"{name},"' for name in columns)
        for path, columns in headers.items()
    }
    scan = open_csv_files(spark, write_files(tmp_path, files), ["k"]).cleaned()
    expected = [
        (path, 1, name, f"{name},")
        for path, columns in headers.items()
        for name in columns
    ]
    assert_rows_equal(scan.cells(), expected)
    assert_rows_equal(
        scan.table().select("c0_63", "c1_2099"), [("c0_63,", None), (None, "c1_2099,")]
    )


def test_scan_aligns_columns_by_normalized_name(spark, tmp_path):
    files = {"o/a/k1.csv": "x,y\n1,2\n?,?\n", "o/b/k2.csv": "\ufeffy,' x',z\n3,--\n"}
    actual_df = scan_csv(
        spark, write_files(tmp_path / "in [1]", files), "k", missing_tokens=["?"]
    )
    assert actual_df.columns == [
        "source_dir",
        "source_file",
        "source_seq",
        "x",
        "y",
        "z",
    ]
    assert_rows_equal(
        actual_df,
        [("o/a", "k1.csv", 1, "1", "2", None), ("o/b", "k2.csv", 1, "--", "3", None)],
    )


def test_chinese_and_english_headers_map_to_same_columns(spark, tmp_path):
    files = {
        "1.xlsx.csv": "'子订单号', SKU ID\n007,a\n",
        "2.xlsx.csv": "sku_id,sub_order_id\nb,8\n",
    }
    orders_df = read_dataset(spark, write_files(tmp_path, files), ORDERS)
    assert_rows_equal(
        orders_df.select("sub_order_id", "sku_id"), [("007", "a"), ("8", "b")]
    )


def test_find_files_filters_by_name_and_skips_hidden_paths(spark, tmp_path):
    matching_files = {
        "维权.csv.bak": "x",
        "a/b/c/d/e/x.csv.维权": "xy",
        "维权 +%.csv": "",
    }
    excluded_paths = [
        "维权.CSV",
        "_维权.csv",
        ".a/维权.csv",
        "_a=b/维权.csv",
        "维权/a.csv",
    ]
    root = write_files(
        tmp_path, {**matching_files, **dict.fromkeys(excluded_paths, "x")}
    )
    assert_rows_equal(
        find_files(spark, root, ["维权"]).select("file_path", "size_bytes"),
        [(path, len(text)) for path, text in matching_files.items()],
    )


def test_read_dataset_allows_empty_file_but_raises_when_no_files_match(spark, tmp_path):
    root = write_files(tmp_path, {"a.xlsx.csv": ""})
    assert rows_of(read_dataset(spark, root, ORDERS)) == []
    with pytest.raises(NoMatchingFilesError, match=REFUNDS.keyword):
        read_dataset(spark, root, REFUNDS)
    with pytest.raises(NoMatchingFilesError, match="no download folder"):
        read_dataset(spark, f"{root}/absent", ORDERS)


def test_unpack_skips_existing_files_and_rejects_path_traversal(spark, tmp_path):
    root = write_files(tmp_path / "in", {"a": "old"})
    schema = "file_path string, file_bytes binary"
    unpack_files(make_df(spark, schema, [("a", b"new"), ("店/b.gz", b"new")]), root)
    assert [(tmp_path / "in" / name).read_bytes() for name in ("a", "店/b.gz")] == [
        b"old",
        b"new",
    ]
    with pytest.raises(Exception, match="leads out of the download folder"):
        unpack_files(make_df(spark, schema, [("../c", b"")]), root)


TEXT_STRATEGY = st.none() | st.text(alphabet="0a中🙂 ,\"'\\\n\r\t#", min_size=1)


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TEXT_STRATEGY, st.just("007"), TEXT_STRATEGY),
        min_size=60,
        max_size=80,
    )
)
def test_csv_round_trip_preserves_text(spark, tmp_path_factory, rows):
    output_dir = tmp_path_factory.mktemp("csv") / "out"
    schema = "a string, b string, c string"
    write_csv(make_df(spark, schema, rows), str(output_dir))
    assert_rows_equal(read_written_csv(spark, str(output_dir), schema), rows)
    records = [
        row
        for path in output_dir.glob("*.csv")
        for row in parse_csv(path.read_bytes())[1:]
    ]
    assert_rows_equal([[cell or None for cell in record] for record in records], rows)


def test_numbers_are_written_as_plain_unrounded_decimals(spark, tmp_path):
    texts = [
        "12345678.9",
        "0.0005",
        "-10000000.0",
        "0.30000000000000004",
        f"0.{'0' * 299}1",
        "1.5",
    ]
    write_csv(
        make_df(spark, "amount double", zip(map(float, texts))), str(tmp_path / "out")
    )
    files = (tmp_path / "out").glob("*.csv")
    assert_rows_equal(
        [row for path in files for row in parse_csv(path.read_bytes())[1:]], zip(texts)
    )
