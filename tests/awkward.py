"""Generate a synthetic data folder that covers the edge cases the input tables allow.

Values are sampled from small pools, so ties, duplicate keys, nulls, alias cycles and malformed
cells occur frequently.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ordermart.schemas import (
    EXPORTS,
    LOOKUPS,
    REFUNDS,
    Dataset,
    Export,
    Field,
    FieldKind,
)

_ARROW_TYPES = {
    FieldKind.TEXT: pa.string(),
    FieldKind.TIME: pa.timestamp("us"),
    FieldKind.COUNT: pa.int64(),
    FieldKind.MONEY: pa.decimal128(19, 2),
}

_PROVINCES = ["甲省", "甲", "乙省", "乙省 "]
_CITIES = ["东市", "省东市", "西市", "南市", "北市", "𠀀市"]
_DISTRICTS = ["一区", "二区", "东市"]
_PARCELS = [*(f"P{number}" for number in range(400)), *["无需物流"] * 150]
_TEXTS = {
    "shop": ["旗舰 店+1%", "b", "B"],
    "order_id": [*map(str, range(1, 45)), "007", "～", "𠀀"],
    "sub_order_id": [*map(str, range(1, 200)), "007", " 7"],
    "item_id": ["1", "12", "5", "20", "25", "007", "9", "10"],
    "sku_id": ["23", "3", "-"],
    "merchant_code": [f"M{number}" for number in range(3000)],
    "province": _PROVINCES,
    "mapped_province": _PROVINCES,
    "city": [*_CITIES, "很远很远的市"],
    "mapped_city": _CITIES,
    "district": _DISTRICTS,
    "alias_key": [
        province + area for province in _PROVINCES for area in _CITIES + _DISTRICTS
    ],
    "tracking_no": _PARCELS,
    "line_tracking_no": _PARCELS,
    "affiliate": ["ann", "Ann", "ann ", "博主", "z"],
    "discount_detail": [
        "a:1.005;a:2",
        " b :x; ;c",
        "d:e:3.50 ",
        "满减：5",
        ";",
        ":4",
        "a:\t-1\n",
        "f:",
        "g\n:2",
    ],
    "buyer_message": [
        '12" wide, "blue"',
        "a\\b\\",
        "two\nlines",
        "win\r\ndows\r\n\r\n",
        " edge ",
        '"',
        "cr\r",
        "🙂" * 512,
        "长" * 513,
        "获取失败了",
        "None",
        "#1",
    ],
}
_EDGE_CASE_CELLS = {
    FieldKind.TEXT: ["获取失败", "--", "", "\t", "NULL", "#N/A N/A", " na"],
    FieldKind.TIME: [
        "2024-02-30 10:15:00",
        "2024/9/3 8:5",
        " 2024-9-3\t",
        "2024-09-03T08:05",
        "2024",
        "待定",
        "2024-09-03 24:00",
        "2024-09-03 08:05:30.5",
        "2024-09-03\n",
        "2024-09-03 8",
    ],
    FieldKind.COUNT: ["1.5", "+3", " -2\t", "1" * 19, "9" * 15, "１"],
    FieldKind.NUMBER: ["1e3", ".5", "5.", "+1.005", "-0", "0", "Infinity", "1d"],
    FieldKind.MONEY: [
        "1,299.00",
        "1.005",
        "-1.005",
        " 2.5\t",
        "9" * 18,
        "9" * 17 + ".995",
        "1e2",
    ],
}
# 02:30 on 2024-03-10 does not exist in time zones that start daylight saving time that day.
_DAYS = [
    datetime(2024, 3, 10),
    datetime(2023, 12, 30),
    *(datetime(2024, m, 1) for m in (4, 7, 9)),
]


def _generate_value(rng: Random, field: Field, dataset: Dataset) -> object:
    if field.kind is FieldKind.TIME:
        hours = rng.choice([-24, 0, 2, 48, 72])
        minutes = rng.choice([0, 0, 30, 61])
        return rng.choice(_DAYS) + timedelta(hours=hours, minutes=minutes)
    if field.kind is FieldKind.COUNT:
        return rng.choice([0, 1, 1, 2, 5, -1])
    if field.kind is not FieldKind.TEXT:
        return Decimal(rng.choice(["0.00", "1.00", "1.00", "2.50", "99.99", "-3.10"]))
    text = rng.choice(_TEXTS.get(field.name, ["x", "X", "中", "x "]))
    if field.name.endswith("order_id") and dataset in EXPORTS[1:]:
        return rng.choice([text, f"{text}\t", f"\t{text}\t"])
    return text


def _generate_cell(rng: Random, field: Field, dataset: Dataset) -> str | None:
    draw = rng.random()
    if draw < 0.05:
        return None
    if draw < 0.25:
        return rng.choice(_EDGE_CASE_CELLS[rng.choice([FieldKind.TEXT, field.kind])])
    return str(_generate_value(rng, field, dataset))


def _generate_text_rows(
    rng: Random, dataset: Dataset, num_rows: int, extra_cols: tuple = ()
) -> list[dict]:
    fields = [*dataset.fields, *(Field(name, name) for name in extra_cols)]
    rows = []
    for _ in range(num_rows):
        row = {field.name: _generate_cell(rng, field, dataset) for field in fields}
        draw = rng.random()
        if draw < 0.05:
            row = {name: rng.choice([None, "", "--"]) for name in row}
        elif rows and draw < 0.2:
            row = {name: cell or "n/a" for name, cell in rng.choice(rows).items()}
        elif rows and draw < 0.35:
            changed_col = rng.choice(fields).name
            row = {**rows[-1], changed_col: row[changed_col]}
        rows.append(row)
    return rows


def _generate_store(rng: Random, export: Export, num_rows: int) -> pa.Table:
    columns = {
        "row_id": pa.array(rng.sample(range(-50, 5 * num_rows), num_rows), pa.int64())
    }
    for field in export.store_fields:
        null_rate = (
            0
            if field.name in export.required
            else 0.45 if "_at" in field.name else 0.15
        )
        null_rate = 0.15 if field.name in ("paid_at", "ordered_at") else null_rate
        values = [
            None if rng.random() < null_rate else _generate_value(rng, field, export)
            for _ in range(num_rows)
        ]
        columns[field.name] = pa.array(values, _ARROW_TYPES[field.kind])
    return pa.table(columns)


def _generate_file_names(rng: Random, keyword: str) -> list[tuple[str, str]]:
    folders = ["", "in", "in/旗舰 店+1%", "in/b[1]{2}", "in/b/x=y", "in/%20"]
    timestamps = [
        "03100230",
        "04010000",
        "04010000_1",
        "02291200",
        "02301200",
        "0901000",
    ]
    names = [
        (folder, f"order_export{ts}.{keyword}.csv")
        for folder in folders
        for ts in timestamps
    ]
    return rng.sample(names, 9)


def _generate_export(rng: Random, export: Export, rows_per_file: int) -> pa.Table:
    rows = [
        {
            "source_dir": folder,
            "source_file": name,
            "source_seq": 3000 * position,
            **row,
        }
        for folder, name in _generate_file_names(rng, export.keyword)
        for position, row in enumerate(_generate_text_rows(rng, export, rows_per_file))
    ]
    rng.shuffle(rows)
    types = {name: pa.string() for name in rows[0]}
    return pa.Table.from_pylist(rows, pa.schema({**types, "source_seq": pa.int64()}))


def _generate_csv_text(rng: Random, export: Export, title_rows: list[list[str]]) -> str:
    extra_cols = ("Status", "a.b`c", "source_seq", "")
    columns = rng.sample([*export.columns, *extra_cols], len(export.columns) + 2)
    header = [
        rng.choice([name, f" {name}", f"'{name}'", f'"{name}"']) for name in columns
    ]
    records = [*title_rows, [*header, columns[0]]]
    for row in _generate_text_rows(rng, export, 25, extra_cols):
        cells = [*(row[name] for name in columns), "second of its name", "surplus"]
        records.append(
            cells[: rng.choice([0, 1, 7, *[len(columns) + 1] * 12, len(cells)])]
        )
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        lines.append(
            buffer.getvalue().removesuffix("\r\n") + rng.choice(["\n", "\r\n"])
        )
    return "".join(lines)


def _generate_inbox(rng: Random) -> pa.Table:
    files = {}
    for export in EXPORTS:
        for folder, name in _generate_file_names(rng, export.keyword):
            content = _generate_csv_text(rng, export, []).encode(
                rng.choice(["utf-8", "utf-8-sig"])
            )
            files[f"{folder}/{name}".lstrip("/")] = content.replace(b"X", b"X\xff", 1)
        edge_case_paths = [
            "_{}.csv",
            ".{}.csv",
            "{}.CSV",
            "{}.txt",
            "_a=b/{}.csv",
            "{}.csv.d/x",
            "x.csv.{}",
        ]
        files.update(
            {f"in/b/{path.format(export.keyword)}": content for path in edge_case_paths}
        )
        for name, stub_bytes in {
            "empty": b"",
            "mark": b"\xef\xbb\xbf",
            "head": b"\n\na,b",
        }.items():
            files[f"in/c/{name} {export.keyword}.csv"] = stub_bytes
    for file_index in range(3):
        text = _generate_csv_text(rng, REFUNDS, [["存档", ""], ["单位:元,\n对账"]])
        files[f"old/archive_{file_index}.csv"] = text.encode("gbk", "replace")
    files["old/archive_short.csv"] = b"a\nb\n"
    return pa.table({"file_path": list(files), "file_bytes": list(files.values())})


def _generate_downloads(rng: Random, tables: dict[str, pa.Table]) -> pa.Table:
    """Return the inbox files plus a truncated CSV and two CSVs per slightly modified lookup."""
    files = dict(zip(*tables["inbox_files"].to_pydict().values()))
    files["in/b/order_export04020000.xlsx.csv"] = (
        '订单号,子订单号,省\r\n\r\n1,1,"甲\r\n省\r\n'.encode()
    )
    for lookup in LOOKUPS:
        columns = tables[lookup.name].column_names
        rows = [row for row in tables[lookup.name].to_pylist() if rng.random() < 0.9]
        rows += _generate_text_rows(
            rng, lookup, 2, tuple(columns[len(lookup.fields) :])
        )
        for file_index, file_rows in enumerate((rows[:-4], rows[-5:])):
            buffer = io.StringIO()
            header = [
                *(lookup.headers_by_name.get(name, name) for name in columns),
                "备注",
            ]
            csv.writer(buffer).writerows([header, *(row.values() for row in file_rows)])
            files[f"lists/{lookup.keyword}_{file_index}.csv"] = (
                buffer.getvalue().encode()
            )
    return pa.table({"file_path": list(files), "file_bytes": list(files.values())})


def write_edge_case_folder(folder: Path, seed: int) -> str:
    """Write all thirteen tables as Parquet files and return the folder path."""
    rng = Random(seed)
    tables = {"inbox_files": _generate_inbox(rng)}
    for export, num_store_rows, rows_per_file in zip(
        EXPORTS, (600, 300, 150), (30, 20, 15)
    ):
        tables[export.store] = _generate_store(rng, export, num_store_rows)
        tables[export.name] = _generate_export(rng, export, rows_per_file)
    for lookup, num_rows in zip(LOOKUPS, (60, 8, 50, 24, 30)):
        extra_cols = (
            ("affiliate_tier", "channel") if lookup.name == "affiliates" else ()
        )
        rows = _generate_text_rows(rng, lookup, num_rows, extra_cols)
        schema = pa.schema({name: pa.string() for name in rows[0]})
        tables[lookup.name] = pa.Table.from_pylist(rows, schema)
    tables["download_files"] = _generate_downloads(rng, tables)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
