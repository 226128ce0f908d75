"""Helpers for comparing results and building small test inputs."""

from __future__ import annotations

import csv
import io
import math
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.schemas import EXPORTS, FILE_ORDER, MISSING_TOKENS, Dataset
from ordermart.session import temporary_settings

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _sort_key(row: Sequence) -> tuple:
    """Return a key with non-float values first, so floating-point error cannot reorder distinct rows."""
    exact_values = [
        () if value is None else (0 if isinstance(value, float) else value,)
        for value in row
    ]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _to_tuples(table: pa.Table, columns: Sequence[str]) -> list[tuple]:
    return list(zip(*(table[name].to_pylist() for name in columns)))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(actual, key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        rows_match = len(got) == len(want) and all(map(_values_match, got, want))
        assert (
            rows_match
        ), f"{len(actual_rows)} rows for {len(expected_rows)}; first difference:\n{got}\n{want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows for {len(expected_rows)}"


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def count_shuffled_wide_rows(df: DataFrame, column_threshold: int = 40) -> int:
    """Execute ``df`` and count the shuffled rows with more than ``column_threshold`` columns.

    The DataFrame must not have been planned yet, or disabling AQE has no effect.
    """
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    plan_nodes = [df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while plan_nodes:
        node = plan_nodes.pop()
        plan_nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange" and node.output().size() > column_threshold:
            row_count += node.metrics().apply("shuffleRecordsWritten").value()
    return row_count


def create_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW \"{path.stem}\" AS FROM '{files}'")
    return connection


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL result, ignoring row order."""
    result = connection.execute(sql)
    types = {name: str(sql_type).lower() for name, sql_type, *_ in result.description}
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in types.items()
    ]
    assert_rows_equal(_to_tuples(df.toArrow(), list(types)), result.fetchall())


def write_files(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write the given files under ``root`` and return the directory path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def parse_csv(content: bytes, encoding: str = "utf-8-sig") -> list[list[str]]:
    """Parse CSV bytes with Python's ``csv`` reader, skipping empty lines."""
    stream = io.StringIO(content.decode(encoding, "replace"), newline="")
    return [record for record in csv.reader(stream) if record]


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    """Read the rows of a CSV dataset as dicts, in file name order."""
    parsed_files = (
        parse_csv(path.read_bytes()) for path in sorted(folder.glob("*.csv"))
    )
    return [
        dict(zip(records[0], record))
        for records in parsed_files
        for record in records[1:]
    ]


def read_inbox_records(
    data_dir: str | Path,
    keyword: str,
    encoding: str = "utf-8-sig",
    archive: str = "inbox_files",
) -> dict[str, list[list[str]]]:
    """Return the records of each archived CSV file whose name contains ``keyword``, keyed by path."""
    return {
        path: parse_csv(content, encoding)
        for path, content in _to_tuples(
            pq.read_table(f"{data_dir}/{archive}.parquet"), ["file_path", "file_bytes"]
        )
        if keyword in path.rpartition("/")[2]
        and ".csv" in path.rpartition("/")[2]
        and not re.search(r"(^|/)[_.]", path)
    }


def map_cells_by_header(
    header: Sequence[str],
    record: Sequence[str],
    column_mapping: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Map normalized header names to non-missing cells, using the first column for duplicate names."""
    cells: dict[str, str] = {}
    for raw_name, cell in zip(header, record):
        name = re.sub("[ '\"]", "", raw_name)
        cells.setdefault((column_mapping or {}).get(name, name), cell)
    return {name: cell for name, cell in cells.items() if cell not in MISSING_TOKENS}


def records_to_table(
    records_by_path: Mapping[str, list], dataset: Dataset, columns: Sequence[str]
) -> pa.Table:
    """Convert ``read_inbox_records`` output to an Arrow table, packing extra columns into ``added``."""
    rows = []
    for path, records in records_by_path.items():
        folder, _, name = path.rpartition("/")
        for position, record in enumerate(records[1:], start=1):
            cells = map_cells_by_header(records[0], record, dataset.names_by_header)
            extra_cells = [item for item in cells.items() if item[0] not in columns]
            lineage = dict(zip(FILE_ORDER, (folder, name, position)))
            rows.append(
                {
                    **cells,
                    **lineage,
                    "added": repr(extra_cells) if extra_cells else None,
                }
            )
    types = {name: pa.string() for name in (*FILE_ORDER, *columns, "added")}
    return pa.Table.from_pylist(rows, pa.schema({**types, "source_seq": pa.int64()}))


def replace_table(
    connection: duckdb.DuckDBPyConnection, name: str, table: pa.Table
) -> None:
    connection.execute(f"DROP VIEW {name}")
    connection.register(name, table)


def create_inbox_duckdb(
    data_dir: str, added_count: bool = True, archive: str = "inbox_files"
) -> duckdb.DuckDBPyConnection:
    """Create a DuckDB database with the export tables loaded from the archived CSV files."""
    connection = create_duckdb(data_dir)
    for export in EXPORTS:
        records_by_path = read_inbox_records(data_dir, export.keyword, archive=archive)
        table = records_to_table(records_by_path, export, export.columns)
        replace_table(
            connection, export.name, table if added_count else table.drop("added")
        )
    return connection


def register_lookup_files(
    connection: duckdb.DuckDBPyConnection, data_dir: str, lookup: Dataset
) -> None:
    """Replace a lookup table with its downloaded files, preserving duplicate rows across files."""
    columns = connection.table(lookup.name).columns
    records_by_path = read_inbox_records(
        data_dir, lookup.keyword, archive="download_files"
    )
    rows = [
        {**row, "added": repr((row["source_dir"], row["source_file"], row["added"]))}
        for row in records_to_table(records_by_path, lookup, columns).to_pylist()
        if any(row[name] for name in (*columns, "added"))
    ]
    schema = pa.schema(dict.fromkeys([*columns, "added"], pa.string()))
    replace_table(connection, lookup.name, pa.Table.from_pylist(rows, schema))


def make_data_folder(
    target_dir: Path, source_dir: str, **overrides: DataFrame | str
) -> str:
    """Create a data directory that symlinks the tables in ``source_dir``.

    ``overrides`` maps table names to a replacement DataFrame or another source directory.
    """
    target_dir.mkdir(parents=True)
    for path in Path(source_dir).glob("*.parquet"):
        table_source = overrides.get(path.stem, source_dir)
        if isinstance(table_source, DataFrame):
            table_source.write.parquet(str(target_dir / path.name))
        else:
            (target_dir / path.name).symlink_to(Path(table_source) / path.name)
    return str(target_dir)
