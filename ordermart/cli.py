"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermart import analytics, models, plans, streaming
from ordermart.errors import OrderMartError
from ordermart.operators.cleaning import union_by_name
from ordermart.plans.export import run_export
from ordermart.plans.inbox import detect_header_drift, fail_on_missing_columns
from ordermart.plans.loads import LoadOptions, Warehouse
from ordermart.plans.refresh import publish_mart, refresh_from_downloads
from ordermart.schemas import (
    EXPORTS,
    LOOKUPS,
    MISSING_TOKENS,
    ORDERS,
    REFUNDS,
    SETTLEMENTS,
)
from ordermart.session import build_session
from ordermart.sources.csv_files import CsvForm, open_dataset, write_csv
from ordermart.sources.database import Database, DatabaseTable
from ordermart.sources.downloads import watch_files
from ordermart.streaming.ingest import SettlementIngest
from ordermart.workspace import scratch

Query = Callable[[SparkSession, str], DataFrame]

_EXPORTS_BY_STORE = {export.store: export for export in EXPORTS}
_PARAMETER_PARSERS = {
    bool: json.loads,
    int: int,
    float: float,
    date: date.fromisoformat,
    str: str,
}

_ARGUMENTS = {
    "downloads": {"help": "folder with the CSV files, as <folder>/<shop>/<file>"},
    "warehouse": {"help": "folder for the stores, the quarantine and the mart"},
    "output": {"help": "folder to publish to"},
    "data_dir": {"help": "folder of tables, such as a warehouse"},
    "name": {"help": "a query, as 'list' shows them"},
    "table": {"help": "name of the table in the database"},
    "store": {"choices": list(_EXPORTS_BY_STORE), "help": "one of the three stores"},
    "--year": {
        "type": int,
        "default": date.today().year,
        "help": "year of the downloads",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop on a malformed value or absent column",
    },
    "--pad-failed-fetches": {
        "action": "store_true",
        "help": "fill them from the row above",
    },
    "--label": {"help": "name of this run; give it again to resume a stopped run"},
    "--keyword": {"help": "what the names of the files contain, if not the usual word"},
    "--encoding": {"default": "utf-8", "help": "encoding of the exports, such as GBK"},
    "--header-row": {
        "type": int,
        "default": 0,
        "help": "records that precede their header",
    },
    "--missing-token": {
        "action": "append",
        "help": "a cell that means null, instead of the usual",
    },
    "--chinese-headers": {
        "action": "store_true",
        "help": "name columns and reports in Chinese",
    },
    "--jdbc-url": {"help": "JDBC address of the database that holds the stores"},
    "--jdbc-properties": {
        "type": Path,
        "help": "JSON file with the login and other properties",
    },
    "--table-name": {
        "action": "append",
        "nargs": 2,
        "default": [],
        "metavar": ("STORE", "TABLE"),
        "help": "the database table that holds a store",
    },
    "--split": {
        "action": "append",
        "metavar": "SQL",
        "help": "a condition for one task's rows",
    },
    "--csv": {
        "help": "new folder to write the result to; without it, the first rows are shown"
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter",
    },
    "--once": {"action": "store_true", "help": "load what is there now, then stop"},
}
_CSV_FORMAT_ARGS = ("--encoding", "--header-row", "--missing-token")
_CLEANING_ARGS = ("--year", "--strict", "--pad-failed-fetches", *_CSV_FORMAT_ARGS)
_DATABASE_ARGS = ("--jdbc-url", "--jdbc-properties")
_WAREHOUSE_ARGS = ("downloads", "warehouse", "--label", *_DATABASE_ARGS, "--table-name")


def find_queries() -> dict[str, Query]:
    """Map names to public functions that require only ``(spark, data_dir)``, excluding readers."""
    queries = {}
    for package in (plans, analytics, models, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                is_candidate = (
                    function.__module__ == module_info.name
                    and not name.startswith(("_", "read_"))
                )
                if is_candidate and required == ["spark", "data_dir"]:
                    queries[name] = function
    return queries


def _parse_parameter(function: Query, setting: str) -> tuple[str, object]:
    """Parse a ``name=value`` query parameter, inferring its type from the default value."""
    parsers = {
        name: _PARAMETER_PARSERS.get(type(parameter.default), str)
        for name, parameter in inspect.signature(function).parameters.items()
        if type(parameter.default) in _PARAMETER_PARSERS or name == "output"
    }
    name, _, raw_value = setting.partition("=")
    if name not in parsers:
        raise OrderMartError(
            f"{function.__name__} takes: {', '.join(parsers) or 'nothing'}"
        )
    try:
        return name, parsers[name](raw_value)
    except ValueError as error:
        raise OrderMartError(f"{name}: {error}") from error


def _options(args: argparse.Namespace) -> LoadOptions:
    null_tokens = args.missing_token or MISSING_TOKENS
    csv_format = CsvForm(
        getattr(args, "keyword", None), args.encoding, args.header_row, null_tokens
    )
    return LoadOptions(
        args.year, args.strict, args.pad_failed_fetches, args.label, csv_format
    )


def _build_database(args: argparse.Namespace) -> Database | None:
    if not args.jdbc_url:
        return None
    properties = (
        json.loads(args.jdbc_properties.read_text("utf-8"))
        if args.jdbc_properties
        else {}
    )
    return Database(args.jdbc_url, properties)


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.csv:
        write_csv(result, args.csv)
    else:
        result.show(truncate=60)


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    table_names = dict(args.table_name)
    if unknown := table_names.keys() - _EXPORTS_BY_STORE.keys():
        raise OrderMartError(
            f"{min(unknown)!r} is none of the stores: {', '.join(_EXPORTS_BY_STORE)}"
        )
    return Warehouse(
        build_session(), args.warehouse, _build_database(args), table_names
    )


def check_downloads(args: argparse.Namespace) -> None:
    """List the input files and report missing or unexpected columns in each."""
    spark = build_session()
    reports = (
        detect_header_drift(spark, args.downloads, dataset).selectExpr(
            f"'{dataset.name}' AS dataset", "*"
        )
        for dataset in (*EXPORTS, *LOOKUPS)
    )
    _output_result(union_by_name(reports), args)


def load_orders(args: argparse.Namespace) -> None:
    """Append the order files to the order store."""
    _build_warehouse(args).load_files(args.downloads, [ORDERS], _options(args))


def load_affiliates(args: argparse.Namespace) -> None:
    """Append the settlement and refund files to their stores."""
    _build_warehouse(args).load_files(
        args.downloads, [SETTLEMENTS, REFUNDS], _options(args)
    )


def load(args: argparse.Namespace) -> None:
    """Append files to one store, optionally with a custom file name keyword (e.g. for archives)."""
    _build_warehouse(args).load_files(
        args.downloads, [_EXPORTS_BY_STORE[args.store]], _options(args)
    )


def build_mart(args: argparse.Namespace) -> None:
    """Publish the mart and its reports from the stores and the lookup files."""
    options = LoadOptions(strict=args.strict, label=args.label)
    publish_mart(_build_warehouse(args), args.downloads, options, args.chinese_headers)


def refresh(args: argparse.Namespace) -> None:
    """Run all three loads, then build the mart."""
    refresh_from_downloads(
        _build_warehouse(args), args.downloads, _options(args), args.chinese_headers
    )


def export_orders(args: argparse.Namespace) -> None:
    """Publish one deduplicated, sorted export of the order files."""
    spark = build_session()
    options = replace(_options(args), read_once=True)
    with scratch(spark):
        files = open_dataset(spark, args.downloads, ORDERS, options.form)
        if args.strict:
            fail_on_missing_columns(files, ORDERS)
        run_export(
            files.table(ORDERS.columns), args.output, options, args.chinese_headers
        )


def import_table(args: argparse.Namespace) -> None:
    """Initialize a Parquet store from a database table with Chinese or English column names."""
    database = _build_database(args)
    export = _EXPORTS_BY_STORE[args.store]
    if database is None:
        raise OrderMartError("import-table needs --jdbc-url")
    warehouse = Warehouse(build_session(), args.warehouse)
    if warehouse.store(export).exists():
        raise OrderMartError(f"{args.warehouse} already has a table {args.store}")
    table = DatabaseTable(warehouse.spark, database, args.table, args.split)
    warehouse.take_over(table.read(), export)


def watch_settlements(args: argparse.Namespace) -> None:
    """Ingest settlement files as they arrive, loading each file once."""
    spark = build_session()
    files = watch_files(spark, args.downloads, SETTLEMENTS.keyword)
    trigger = {"availableNow": True} if args.once else {"processingTime": "1 minute"}
    ingest_dir = f"{args.warehouse}/settlement_ingest"
    job = SettlementIngest(
        spark, ingest_dir, args.downloads, Warehouse(spark, args.warehouse)
    )
    job.start(files, **trigger).awaitTermination()


def query(args: argparse.Namespace) -> None:
    """Run a named query against a data directory."""
    function = find_queries().get(args.name)
    if function is None:
        raise OrderMartError(f"There is no query {args.name!r}; 'list' shows them all")
    parameters = dict(_parse_parameter(function, setting) for setting in args.set)
    _output_result(function(build_session(), args.data_dir, **parameters), args)


def list_queries(args: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, function in sorted(find_queries().items()):
        print(f"{name:32}{inspect.getdoc(function).splitlines()[0]}")


_COMMANDS = {
    "check-downloads": (check_downloads, ["downloads", "--csv"]),
    "load-orders": (load_orders, [*_WAREHOUSE_ARGS, *_CLEANING_ARGS]),
    "load-affiliates": (load_affiliates, [*_WAREHOUSE_ARGS, *_CLEANING_ARGS]),
    "load": (load, [*_WAREHOUSE_ARGS, "store", "--keyword", *_CLEANING_ARGS]),
    "build-mart": (build_mart, [*_WAREHOUSE_ARGS, "--strict", "--chinese-headers"]),
    "refresh": (refresh, [*_WAREHOUSE_ARGS, *_CLEANING_ARGS, "--chinese-headers"]),
    "export-orders": (
        export_orders,
        ["downloads", "output", "--label", *_CLEANING_ARGS, "--chinese-headers"],
    ),
    "import-table": (
        import_table,
        ["table", "warehouse", "store", *_DATABASE_ARGS, "--split"],
    ),
    "watch-settlements": (watch_settlements, ["downloads", "warehouse", "--once"]),
    "query": (query, ["name", "data_dir", "--set", "--csv"]),
    "list": (list_queries, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    parser = argparse.ArgumentParser(prog="ordermart")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermart").setLevel(logging.INFO)
    try:
        args.run(args)
    except OrderMartError as error:
        print(f"ordermart: {error}", file=sys.stderr)
        return 1
    return 0
