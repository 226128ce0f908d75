"""Test scalar column expressions. Malformed values are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from ordermart.functions.cells import parse_cell, strip_tabs
from ordermart.functions.paths import parse_download_time, relative_path, extract_shop
from ordermart.functions.quoting import literal, quote
from ordermart.functions.times import (
    truncate_to_hour,
    truncate_to_month,
    calendar_months_between,
    seconds_between,
)
from ordermart.functions.values import concat_key, net_amount, format_yes_no
from ordermart.schemas import FieldKind
from tests.support import make_df, rows_of

PARSE_CASES = {
    FieldKind.TIME: {
        "2024-09-03": datetime(2024, 9, 3),
        " 2024/9/3 8:05\t": datetime(2024, 9, 3, 8, 5),
        "2024-03-10 02:30:15": datetime(2024, 3, 10, 2, 30, 15),
        "2024-02-30 10:15:00": None,
        "2024-09-03 24:00": None,
        "2024-09-03T08:05": None,
        "2024-09-03\n": None,
        "0000-01-01": None,
        "31/10/2024": None,
        "2024": None,
    },
    FieldKind.COUNT: {
        "+3": 3,
        " -02\t": -2,
        "9" * 18: 10**18 - 1,
        "1" * 19: None,
        "1.0": None,
    },
    FieldKind.NUMBER: {
        "1.005": 1.005,
        "-7": -7.0,
        "1e3": None,
        ".5": None,
        "5.": None,
        "１": None,
    },
    FieldKind.MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00" + "4" * 50: Decimal("1.00"),
        "9" * 17 + ".994": Decimal("9" * 17 + ".99"),
        "9" * 17 + ".995": None,
        "1,299.00": None,
    },
}


def evaluate(spark, expression, texts):
    return dict(
        rows_of(make_df(spark, "text string", zip(texts)).select("text", expression))
    )


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_parse_cell_accepts_only_valid_formats(spark, kind):
    expected = {**PARSE_CASES[kind], None: None}
    assert evaluate(spark, parse_cell("text", kind), expected) == expected


def test_strict_parsing_rejects_malformed_cell_but_allows_null(spark):
    strict_expr = parse_cell("text", FieldKind.COUNT, strict=True)
    assert evaluate(spark, strict_expr, ["1", None]) == {"1": 1, None: None}
    with pytest.raises(PySparkException, match="Malformed count in text: x"):
        evaluate(spark, strict_expr, ["x"])


def test_strip_tabs_removes_all_tabs_and_preserves_spaces(spark):
    expected = {"\t0\t07\t": "007", " 7 ": " 7 ", None: None}
    assert evaluate(spark, strip_tabs("text"), expected) == expected


def test_download_time_is_parsed_from_characters_13_to_20(spark):
    expected = {
        "order_export02291200.xlsx.csv": datetime(2024, 2, 29, 12),
        "订单明细批量导出报表副本12312359.csv": datetime(2024, 12, 31, 23, 59),
        "order_export02301200.xlsx.csv": None,
        "order_export01012400.xlsx.csv": None,
        "order_export+1011200.xlsx.csv": None,
        "short.csv": None,
    }
    assert evaluate(spark, parse_download_time(2024, "text"), expected) == expected


def test_parse_download_time_accepts_year_expression(spark):
    year_expr = expr("IF(substring(text, 13, 2) = '12', 2022, 2023)")
    expected = {
        "order_export12310000": datetime(2022, 12, 31),
        "order_export02291200": None,
    }
    assert evaluate(spark, parse_download_time(year_expr, "text"), expected) == expected


def test_extract_shop_returns_second_path_segment(spark):
    expected = {"a/旗舰 店+1%": "旗舰 店+1%", "a/b/c": "b", "a": None, "": None}
    assert evaluate(spark, extract_shop("text"), expected) == expected


def test_relative_path_decodes_uris_with_any_scheme(spark):
    uris = [
        f"{prefix}/in/x%20y/a%20b+%25/c.csv"
        for prefix in ("file:", "file://", "hdfs://host:1")
    ]
    assert set(evaluate(spark, relative_path("text", 2), uris).values()) == {
        "a b+%/c.csv"
    }


def test_time_arithmetic_ignores_daylight_saving(spark):
    timestamps = [
        (datetime(2023, 12, 31, 2, 30), datetime(2024, 3, 10, 2, 30, 0, 500000))
    ]
    actual_df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", timestamps).select(
        truncate_to_hour("b"),
        truncate_to_month("b"),
        seconds_between("a", "b"),
        calendar_months_between("a", "b"),
    )
    assert rows_of(actual_df) == [
        (datetime(2024, 3, 10, 2), date(2024, 3, 1), 70 * 86400 + 0.5, 3)
    ]


def test_net_amount_treats_null_as_zero_and_can_be_negative(spark):
    rows = [(Decimal("0.30"), Decimal("0.10")), (None, Decimal("2.00")), (None, None)]
    actual_df = make_df(spark, "a decimal(19,2), b decimal(19,2)", rows).select(
        net_amount("a", "b")
    )
    assert actual_df.dtypes[0][1] == "decimal(20,2)"
    assert rows_of(actual_df) == [
        (Decimal("0.20"),),
        (Decimal("-2.00"),),
        (Decimal("0.00"),),
    ]


def test_concat_key_and_format_yes_no_propagate_null(spark):
    input_df = make_df(
        spark, "a string, b string", [("x", "x"), ("x", "y"), ("x", None)]
    )
    actual_df = input_df.select(concat_key("a", "b"), format_yes_no(expr("a = b")))
    assert rows_of(actual_df) == [("xx", "是"), ("xy", "否"), (None, None)]


def test_quoting_preserves_special_characters(spark):
    text = "it's \\n ${spark.app.name} \"\t\n%_"
    column_name = "a.b `c` d"
    actual_df = spark.range(1).selectExpr(f"{literal(text)} AS {quote(column_name)}")
    assert (actual_df.columns, rows_of(actual_df)) == ([column_name], [(text,)])
