"""Packing of string columns to reduce shuffle size.

Spark uses eight bytes plus padding for every column of a shuffled row. With many short strings,
this overhead exceeds the data itself and compresses poorly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermart.functions.quoting import quote, quote_identifiers

_SEPARATOR, _NULL = "chr(31)", "chr(30)"


def pack_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate string ``columns`` into ``_joined``. Distinct rows stay distinct when packed.

    Rows that would not round-trip, because a value contains the separator, the null marker or
    invalid UTF-8, use the array column ``_listed`` instead.
    """
    column_list = quote_identifiers(columns)
    encoded_values = ", ".join(f"coalesce({quote(name)}, {_NULL})" for name in columns)
    has_reserved_char = f"contains(_text, {_SEPARATOR}) OR contains(_text, {_NULL})"
    return (
        df.selectExpr("*", f"concat_ws(' ', {column_list}) AS _text")
        .selectExpr(
            "*", f"is_valid_utf8(_text) AND NOT ({has_reserved_char}) AS _plain"
        )
        .selectExpr(
            *(quote(name) for name in df.columns if name not in columns),
            f"IF(_plain, concat_ws({_SEPARATOR}, {encoded_values}), NULL) AS _joined",
            f"IF(_plain, NULL, array({column_list})) AS _listed",
        )
    )


def unpack_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the ``columns`` packed by ``pack_cells``, placing them after the other columns."""
    column_exprs = (
        f"IF(_listed IS NULL AND _cells[{index}] = {_NULL}, NULL, _cells[{index}]) AS {quote(name)}"
        for index, name in enumerate(columns)
    )
    split_df = df.selectExpr(
        "*", f"coalesce(_listed, split(_joined, {_SEPARATOR})) AS _cells"
    )
    return split_df.selectExpr("*", *column_exprs).drop("_joined", "_listed", "_cells")
