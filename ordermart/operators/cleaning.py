"""Cleaning raw text rows and parsing them into typed rows.

The *data columns* are all columns except ``source_dir``, ``source_file`` and ``source_seq``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ordermart.errors import MissingColumnsError
from ordermart.functions.cells import parse_cell
from ordermart.functions.quoting import (
    literal,
    quote_literals,
    quote,
    quote_identifiers,
)
from ordermart.operators.running import BLOCK, running_last, with_block
from ordermart.schemas import (
    FAILED_FETCH,
    FILE_ORDER,
    MISSING_TOKENS,
    SOURCE_FILE,
    FieldKind,
)

# Number of row positions in a file that are forward-filled in one task.
BLOCK_ROWS = 10_000


def data_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding source metadata columns."""
    return [name for name in df.columns if name not in FILE_ORDER]


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise ``MissingColumnsError`` listing all of the ``columns`` that ``df`` lacks, if any."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the needed columns: {', '.join(missing)}"
        )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def nullify_tokens(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace data column values that exactly match one of ``tokens`` with null."""
    if not tokens:
        return df
    tokens_sql = quote_literals(tokens)
    return df.withColumns(
        {
            name: expr(f"IF({quote(name)} IN ({tokens_sql}), NULL, {quote(name)})")
            for name, data_type in df.dtypes
            if data_type == "string" and name not in FILE_ORDER
        }
    )


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose data columns are all null."""
    is_blank = " AND ".join(
        [*(f"{quote(name)} IS NULL" for name in data_columns(df)), "true"]
    )
    # Use explode instead of a filter: the optimizer would infer a constraint for every subset of
    # the columns rewritten upstream, which effectively hangs with 56 columns.
    non_blank = df.selectExpr(
        "*", f"explode(IF({is_blank}, NULL, array(true))) AS _filled"
    )
    return non_blank.drop("_filled")


def deduplicate_per_file(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Remove duplicate rows within each file, keeping the first occurrence.

    A DataFrame without ``source_seq`` is treated as one file. ``count_as`` names an extra column
    for each row's occurrence count. Duplicates are combined map-side, before the shuffle.
    """
    aggregates = [expr(f"count(*) AS {quote(count_as)}")] if count_as else []
    if "source_seq" in df.columns:
        aggregates.append(expr("min(source_seq) AS source_seq"))
    if not aggregates:
        return df.distinct()
    group_keys = [expr(quote(name)) for name in df.columns if name != "source_seq"]
    columns = [*df.columns, count_as] if count_as else df.columns
    return df.groupBy(*group_keys).agg(*aggregates).selectExpr(*map(quote, columns))


def clean_rows(
    df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS, block_rows: int | None = None
) -> DataFrame:
    """Replace missing-value tokens with null, drop blank rows and deduplicate within each file.

    With ``block_rows``, rows are partitioned directly into the blocks that ``forward_fill_marker``
    uses, identified by an extra column. This avoids shuffling them a second time there, at the cost
    of two more scans of ``df``.
    """
    non_blank = drop_blank_rows(nullify_tokens(df, tokens))
    return (
        _deduplicate_in_blocks(non_blank, block_rows)
        if block_rows
        else deduplicate_per_file(non_blank)
    )


def _block_number_sql(block_rows: int) -> str:
    return f"source_seq DIV {block_rows:d}"


def _deduplicate_in_blocks(df: DataFrame, block_rows: int) -> DataFrame:
    """Deduplicate text rows like ``deduplicate_per_file``, shuffling their data only by ``BLOCK``.

    Duplicates may fall in different blocks, so rows are compared by the SHA-256 digest of their
    text. An additional short hash accounts for nulls and column boundaries, and distinguishes rows
    that have the same position.
    """
    columns = data_columns(df)
    columns_sql = quote_identifiers(columns)
    null_flags = ", ".join(f"{quote(name)} IS NULL" for name in columns)
    hashed = df.selectExpr("*", f"xxhash64({columns_sql}, {null_flags}) AS _hash")
    row_key = [*FILE_ORDER, "_hash"]
    digest = f"unhex(sha2(concat_ws(chr(31), {columns_sql}), 256)) AS _digest"
    first_occurrences = deduplicate_per_file(hashed.selectExpr(*row_key, digest))
    duplicates = hashed.select(row_key).subtract(first_occurrences.select(row_key))

    # An anti-join would need a shuffle by position. Instead, sort a tombstone just before each
    # duplicate and keep only the data rows that come first for their row key.
    with_tombstones = union_by_name(
        [hashed, duplicates.selectExpr("*", "true AS _is_note")]
    )
    window = f"PARTITION BY {BLOCK} ORDER BY source_seq, _hash, _is_note NULLS LAST"
    is_first = (
        f"lag((source_seq, _hash)) OVER ({window}) IS DISTINCT FROM (source_seq, _hash)"
    )
    return (
        with_block(with_tombstones, SOURCE_FILE, _block_number_sql(block_rows))
        .selectExpr("*", f"{is_first} AS _is_first")
        .filter("_is_first AND _is_note IS NULL")
        .selectExpr(f"{BLOCK}.owner.*", "source_seq", *map(quote, columns), BLOCK)
    )


def nullify_marker(df: DataFrame, marker: str = FAILED_FETCH) -> DataFrame:
    """Replace the download tool's failed-fetch marker with null."""
    return nullify_tokens(df, [marker])


def forward_fill_marker(
    df: DataFrame, marker: str = FAILED_FETCH, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Replace each marker with the last preceding non-marker value in the same column and file.

    That value may be null, and a marker with no such value becomes null. Files are processed in
    blocks of ``block_rows``, or in the blocks assigned by ``clean_rows``, so a large file is spread
    across many tasks.
    """
    columns = data_columns(df.drop(BLOCK))
    marker_sql = literal(marker)
    # Swap markers and nulls for the scan, so that markers are skipped and nulls are forward-filled.
    swapped = {
        f"_above_{index}": f"IF({quote(name)} = {marker_sql}, NULL, coalesce({quote(name)}, {marker_sql}))"
        for index, name in enumerate(columns)
    }
    filled = running_last(
        df, SOURCE_FILE, ["source_seq"], swapped, block=_block_number_sql(block_rows)
    )
    restored = (
        f"nullif({alias}, {marker_sql}) AS {quote(name)}"
        for alias, name in zip(swapped, columns)
    )
    return filled.selectExpr(*FILE_ORDER, *restored)


def parse_columns(
    df: DataFrame, kinds: Mapping[str, FieldKind], strict: bool = False
) -> DataFrame:
    """Parse each string column in ``kinds`` according to its ``FieldKind``; see ``parse_cell``."""
    typed = {name: kind for name, kind in kinds.items() if kind is not FieldKind.TEXT}
    return df.withColumns(
        {name: parse_cell(name, kind, strict) for name, kind in typed.items()}
    )


def parse_and_report(df: DataFrame, kinds: Mapping[str, FieldKind]) -> DataFrame:
    """Apply ``parse_columns`` and list each row's parse errors in a ``malformed`` column.

    Each entry has ``column_name``, ``problem`` (the expected type) and ``cell`` (the raw value).
    """
    typed = [name for name, kind in kinds.items() if kind is not FieldKind.TEXT]
    errors_sql = ", ".join(
        f"IF({quote(name)} IS NULL AND _text.{quote(name)} IS NOT NULL, named_struct("
        f"'column_name', {literal(name)}, 'problem', '{kinds[name].name.lower()}', "
        f"'cell', _text.{quote(name)}), NULL)"
        for name in typed
    )
    parsed = parse_columns(
        df.withColumn("_text", expr(f"struct({quote_identifiers(typed)})")), kinds
    )
    return parsed.withColumn(
        "malformed", expr(f"array_compact(array({errors_sql}))")
    ).drop("_text")
