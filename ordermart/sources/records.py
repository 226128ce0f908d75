"""Parse and number CSV records across file splits.

Buyer messages contain line breaks. Spark's CSV source needs ``multiLine`` for those, which reads
even the largest file in a single task, rewrites line endings inside cells and does not number the
records. Instead, all files are read as text lines in parallel splits, and window functions
reassemble the lines into records. Spark's own CSV parser then parses the cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ordermart.functions.quoting import literal
from ordermart.operators.joins import matching, anti_join
from ordermart.operators.latest import first_per_key
from ordermart.session import temporary_settings
from ordermart.sources.filesystem import escape_glob
from ordermart.workspace import stage

# A quote opens a quoted cell only at the start of the cell; elsewhere, as in 12" wide, it is literal.
# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^,]*+'
_UNCLOSED_QUOTE_PATTERN = literal(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z')
_HAS_CONTENT = r"line NOT IN ('', '\r')"

_FILE_SPLIT_KEY = ("uri", "file_size", "split")

# Spark's parser needs a fixed number of columns, so records are parsed in chunks of this many cells.
_PARSER_COLUMNS = 64
# Quotes are escaped by doubling. Disable escaping of the escape character, which by default drops NULs.
_PARSER_OPTIONS = r"""map('escape', '"', 'charToEscapeQuoteEscaping', '\uFFFF')"""

# Without these settings, Spark supports only a few charsets and fails on malformed bytes.
_ANY_CHARSET = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}


def scan_lines(
    spark: SparkSession, paths: Sequence[str], options: Mapping[str, str]
) -> DataFrame:
    """Return the undecoded lines of the files at ``paths``. Files are listed once, by this call."""
    return spark.read.options(**options).text(
        list(map(escape_glob, paths)), lineSep="\n"
    )


def read_records(lines: DataFrame, encoding: str = "utf-8") -> DataFrame:
    """Parse ``scan_lines`` output into one row per record, with its file ``uri`` and ``cells`` array.

    ``record_no`` and ``line_no`` (the record's first line) start at 1 in each file. Empty lines are
    skipped. A quoted cell still open at end of file is closed there, and the record is flagged as
    ``cut_off``. The encoding must use ASCII line feeds, as UTF-8 and GBK do. Malformed bytes and
    the non-character U+FFFF are replaced with U+FFFD, and a byte-order mark is skipped.
    """
    return _assemble_records(_decode_lines(lines, encoding))


def read_nth_record(
    lines: DataFrame, record_no: int, encoding: str = "utf-8"
) -> DataFrame:
    """Return one record near the start of each file, exactly as ``read_records`` would.

    Only the first lines of a file are shuffled, unless the record does not end within them.
    """
    lines = _decode_lines(lines, encoding)
    is_target = col("record_no") == record_no
    first_lines = stage(
        first_per_key(lines.filter("split = 0"), ["uri"], ["place"], limit=record_no)
    )
    resolved = _assemble_records(first_lines).filter(is_target & ~col("cut_off"))
    unresolved = stage(
        anti_join(first_lines.select("uri").distinct(), resolved, ["uri"])
    )
    if unresolved.isEmpty():
        return resolved
    return resolved.unionByName(
        _assemble_records(matching(lines, unresolved, ["uri"])).filter(is_target)
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    numbered_lines = stage(_number_lines(lines))
    single_line_records = numbered_lines.filter("whole").selectExpr(
        "uri", "record_no", "line_no", "cut_off", "text AS record"
    )
    # Only multiline records need another shuffle.
    multiline_records = (
        numbered_lines.filter("NOT whole")
        .groupBy("uri", "record_no")
        .agg(
            expr("min(line_no) AS line_no"),
            expr("bool_or(cut_off) AS cut_off"),
            expr(
                "array_join(sort_array(collect_list((line_no, text))).text, '') AS record"
            ),
        )
    )
    return _with_cells(single_line_records.unionByName(multiline_records))


def _decode_lines(lines: DataFrame, encoding: str) -> DataFrame:
    if "\n".encode(encoding) != b"\n":
        raise ValueError(f"Files in {encoding} cannot be split at line feeds")
    is_utf8 = encoding.lower() in ("utf-8", "utf8")
    text = (
        "make_valid_utf8(value)"
        if is_utf8
        else f"decode(binary(value), {literal(encoding)})"
    )
    with temporary_settings(lines.sparkSession, {} if is_utf8 else _ANY_CHARSET):
        return lines.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_size",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "octet_length(value) + 1L AS bytes",
            f"{text} AS line",
        )


def _with_cells(records: DataFrame) -> DataFrame:
    """Replace ``record`` with its parsed ``cells`` array. All quotes must already be closed."""
    quoted_pattern = literal(f'"(?<![^,]"){_QUOTED_TEXT_PATTERN}"')
    masked_record = f"""IF(contains(record, '"'), regexp_replace(record, {quoted_pattern}, '"'), record)"""
    cell_count = "octet_length(outline) - octet_length(replace(outline, ',')) + 1"
    is_malformed = """contains(outline, '"') AND outline RLIKE '"(?<![^,]")[^,]'"""
    normalized = f"IF({is_malformed}, {_move_closing_quotes_to_end('record')}, record)"
    padded = f"{normalized} || repeat(',', pmod(-width, {_PARSER_COLUMNS}))"

    chunk_pattern = literal(
        f",({_CELL_PATTERN}(?:,{_CELL_PATTERN}){{{_PARSER_COLUMNS - 1}}})"
    )
    chunks = f"IF(width <= {_PARSER_COLUMNS}, array(text), regexp_extract_all(',' || text, {chunk_pattern}))"
    schema = ", ".join(f"c{index} string" for index in range(_PARSER_COLUMNS))
    parsed = f"transform({chunks}, portion -> from_csv(portion, '{schema}', {_PARSER_OPTIONS}))"
    fields = ", ".join(f"row.c{index}" for index in range(_PARSER_COLUMNS))
    values = f"slice(flatten(transform({parsed}, row -> array({fields}))), 1, width)"
    cells = f"transform({values}, cell -> coalesce(cell, ''))"
    # The parser treats U+FFFF as end of input.
    sanitized = (
        r"IF(contains(record, '\uFFFF'), replace(record, '\uFFFF', '\uFFFD'), record)"
    )
    return (
        records.withColumn("record", expr(sanitized))
        .selectExpr("*", f"{masked_record} AS outline")
        .selectExpr("*", f"{cell_count} AS width")
        .selectExpr("*", f"{padded} AS text")
        # Use a generator to block pushdown of later cell filters, which would parse the record again.
        .selectExpr(
            "* EXCEPT (record, outline, width, text)",
            f"explode(array({cells})) AS cells",
        )
    )


def _move_closing_quotes_to_end(record: str) -> str:
    """Build SQL that rewrites cells like ``"a"b`` as ``"ab"``, matching how spreadsheets read them."""
    cells = f"regexp_extract_all(',' || {record}, {literal(f',({_CELL_PATTERN})')})"
    quoted_pattern = literal(rf'(?s)\A("{_QUOTED_TEXT_PATTERN})"(.*)')
    prefix, suffix = (
        f"regexp_extract(cell, {quoted_pattern}, {group})" for group in (1, 2)
    )
    requoted = f"""concat({prefix}, replace({suffix}, '"', '""'), '"')"""
    return f"""array_join(transform({cells}, cell -> IF(cell LIKE '"%', {requoted}, cell)), ',')"""


def _number_lines(lines: DataFrame) -> DataFrame:
    """Assign line and record numbers, and compute the ``text`` each line adds to its record.

    ``whole`` flags lines that are a complete record.

    Whether a line starts inside a quoted cell depends on all preceding lines. Each line, and then
    each split, is therefore reduced to a state transition, ``ends``: the end state (0 outside
    quotes, 1 inside) for each possible start state. Composing the transitions of a file's splits
    gives the start state of each split.
    """
    split_key = ", ".join(_FILE_SPLIT_KEY)
    lines = _with_start_states(_with_end_states(lines), split_key, "place")
    split_stats = lines.groupBy(*_FILE_SPLIT_KEY).agg(
        expr(f"max_by({_for_both_quote_states('ends[starts[{}]]')}, place) AS ends"),
        expr(
            f"{_for_both_quote_states(f'count_if(starts[{{}}] = 0 AND {_HAS_CONTENT})')} AS records"
        ),
        expr("count(*) AS lines"),
        expr("sum(bytes) AS bytes"),
    )
    preceding_window = _preceding_window_sql("uri", "split")
    split_offsets = _with_start_states(split_stats, "uri", "split").selectExpr(
        *_FILE_SPLIT_KEY,
        "starts[0] AS entry",
        f"coalesce(sum(records[starts[0]]) {preceding_window}, 0) AS records_before",
        f"coalesce(sum(lines) {preceding_window}, 0) AS lines_before",
        f"coalesce(sum(bytes) {preceding_window}, 0) AS bytes_before",
        "sum(lines) OVER (PARTITION BY uri) AS last_line_no",
    )
    running_window = (
        f"OVER (PARTITION BY {split_key} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    # The summed line bytes can be less than the file size only by a byte-order mark, and greater
    # only by a missing final line feed.
    text = r"""CASE WHEN cut_off THEN concat(line, IF(bytes_left IN (0, 3), '\n', ''), '"')
                    WHEN ends[state] = 1 THEN line || '\n'
                    WHEN endswith(line, '\r') THEN left(line, length(line) - 1)
                    ELSE line END"""
    return (
        lines.join(split_offsets, list(_FILE_SPLIT_KEY))
        .selectExpr("*", "starts[entry] AS state")
        .selectExpr(
            "*",
            f"records_before + count_if(state = 0 AND {_HAS_CONTENT}) {running_window} AS record_no",
            f"lines_before + count(*) {running_window} AS line_no",
            f"file_size - bytes_before - sum(bytes) {running_window} AS bytes_left",
        )
        .filter(f"state = 1 OR {_HAS_CONTENT}")
        .selectExpr("*", "ends[state] = 1 AND line_no = last_line_no AS cut_off")
        .selectExpr(
            "uri",
            "record_no",
            "line_no",
            "cut_off",
            "state = 0 AND ends[0] = 0 AS whole",
            f"{text} AS text",
        )
    )


def _for_both_quote_states(template: str) -> str:
    return f"array({template.format(0)}, {template.format(1)})"


def _preceding_window_sql(partition_by: str, order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"


def _with_end_states(lines: DataFrame) -> DataFrame:
    from_unquoted = f"int(line RLIKE {_UNCLOSED_QUOTE_PATTERN})"
    from_quoted = f"""int('"' || line RLIKE {_UNCLOSED_QUOTE_PATTERN})"""
    end_states = f"""IF(contains(line, '"'), array({from_unquoted}, {from_quoted}), array(0, 1))"""
    return lines.selectExpr("*", f"{end_states} AS ends")


def _with_start_states(df: DataFrame, partition_by: str, order_by: str) -> DataFrame:
    """Add ``starts``: the quote state before each row, for both initial states of its partition.

    A row (a line or split) preserves the state, toggles it, or resets it to a constant. The start
    state is therefore the value of the last reset, toggled once for each toggling row since.
    """
    preceding_window = _preceding_window_sql(partition_by, order_by)
    last_reset = (
        f"last(IF(ends[0] = ends[1], ends[0] + flips, NULL), true) {preceding_window}"
    )
    return (
        df.selectExpr("*", f"count_if(ends[0] > ends[1]) {preceding_window} AS flips")
        .selectExpr("*", f"{last_reset} AS settled")
        .selectExpr(
            "*",
            _for_both_quote_states("int((nvl(settled, {}) + flips) % 2)")
            + " AS starts",
        )
        .drop("flips", "settled")
    )
