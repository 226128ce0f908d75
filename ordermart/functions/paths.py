"""Extract the location, shop and download time from source file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    regexp_extract,
    substring_index,
    try_make_timestamp_ntz,
)

from ordermart.functions.quoting import literal, quote


def relative_path(uri: str, root_depth: int) -> Column:
    """Decode a percent-encoded file URI to a path, dropping the first ``root_depth`` segments."""
    prefix = literal(rf"^[^/]*(//[^/]*)?(/[^/]+){{{root_depth}}}/")
    # Escape plus signs, which url_decode would otherwise convert to spaces.
    return expr(
        f"url_decode(replace(regexp_replace({quote(uri)}, {prefix}, ''), '+', '%2B'))"
    )


def extract_directory(path: str) -> Column:
    """Return the parent directory, or an empty string if the path has no slash."""
    return regexp_extract(path, "(?s)^(.*)/", 1)


def extract_file_name(path: str) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def file_path() -> Column:
    """Build the file path from ``source_dir`` and ``source_file``."""
    return expr("concat_ws('/', nullif(source_dir, ''), source_file)")


def path_segment(directory: str, depth: int) -> Column:
    """Return the path segment at the 1-based ``depth``, or null if it is out of range."""
    return expr(f"try_element_at(split({quote(directory)}, '/'), {depth:d})")


def extract_shop(directory: str = "source_dir") -> Column:
    """Extract the shop from a ``<folder>/<shop>`` directory path."""
    return path_segment(directory, 2)


def parse_download_time(year: int | Column, file_name: str = "source_file") -> Column:
    """Parse characters 13 to 20 of a file name as ``MMddHHmm``, returning null if invalid.

    File names do not include the year. It is passed in rather than read from the system clock so
    that a December file loaded in January is not treated as more recent than newer files.
    """
    timestamp_digits = (
        f"regexp_substr(substring({quote(file_name)}, 13, 8), '[0-9]{{8}}')"
    )
    fields = (
        expr(f"int(substring({timestamp_digits}, {start}, 2))")
        for start in (1, 3, 5, 7)
    )
    return try_make_timestamp_ntz(lit(year), *fields, lit(0))
