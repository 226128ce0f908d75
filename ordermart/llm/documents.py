"""Column expressions for document tables, which have at least ``doc_id`` and ``text`` columns.

Ids may be null or duplicated, so results are joined back on a composite key of id and text hash.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    translate,
    xxhash64,
)

from ordermart.llm.arrays import record

# Matches a word in lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, so results are independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_key() -> Column:
    """Build the composite ``key`` column, which is equal only for duplicate documents."""
    return record(doc_id=col("doc_id"), text_hash=xxhash64("text")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns in a ``row`` struct to avoid name clashes."""
    return docs.select(document_key(), struct("*").alias("row"))
