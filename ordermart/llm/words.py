"""Executor-side tokenization and UDF helpers for text operators that need hashing or a codec.

Texts are passed to Python in Arrow batches as UTF-8 bytes. Memory use scales with the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from ordermart.llm.documents import null_to_empty

_WORD_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Split text into the words matched by ``documents.WORD_PATTERN``, with A to Z lowercased."""
    return text.translate(_WORD_TRANSLATION_TABLE).lower().split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def apply_text_udf(
    text: Column | str, func: Callable[[bytes], object], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to each full text in an Arrow UDF. Nulls are passed as empty bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], return_type)

    return arrow_udf(apply, from_arrow_type(return_type))(
        null_to_empty(text).cast("binary")
    )
