"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "score",
    "size",
    "draw",
    "fingerprint",
    "labels",
    "spans",
    "found",
    "copies",
    "target",
    "col",
    "id",
    "vector",
    "digest",
    "part",
    "_salt",
    "_position",
    "a.b`c",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, optional ``source`` and conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )


def generate_text(rng: Random, num_words: int, vocab_size: int = 3000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.findall("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
