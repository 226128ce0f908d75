"""Test source mixing against an iterative reference implementation of budget allocation."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from ordermart.llm.mixing import mix_sources, repeat_rows
from ordermart.llm.queries import mix_report
from tests.llm.support import documents
from tests.support import assert_rows_equal, make_df, rows_of

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_allocation(sizes: dict, budget: float, max_copies: int) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        scale = (budget - sum(targets.values())) / sum(weights.values())
        capped = [
            name
            for name, weight in weights.items()
            if scale * weight > max_copies * sizes[name]
        ]
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped:
            targets[name] = max_copies * sizes[name]
            del weights[name]


def test_mix_approximates_source_targets_deterministically(
    spark, many_partitions, tmp_path
):
    rng = Random(10)
    sources = ["hot"] * 8 + ["B", "B", "a", "a", "a", "～", "𠀀", "", None, None]
    rows = [
        (n, "w\x0b\xa0 " * rng.randrange(60), rng.choice(sources)) for n in range(900)
    ]
    rows += [
        (900, None, "blank"),
        (901, "", "blank"),
        (902, "w " * 9000, "a"),
        (None, "w", "B"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    doc_sources = {doc_id: source for doc_id, _, source in rows}
    doc_sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    source_sizes = Counter()
    for doc_id, source in doc_sources.items():
        source_sizes[source] += doc_sizes[doc_id]
    targets = compute_expected_allocation(source_sizes, 1.5 * source_sizes.total(), 2)

    report_rows = mix_report(spark, str(tmp_path)).collect()
    rows_by_source = defaultdict(list)
    for row in report_rows:
        source = doc_sources[row.doc_id]
        rows_by_source[source].append(row)
        assert (row.size, row.source_size) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
        )
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
    for source, source_rows in rows_by_source.items():
        deviation = abs(sum(row.taken for row in source_rows) - targets[source])
        assert deviation <= max(row.size for row in source_rows) / 2
    assert len(report_rows) == len(rows)
    assert_rows_equal(mix_report(many_partitions, str(tmp_path)), report_rows)


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs = spark.range(20_000).selectExpr("id", "'s' AS source", "id % 2 AS liked")
    weights = make_df(spark, WEIGHTS_SCHEMA, [("s", 1.0)])
    mix_df = mix_sources(docs, weights, lit(1), col("id"), col("liked"), budget=1.4)
    copies = dict(mix_df.groupBy("row.liked").agg(F.sum("copies")).collect())
    assert sum(copies.values()) == 28_000
    assert copies == pytest.approx({0: 12_000, 1: 16_000}, abs=150)


def test_handles_max_copies_missing_weights_and_duplicate_rows(spark):
    docs = documents(
        spark, [(1, "x", "a"), (1, "x", "a"), (2, "y", "b"), (3, "z", "c")]
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("a", 1.0), ("a", 2.0), ("b", None), ("unused", 5.0)]
    )
    mix_df = mix_sources(
        docs, weights, length("text"), col("doc_id"), budget=9.0, max_copies=2
    )
    expected = [(1, 4, 2), (1, 4, 2), (2, 0, 0), (3, 0, 0)]
    assert_rows_equal(mix_df.select("row.doc_id", "target", "copies"), expected)
    repeated_df = repeat_rows(mix_df, "copies")
    assert repeated_df.columns == docs.columns
    assert_rows_equal(repeated_df.select("doc_id", "copies"), [(1, 1), (1, 2)] * 2)


@pytest.mark.parametrize("shared_id", [0, None])
def test_rows_sharing_a_skewed_id_are_sampled_individually(many_partitions, shared_id):
    rows = [(n, "own", "s") for n in range(1, 401)]
    rows += [(shared_id, f"copy {n % 2}", "s") for n in range(200)]
    weights = make_df(many_partitions, WEIGHTS_SCHEMA, [("s", 1.0)])

    def collect_mix(docs) -> list[tuple]:
        mix_df = mix_sources(docs, weights, lit(1), col("doc_id"), budget=0.5)
        return rows_of(mix_df, "row.doc_id", "row.text", "copies")

    baseline = collect_mix(documents(many_partitions, rows))
    assert (len(baseline), sum(copies for *_, copies in baseline)) == (600, 300)
    assert 70 < sum(copies for _, text, copies in baseline if text != "own") < 130
    assert_rows_equal(
        collect_mix(documents(many_partitions, rows[::-1]).repartition(3)), baseline
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows_of(mix_report(spark, str(tmp_path))) == []
