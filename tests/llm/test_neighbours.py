"""Test the permutation index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ordermart.llm.neighbours import (
    EXHAUSTIVE,
    SearchEffort,
    InvertedFiles,
    build_index,
    estimate_effort_for_recall,
    search,
)
from ordermart.llm.queries import nearest_neighbours
from ordermart.sources.catalog import read_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows_of


def embeddings(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def compute_recall(neighbours_df, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, using every twentieth vector as a query."""
    true_pairs = set()
    for query_id in range(0, len(vectors), 20):
        ranked_ids = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        true_pairs.update(
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        )
    rows = neighbours_df.collect()
    assert len(rows) == len(true_pairs)
    assert all(
        math.isclose(row.score, vectors[row.query_id] @ vectors[row.vec_id])
        for row in rows
    )
    return len(true_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        true_pairs
    )


def test_recall_on_the_embeddings_table(spark, large_data):
    df = read_table(spark, large_data, "embeddings").orderBy("vec_id")
    vectors = np.array([row.embedding for row in df.collect()])
    assert compute_recall(nearest_neighbours(spark, large_data), vectors, 20) >= 0.9


def test_recall_with_multiple_shards_varying_norms_and_duplicates(
    many_partitions, monkeypatch
):
    monkeypatch.setattr("ordermart.llm.neighbours._BLOCK_QUERIES", 30)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[::3] = vectors[0]
    df = embeddings(many_partitions, enumerate(vectors.tolist()))
    index = build_index(df, pivots=128, prefix=16, shard_rows=400)
    queries = df.filter("vec_id % 20 = 0")
    effort = estimate_effort_for_recall(
        index, queries, 10, recall=0.97, sample_queries=40
    )
    shard_sizes = [size for _, size in index.vectors.groupBy("shard").count().collect()]
    assert len(shard_sizes) == 4 and max(shard_sizes) < 450 and effort.share < 0.5
    assert compute_recall(search(index, queries, 10, effort=effort), vectors, 10) >= 0.9
    assert (
        compute_recall(search(index, queries, 10, effort=EXHAUSTIVE), vectors, 10) == 1
    )


def test_search_on_clustered_vectors_probes_few_shards_and_returns_k_results(spark):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(40, 32))
    vectors = centroids[rng.integers(40, size=2000)] + 0.2 * rng.normal(size=(2000, 32))
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(df, pivots=64, prefix=8, shard_rows=100)
    queries = df.filter("vec_id % 20 = 0")
    effort = estimate_effort_for_recall(
        index, queries, 10, recall=0.97, sample_queries=40
    )
    assert effort.probes <= 4
    assert compute_recall(search(index, queries, 10, effort=effort), vectors, 10) >= 0.9
    assert (
        compute_recall(
            search(index, queries, 300, effort=SearchEffort(1, 0.1)), vectors, 300
        )
        == 1
    )


@pytest.mark.parametrize(
    ("pivots", "prefix"), [(12, 5), (20, 15), (100, 64), (300, 260)]
)
def test_inverted_files_compute_footrule_distance(pivots, prefix):
    rng = np.random.default_rng(6)
    pivot_ids = range(pivots)
    rankings = [rng.permutation(pivots)[:prefix].tolist() for _ in range(30)]
    posting_lists = {
        p: np.array(
            [n * prefix + r.index(p) for n, r in enumerate(rankings) if p in r], int
        )
        for p in pivot_ids
    }

    def get_rank(ranking: list[int], pivot: int) -> int:
        return ranking.index(pivot) if pivot in ranking else len(ranking)

    expected = [
        sum(abs(get_rank(rankings[0], p) - get_rank(r, p)) for p in pivot_ids)
        for r in rankings
    ]
    inverted_files = InvertedFiles(posting_lists, pivots, prefix, len(rankings))
    assert inverted_files.footrule_distances(rankings[0]).tolist() == expected


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0]),
        (3, [-1.0, 1.0]),
    ]
    df = embeddings(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, start=4)]
    )
    neighbours_df = search(build_index(df), df.filter("vec_id NOT IN (1, 2, 3)"), 20)
    assert_rows_equal(neighbours_df, [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)])


@pytest.mark.parametrize("empty", ["index", "queries"])
def test_empty_index_or_queries_return_no_rows(spark, empty):
    dfs = [embeddings(spark, []), embeddings(spark, [(1, [1.0])])]
    corpus, queries = dfs if empty == "index" else reversed(dfs)
    assert rows_of(search(build_index(corpus), queries, 5)) == []
