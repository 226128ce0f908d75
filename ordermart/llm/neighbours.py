"""Approximate maximum inner product search (MIPS) using a permutation index.

Each vector is represented by its nearest *pivots* in order and added to one posting list per pivot
(Amato and Savino, 2008). A query reads the posting lists of its own nearest pivots, ranks vectors
by Spearman's footrule distance between the two permutations, and reranks the top candidates by
exact inner product.

Vectors are clustered by nearest pivot and split into evenly sized shards, so a skewed pivot spans
many shards and task memory stays bounded. Queries are grouped into blocks and probe the shards of
their nearest pivots. The probe count and the fraction of each shard to rerank are not fixed:
``estimate_effort_for_recall`` tunes them to the data against a brute-force search.

Rows with a null id are ignored, as are vectors that are null, all zero, or contain a null or
non-finite component. Duplicate ids keep their lexicographically smallest vector. Shorter vectors
are zero-padded.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    from_json,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from ordermart.llm.sampling import bounded_sample
from ordermart.operators.joins import matching, anti_join, salted_lookup
from ordermart.operators.latest import first_per_key
from ordermart.workspace import stage

_BLOCK_QUERIES = 8192
_BATCH_ROWS = 1024
_POSTINGS_SCHEMA = "shard long, pivot int, entries array<int>"
_RESULT_SCHEMA = "query_id long, vec_id long, score double, probes long, share double"


class SearchEffort(NamedTuple):
    """The number of pivots to probe (``probes``) and fraction of a shard to rerank (``share``)."""

    probes: int
    share: float


EXHAUSTIVE = SearchEffort(probes=2**31, share=1.0)


@dataclass(frozen=True)
class PermutationIndex:
    """Staged tables ``vectors (shard, id, vector, lead)`` and ``postings (shard, pivot, entries)``.

    Each entry is encoded as ``position * prefix + pivot rank``, where the position is the vector's
    index in its shard, ordered by id. ``lead`` is the vector's nearest pivot. ``homes`` maps each
    pivot to the first and last shard of the vectors nearest to it, or None if there are none.
    """

    pivots: np.ndarray
    prefix: int
    homes: list[tuple[int, int] | None]
    vectors: DataFrame
    postings: DataFrame


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return valid ``(id, vector)`` rows, deduplicated by id. Only duplicates are shuffled."""
    rows = embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS vector").dropna(
        subset="id"
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid = rows.filter(is_finite & exists("vector", lambda value: value != 0))
    duplicate_ids = stage(rows.groupBy("id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return valid
    deduplicated = (
        matching(valid, duplicate_ids, ["id"])
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    return anti_join(valid, duplicate_ids, ["id"]).unionByName(deduplicated)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncated or zero-padded to ``width`` columns."""
    padded = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return np.asarray(pc.list_flatten(padded).fill_null(0), np.float64).reshape(
        -1, width
    )


def _select_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select unit-length pivots by farthest-first traversal, which avoids redundant pivots."""
    sample = sample / np.abs(sample).max(axis=1, keepdims=True)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(num_pivots, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(max_similarity, sample @ sample[selected[-1]])
    return sample[selected]


def _pivot_permutation(pivots: np.ndarray, prefix: int) -> Column:
    """Return the indices of the ``prefix`` pivots nearest to ``vector``, nearest first."""

    def nearest_pivots(vectors: pa.Array) -> pa.Array:
        nearest = np.zeros((len(vectors), prefix), np.int32)
        for offset in range(0, len(vectors), _BATCH_ROWS):
            batch = slice(offset, offset + _BATCH_ROWS)
            distances = -_to_matrix(vectors[batch], pivots.shape[1]) @ pivots.T
            top_pivots = np.argpartition(distances, prefix - 1, axis=1)[:, :prefix]
            order = np.take_along_axis(distances, top_pivots, axis=1).argsort(axis=1)
            nearest[batch] = np.take_along_axis(top_pivots, order, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * prefix, nearest.ravel()
        )

    return arrow_udf(nearest_pivots, "array<int>")("vector")


def _matrix_literal(rows: list) -> Column:
    return from_json(lit(json.dumps(rows)), "array<array<long>>")


def _build_postings(shard: pa.Table, prefix: int) -> pa.Table:
    """Build one shard's posting lists from the ``permutation`` of each of its vectors."""
    entry_pivots = pc.list_flatten(shard.sort_by("id")["permutation"]).to_numpy()
    pivots, sizes = np.unique(entry_pivots, return_counts=True)
    entries = entry_pivots.argsort(kind="stable").astype(np.int32)
    posting_lists = pa.ListArray.from_arrays(np.append(0, sizes.cumsum()), entries)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(pivots)),
            "pivot": pivots,
            "entries": posting_lists,
        }
    )


def build_index(
    embeddings: DataFrame,
    pivots: int = 1024,
    prefix: int = 64,
    sample_rows: int = 4096,
    shard_rows: int = 8192,
) -> PermutationIndex:
    """Index every valid row of ``embeddings (vec_id, embedding)`` under ``prefix`` pivots.

    The pivots are selected from a sample of at most ``sample_rows`` vectors.
    """
    vectors = _select_valid_vectors(embeddings)
    row_count, width = vectors.agg(count("*"), F.max(F.size("vector"))).first()
    sample = bounded_sample(vectors, xxhash64("id"), sample_rows, row_count).toArrow()
    pivot_vectors = _select_pivots(_to_matrix(sample["vector"], width or 1), pivots)
    prefix, num_shards = (
        min(prefix, len(pivot_vectors)),
        math.ceil(row_count / shard_rows) or 1,
    )
    vectors = stage(
        vectors.withColumn(
            "permutation", _pivot_permutation(pivot_vectors, prefix)
        ).withColumn("lead", col("permutation")[0])
    )

    # Give each pivot a contiguous position range and hash vectors into their nearest pivot's range.
    counts_by_pivot = dict(vectors.groupBy("lead").count().collect())
    sizes = [counts_by_pivot.get(pivot, 0) for pivot in range(len(pivot_vectors))]
    pivot_ranges = list(zip(accumulate(sizes, initial=0), sizes))
    shard_size = math.ceil(row_count / num_shards)
    shard_ranges = [
        (start // shard_size, (start + n - 1) // shard_size) if n else None
        for start, n in pivot_ranges
    ]
    pivot_range = _matrix_literal(pivot_ranges)[col("lead")]
    position = pivot_range[0] + pmod(xxhash64("id"), pivot_range[1])
    vectors = vectors.withColumn("shard", floor(position / shard_size))

    postings = (
        vectors.select("shard", "id", "permutation")
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _build_postings(shard, prefix), _POSTINGS_SCHEMA)
    )
    return PermutationIndex(
        pivot_vectors,
        prefix,
        shard_ranges,
        vectors.drop("permutation"),
        stage(postings),
    )


class InvertedFiles:
    """The posting lists of a shard of ``size`` vectors, as a dense pivot-by-vector weight matrix.

    Each weight is the small integer ``prefix - rank``, or 0 if the pivot is not in the vector's
    prefix. This lets a query sum whole rows instead of scatter-adding individual entries.
    """

    def __init__(
        self, entries: Mapping[int, np.ndarray], pivots: int, prefix: int, size: int
    ):
        self._disjoint = prefix * (prefix + 1)
        self._files = np.zeros((pivots, size), np.min_scalar_type(prefix))
        self._own = (
            np.arange(prefix, 0, -1)
            .astype(self._files.dtype)[:, None]
            .repeat(size, axis=1)
        )
        for pivot, posting_list in entries.items():
            positions, ranks = np.divmod(posting_list, prefix)
            self._files[pivot, positions] = prefix - ranks

    def footrule_distances(self, permutation: Sequence[int]) -> np.ndarray:
        """Return the footrule distance from each vector to the query's pivot permutation.

        Pivots missing from a prefix are ranked just past its end. Each vector starts at the
        distance between two disjoint prefixes, and each shared pivot's contribution is subtracted.
        """
        overlap = self._files.take(permutation[: len(self._own)], axis=0)
        np.minimum(overlap, self._own, out=overlap)
        return self._disjoint - 2 * overlap.sum(
            axis=0, dtype=np.min_scalar_type(self._disjoint)
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    candidates = np.flatnonzero(scores >= threshold)
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _search_shard(
    k: int,
    share: float,
    pivots: int,
    width: int,
    prefix: int,
    postings: pa.Table,
    rows: pa.Table,
) -> pa.Table:
    """Return a shard's top ``k`` for each query in a block. Query rows have a non-null permutation.

    The ``probes`` and ``share`` columns hold the minimum effort needed to find each result.
    """
    is_query = pc.is_valid(rows["permutation"])
    queries = rows.filter(is_query)
    indexed_rows = rows.filter(pc.invert(is_query)).sort_by("id")
    ids = indexed_rows["id"].to_numpy()
    vectors = _to_matrix(indexed_rows["vector"], width)
    entries = (posting_list.values.to_numpy() for posting_list in postings["entries"])
    entries_by_pivot = dict(zip(postings["pivot"].to_pylist(), entries))
    inverted_files = InvertedFiles(entries_by_pivot, pivots, prefix, len(ids))
    # Rerank at least k + 1 candidates, since one may be the query's own row.
    rerank_count = min(len(ids), max(k + 1, math.ceil(share * len(ids))))
    shard_pivots = set(indexed_rows["lead"].to_pylist())

    results = [(ids[:0], ids[:0], np.zeros(0), ids[:0], np.zeros(0))]
    query_columns = (
        queries["id"].to_numpy(),
        _to_matrix(queries["vector"], width),
        queries["permutation"],
    )
    for query_id, vector, arrow_permutation in (
        zip(*query_columns) if rerank_count else ()
    ):
        permutation = arrow_permutation.values.to_numpy().tolist()
        distances = inverted_files.footrule_distances(permutation)
        distance_counts = np.bincount(distances)
        cumulative_counts = distance_counts.cumsum()
        candidates = np.flatnonzero(
            (distances <= cumulative_counts.searchsorted(rerank_count))
            & (ids != query_id)
        )
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), vector)
        top_k = _top_k_indices(scores, k)
        selected = candidates[top_k]
        ones = np.ones(len(top_k), np.int64)
        probes = next(
            (
                n
                for n, pivot in enumerate(permutation, start=1)
                if pivot in shard_pivots
            ),
            0,
        )
        shares = (cumulative_counts - distance_counts + 1)[distances[selected]] / len(
            ids
        )
        results.append(
            (query_id * ones, ids[selected], scores[top_k], probes * ones, shares)
        )
    columns = [np.concatenate(parts) for parts in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "score", "probes", "share"])


def _search(
    index: PermutationIndex, queries: DataFrame, k: int, effort: SearchEffort
) -> DataFrame:
    probes = min(effort.probes, len(index.pivots))
    permutation = _pivot_permutation(index.pivots, max(index.prefix, probes))
    queries = stage(queries.withColumn("permutation", permutation))

    def get_shards(pivot: Column) -> Column:
        shard_range = _matrix_literal(index.homes)[pivot]
        return coalesce(sequence(shard_range[0], shard_range[1]), array())

    probed_shards = array_distinct(
        flatten(transform(F.slice("permutation", 1, probes), get_shards))
    )
    shard_queries = queries.withColumn("shard", explode(probed_shards))
    # Replicate each shard once per block of queries that probe it. Unprobed shards are skipped.
    num_blocks = ceil(count("*") / _BLOCK_QUERIES).alias("blocks")
    block_counts = stage(shard_queries.groupBy("shard").agg(num_blocks))
    query_rows = (
        salted_lookup(shard_queries, block_counts, ["shard"], "id")
        .withColumn("block", pmod(F.hash("id"), "blocks"))
        .drop("blocks")
    )
    block_ids = expr("explode(sequence(0L, blocks - 1))")
    indexed_rows, postings = (
        table.join(block_counts, "shard").withColumn("block", block_ids).drop("blocks")
        for table in (index.vectors, index.postings)
    )
    rows = indexed_rows.unionByName(query_rows, allowMissingColumns=True)
    search_shard = partial(
        _search_shard, k, effort.share, *index.pivots.shape, index.prefix
    )
    shard_results = (
        postings.groupBy("shard", "block")
        .cogroup(rows.groupBy("shard", "block"))
        .applyInArrow(
            lambda posting_lists, vectors: search_shard(posting_lists, vectors),
            _RESULT_SCHEMA,
        )
    )
    return first_per_key(
        shard_results, ["query_id"], ["score DESC", "vec_id"], k, position_as="rank"
    )


def estimate_effort_for_recall(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 200,
) -> SearchEffort:
    """Estimate the search effort needed to reach the target ``recall``.

    Runs a brute-force search for at most ``sample_queries`` queries to measure the effort each
    true neighbour requires. A quarter of the allowed misses is allocated to unprobed shards.
    """
    sample = bounded_sample(
        _select_valid_vectors(queries), xxhash64("id", lit(1)), sample_queries
    )
    required_efforts = (
        _search(index, sample, k, EXHAUSTIVE).select("probes", "share").toArrow()
    )
    if not len(required_efforts):
        return EXHAUSTIVE
    probes, shares = (column.to_numpy() for column in required_efforts.columns)
    num_probes = np.quantile(probes, 1 - (1 - recall) / 4, method="higher")
    share = np.quantile(
        np.where(probes <= num_probes, shares, 1), recall, method="higher"
    )
    return SearchEffort(int(num_probes), float(share))


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    effort: SearchEffort | None = None,
) -> DataFrame:
    """Find the ``k`` nearest indexed rows for each row of ``queries (vec_id, embedding)``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner
    product. Ties are broken by smallest id, and a query never matches its own id. If ``effort`` is
    omitted, it is estimated for the target ``recall``; pass ``EXHAUSTIVE`` for an exact search.
    Queries with fewer than ``k`` results fall back to an exact search.
    """
    queries = stage(queries.select("vec_id", "embedding"))
    effort = effort or estimate_effort_for_recall(index, queries, k, recall)
    valid_queries = _select_valid_vectors(queries)
    results = stage(_search(index, valid_queries, k, effort))
    complete_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = valid_queries.join(complete_ids.toDF("id"), "id", "left_anti")
    if effort != EXHAUSTIVE and not incomplete_queries.isEmpty():
        results = results.join(complete_ids, "query_id").unionByName(
            _search(index, incomplete_queries, k, EXHAUSTIVE)
        )
    return results.select("query_id", "rank", "vec_id", "score")
