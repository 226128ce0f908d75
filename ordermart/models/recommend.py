"""Item recommendations for affiliates using collaborative filtering.

Implicit matrix factorisation (Hu, Koren and Volinsky, 2008) learns a vector of latent *factors* for
each affiliate and item from all deals. An item's score for an affiliate is their dot product.

Items are sorted by descending vector norm and split into blocks (``page``). Scoring the first page
gives each affiliate a threshold (``bar``): their k-th best score so far. A dot product cannot
exceed the product of the two norms, so later items whose norm is too small to reach the threshold
are pruned. The result is identical to scoring every item.

The affiliates to score against a page are hashed into buckets (``circle``), and each task
multiplies one bucket by one page. Both are bounded in size, and only the top items per
affiliate-page pair are emitted. Pruning is less effective when item norms are similar; the
worst-case cost is O(affiliates * items).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from ordermart.operators.joins import lookup, salted_lookup
from ordermart.operators.latest import first_per_key
from ordermart.operators.ordering import number_rows, sort_rows
from ordermart.plans.current import net_commissions
from ordermart.sources.tables import save_table
from ordermart.workspace import scratch, stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SEED = 1

# Relative tolerance that widens the bounds so that floating-point error never prunes an item.
_ROUNDING_TOLERANCE = 1e-9

_TASK_ROWS = (
    16_384  # Maximum items per page, and approximate maximum affiliates per bucket.
)
_BATCH_ROWS = 64  # Number of affiliates whose scores a task holds in memory at once.


def build_interactions(deals: DataFrame) -> DataFrame:
    """Return one row per affiliate and item sold, with the number of ``deals``."""
    sales = deals.filter("item_id IS NOT NULL").groupBy("affiliate", "item_id")
    return sales.agg(expr("count(*) AS deals"))


def fit_latent_factors(
    interactions: DataFrame, rank: int = 32
) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return affiliate and item ``factors`` with interaction counts (``partners``)."""

    def build_index(key: str) -> DataFrame:
        counts = interactions.groupBy(key).agg(expr("count(*) AS partners"))
        return stage(number_rows(sort_rows(counts, [key]), "id"))

    affiliates = build_index("affiliate")
    items = build_index("item_id")
    user_ids = affiliates.selectExpr("affiliate", "id AS user")
    ratings = salted_lookup(interactions, user_ids, ["affiliate"], "item_id")
    ratings = salted_lookup(
        ratings,
        items.selectExpr("item_id", "id AS item"),
        ["item_id"],
        "affiliate",
        counted=interactions,
    )
    num_blocks = interactions.sparkSession.sparkContext.defaultParallelism
    model = (
        ALS(
            rank=rank,
            maxIter=10,
            regParam=1.0,
            implicitPrefs=True,
            alpha=10.0,
            seed=_SEED,
        )
        .setNumBlocks(num_blocks)
        .fit(stage(ratings.selectExpr("user", "item", "log1p(deals) AS rating")))
    )
    return (
        stage(
            affiliates.join(model.userFactors.toDF("id", "factors"), "id").drop("id")
        ),
        stage(items.join(model.itemFactors.toDF("id", "factors"), "id").drop("id")),
    )


def _with_norm(vectors: DataFrame) -> DataFrame:
    """Add the L2 norm of ``factors`` as ``length``, slightly inflated to absorb rounding error."""
    squared_norm = "aggregate(factors, 0D, (all, x) -> all + double(x) * x)"
    return vectors.selectExpr(
        "*", f"sqrt({squared_norm} * {1 + _ROUNDING_TOLERANCE}D) AS length"
    )


def rank_unsold_items(
    interactions: DataFrame,
    affiliates: DataFrame,
    items: DataFrame,
    top: int,
    circles: int = 16,
    candidates: int = 2048,
) -> DataFrame:
    """Return each affiliate's ``top`` unsold items, given the output of ``fit_latent_factors``.

    The ``candidates`` items with the largest norms set the score threshold, and a page scored for
    every affiliate is spread over at least ``circles`` buckets. Both parameters affect only
    performance, never the result.
    """
    first_page_size = min(max(top, candidates), _TASK_ROWS)
    ranked = number_rows(_with_norm(items).orderBy(desc("length"), "item_id"), "rank")
    page_expr = (
        f"int((rank + {_TASK_ROWS - first_page_size:d}) DIV {_TASK_ROWS}) AS page"
    )
    pages = stage(ranked.selectExpr(page_expr, "rank", "item_id", "factors", "length"))
    item_index = pages.select("item_id", "page", "rank")
    sold_ranks = stage(
        salted_lookup(
            interactions.select("affiliate", "item_id"),
            item_index,
            ["item_id"],
            "affiliate",
        )
        .groupBy("affiliate", "page")
        .agg(expr("collect_list(rank) AS own_ranks"))
    )
    users = _with_norm(affiliates.select("affiliate", "factors"))
    bucket_size = min(affiliates.count() / circles, _TASK_ROWS)

    def score_unsold_items(visits: DataFrame) -> DataFrame:
        return _score_visits(visits, sold_ranks, pages, top, bucket_size)

    def select_top_k(scores: DataFrame) -> DataFrame:
        return first_per_key(
            scores, ["affiliate"], ["score DESC", "item_id"], top, "position"
        )

    no_threshold = f"{np.finfo(float).min}D"
    first_page_pairs = users.selectExpr(
        "*", f"{no_threshold} AS bar", "0D AS reach", "0 AS page"
    )
    initial_top_k = stage(select_top_k(score_unsold_items(first_page_pairs)))

    # Affiliates with too few recommendations to set a threshold are scored against every page.
    thresholds = initial_top_k.filter(f"position = {top:d}").selectExpr(
        "affiliate", "score AS bar"
    )
    users_with_bounds = lookup(
        users, thresholds, ["affiliate"], null_safe=True
    ).selectExpr(
        *users.columns,
        f"coalesce(bar, {no_threshold}) AS bar",
        "coalesce(try_divide(bar, length), 0) AS reach",
    )
    remaining_scores = score_unsold_items(
        _find_candidate_pages(stage(users_with_bounds), pages)
    )
    top_k = select_top_k(initial_top_k.drop("position").unionByName(remaining_scores))
    return top_k.select("affiliate", "position", "item_id", "score")


def _find_candidate_pages(users: DataFrame, pages: DataFrame) -> DataFrame:
    """Pair each affiliate with every ``page`` after the first whose maximum norm is >= ``reach``.

    Collects one norm per page to the driver.
    """
    page_maxima = sorted(
        pages.filter("page > 0").groupBy("page").max("length").collect()
    )
    max_norms = lit([norm for _, norm in page_maxima]).cast("array<double>")
    last_page = size(F.filter(max_norms, lambda norm: norm >= col("reach")))
    return users.withColumn(
        "page", explode(when(last_page > 0, sequence(lit(1), last_page)))
    )


def _score_visits(
    visits: DataFrame, own: DataFrame, pages: DataFrame, top: int, circle_size: float
) -> DataFrame:
    """Return the ``top`` unsold items meeting the score threshold for each affiliate-page pair."""
    users_per_page = dict(visits.groupBy("page").count().collect())
    buckets_per_page = [
        math.ceil(users_per_page.get(page, 0) / max(circle_size, 1))
        for page in range(max(users_per_page, default=0) + 1)
    ]
    num_buckets = get(lit(buckets_per_page), "page")
    users = lookup(visits, own, ["affiliate", "page"], null_safe=True).withColumn(
        "circle", pmod(xxhash64("affiliate"), num_buckets).cast("int")
    )
    replicated_pages = pages.withColumn(
        "circle", explode(when(num_buckets > 0, sequence(lit(0), num_buckets - 1)))
    )

    def score_bucket(bucket: pa.Table, page: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("reach")
        page = page.sort_by("rank")
        empty = np.empty(0, int), np.empty(0, int), np.empty(0)
        user_idx, item_idx, scores = map(
            np.concatenate, zip(empty, *_find_top_items_in_page(bucket, page, top))
        )
        columns = [
            bucket["affiliate"].take(user_idx),
            page["item_id"].take(item_idx),
            scores,
        ]
        return pa.table(columns, names=["affiliate", "item_id", "score"])

    dtypes = dict(visits.dtypes + pages.dtypes)
    schema = (
        f"affiliate {dtypes['affiliate']}, item_id {dtypes['item_id']}, score double"
    )
    cogrouped = users.groupBy("page", "circle").cogroup(
        replicated_pages.groupBy("page", "circle")
    )
    return cogrouped.applyInArrow(score_bucket, schema)


def _to_factor_matrix(table: pa.Table) -> np.ndarray:
    values = table["factors"].combine_chunks().flatten()
    return values.to_numpy().reshape(len(table), -1).astype(float)


def _find_top_items_in_page(
    bucket: pa.Table, page: pa.Table, top: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of affiliate row index, top item row indices and scores for each affiliate.

    ``bucket`` must be sorted by ``reach`` and ``page`` by ``rank``. Rounding in a matrix product
    depends on the matrix shapes, so the product is only used to shortlist candidates. Their scores
    are then recomputed with a fixed summation order.
    """
    if not len(bucket):
        return
    user_factors = _to_factor_matrix(bucket)
    item_factors = _to_factor_matrix(page)
    item_norms = page["length"].to_numpy()
    first_rank = page["rank"][0].as_py()
    id_order = np.argsort(
        page.select(["item_id", "rank"]).sort_by("item_id")["rank"].to_numpy()
    )
    min_norms = bucket["reach"].to_numpy()
    sold_ranks = bucket["own_ranks"].combine_chunks()
    tolerances = bucket["length"].to_numpy() * item_norms[0] * _ROUNDING_TOLERANCE
    thresholds = bucket["bar"].to_numpy() - tolerances

    for start in range(0, len(bucket), _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        num_items = np.count_nonzero(item_norms >= min_norms[start])
        approx_scores = user_factors[batch] @ item_factors[:num_items].T
        sold_rows = sold_ranks[batch].value_parent_indices().to_numpy()
        sold_cols = sold_ranks[batch].flatten().to_numpy() - first_rank
        approx_scores[
            sold_rows[sold_cols < num_items], sold_cols[sold_cols < num_items]
        ] = -np.inf
        for user_idx in start + np.flatnonzero(
            approx_scores.max(axis=1) >= thresholds[batch]
        ):
            scores = approx_scores[user_idx - start]
            item_idx = np.flatnonzero(scores >= thresholds[user_idx])
            if len(item_idx) > top:
                item_idx = item_idx[
                    scores[item_idx]
                    >= np.partition(scores[item_idx], -top)[-top] - tolerances[user_idx]
                ]
            # Adding zero turns -0.0 into 0.0.
            exact_scores = (
                np.cumsum(item_factors[item_idx] * user_factors[user_idx], axis=1)[
                    :, -1
                ]
                + 0.0
            )
            top_idx = np.lexsort((id_order[item_idx], -exact_scores))[:top]
            yield np.full(len(top_idx), user_idx), item_idx[top_idx], exact_scores[
                top_idx
            ]


def recommend_items(deals: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` items each affiliate has not sold, with ``position`` and ``score``."""
    interactions = stage(build_interactions(deals))
    if interactions.isEmpty():
        return interactions.selectExpr(
            "affiliate", "1 AS position", "item_id", "0D AS score"
        )
    return rank_unsold_items(interactions, *fit_latent_factors(interactions), top)


def recommend_items_to_affiliates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = date(2024, 7, 1),
    top: int = 10,
) -> DataFrame:
    """Write ``top`` recommendations per affiliate, trained on deals before ``train_before``."""
    deals = net_commissions(spark, data_dir).filter(
        f"date(settled_at) < DATE '{train_before}'"
    )
    with scratch(spark):
        return save_table(recommend_items(deals, top), output, "recommendations")
