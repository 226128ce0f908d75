"""Exact frequent itemset mining that avoids enumerating every combination in a large basket.

Itemsets grow by one item per level: two itemsets that differ only in their last item are joined on
their shared baskets to form a larger one. Pairs that share ``t`` baskets are found by prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006). The smallest of ``t`` shared baskets cannot be among
the ``t - 1`` largest baskets of either itemset, so candidates are generated only from the other
baskets, and the largest are then probed for each candidate. A wholesale order containing the whole
catalogue thus generates no candidates, but still counts towards the support of its itemsets.

Most itemsets are *rare*: they occur in barely more than ``t`` baskets. Two rare itemsets are joined
on each combination of ``t`` baskets rather than on single baskets, which yields only frequent pairs.
Other candidates are pruned unless their subsets are frequent. Only frequent itemsets are stored.
"""

from __future__ import annotations

from itertools import combinations, count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import lookup, matching
from ordermart.operators.latest import first_per_key
from ordermart.workspace import stage, staged

_ITEMSET_KEY = (
    "stem",
    "item",
)  # A sorted itemset, split into its prefix array and last item.
_TILE_ITEMS = (
    256  # Items per tile when splitting a basket's candidate generation across tasks.
)
_MAX_RARE_COMBINATIONS = (
    32  # A rare itemset has at most this many min_baskets-sized combinations.
)


@staged
def frequent_sets(contents: DataFrame, min_baskets: int, max_size: int) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` items that occur in at least ``min_baskets`` baskets.

    ``contents`` must have distinct, non-null ``basket`` and ``item`` rows. The result has the
    columns ``items`` (a sorted array) and ``baskets`` (the exact support count).
    """
    if min_baskets < 1 or max_size < 2:
        raise ValueError("min_baskets must be at least 1 and max_size at least 2")
    basket_sizes = (
        contents.groupBy("basket").agg(expr("count(*) AS size")).filter("size > 1")
    )
    occurrences = stage(
        lookup(contents, basket_sizes, ["basket"])
        .filter("size IS NOT NULL")
        .selectExpr(
            "slice(array(item), 1, 0) AS stem",
            "item",
            "struct(size, basket AS id) AS basket",
        )
    )
    levels = []
    for size in range(2, max_size + 1):
        candidates = _generate_candidates(
            occurrences.filter(f"basket.size >= {size}"), min_baskets, size
        )
        counts = candidates.groupBy(*_ITEMSET_KEY).agg(expr("count(*) AS baskets"))
        counts = counts.filter(f"baskets >= {min_baskets:d}")
        if size < max_size:
            occurrences = stage(matching(candidates, counts, _ITEMSET_KEY))
            counts = occurrences.groupBy(*_ITEMSET_KEY).agg(expr("count(*) AS baskets"))
        levels.append(counts)
    return union_by_name(levels).selectExpr(
        "array_append(stem, item) AS items", "baskets"
    )


def _generate_candidates(
    occurrences: DataFrame, min_baskets: int, size: int
) -> DataFrame:
    """Extend (itemset, basket) rows to all occurrences of candidate itemsets of ``size`` items."""
    max_rare_baskets = next(
        n
        for n in count(min_baskets)
        if comb(n + 1, min_baskets) > _MAX_RARE_COMBINATIONS
    )
    # Collect each frequent itemset's largest baskets in ascending order (all of them if it is rare).
    itemsets = stage(
        first_per_key(
            occurrences, _ITEMSET_KEY, ["basket DESC"], limit=max_rare_baskets + 1
        )
        .groupBy(*_ITEMSET_KEY)
        .agg(expr("sort_array(collect_list(basket)) AS baskets"))
        .filter(f"size(baskets) >= {min_baskets:d}")
        .selectExpr("*", f"size(baskets) <= {max_rare_baskets:d} AS rare")
    )
    pairs = _find_rare_pairs(
        itemsets.filter("rare"), min_baskets, max_rare_baskets
    ).unionByName(_find_non_rare_pairs(occurrences, itemsets, min_baskets, size))
    return pairs.selectExpr(
        "array_append(stem, least(item, partner)) AS stem",
        "greatest(item, partner) AS item",
        "basket",
    )


def _find_rare_pairs(
    rare_itemsets: DataFrame, min_baskets: int, max_rare_baskets: int
) -> DataFrame:
    """Return one row per shared ``basket`` for each pair of rare itemsets with minimum support."""
    index_arrays = ", ".join(
        f"array({', '.join(map(str, indices))})"
        for indices in combinations(range(max_rare_baskets), min_baskets)
    )
    valid_indices = (
        f"filter(array({index_arrays}), chosen -> array_max(chosen) < size(baskets))"
    )
    subsets_expr = (
        f"transform({valid_indices}, chosen -> transform(chosen, at -> baskets[at]))"
    )
    basket_subsets = rare_itemsets.selectExpr(
        *_ITEMSET_KEY, "baskets", f"explode({subsets_expr}) AS choice"
    )
    num_tiles = f"ceil(choice[0].size / {_TILE_ITEMS})"
    left = basket_subsets.selectExpr(
        "*", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    )
    right = basket_subsets.selectExpr(
        "stem",
        "choice",
        f"pmod(xxhash64(item), {num_tiles}) AS tile",
        "item AS partner",
        "baskets AS partner_baskets",
    )
    return (
        left.join(right, ["stem", "choice", "tile"])
        .selectExpr("*", "array_intersect(baskets, partner_baskets) AS shared")
        # A pair can match on several basket combinations; deduplicate by keeping the first.
        .filter(f"item < partner AND choice = slice(shared, 1, {min_baskets:d})")
        .selectExpr(*_ITEMSET_KEY, "partner", "explode(shared) AS basket")
    )


def _find_non_rare_pairs(
    occurrences: DataFrame, itemsets: DataFrame, min_baskets: int, size: int
) -> DataFrame:
    """Return one row per shared ``basket`` for each candidate pair with at most one rare itemset."""
    # Of an itemset's min_baskets largest baskets, only the smallest generates candidates.
    with_largest = itemsets.withColumn(
        "largest", F.slice("baskets", -min_baskets, min_baskets)
    )
    cutoffs = with_largest.selectExpr(*_ITEMSET_KEY, "rare", "largest[0] AS cutoff")
    prefix_rows = lookup(occurrences, cutoffs, _ITEMSET_KEY).filter("basket <= cutoff")

    num_tiles = f"ceil(basket.size / {_TILE_ITEMS})"
    left = prefix_rows.selectExpr(
        "*", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
    ).selectExpr(
        "*", "explode(IF(rare, array(false), array(false, true))) AS rare_partner"
    )
    right = prefix_rows.selectExpr(
        "stem",
        "basket",
        f"pmod(xxhash64(item), {num_tiles}) AS tile",
        "rare AS rare_partner",
        "item AS partner",
        "struct(cutoff, item) AS partner_rank",
    )
    # The itemset with the lower cutoff is on the left, so this join finds every shared basket up
    # to that cutoff. Any above it are among that itemset's largest baskets, probed below.
    candidates = (
        left.join(right, ["stem", "basket", "tile", "rare_partner"])
        .filter("struct(cutoff, item) < partner_rank")
        .select(*_ITEMSET_KEY, "partner", "basket")
    )
    frequent_subsets = itemsets.selectExpr("array_append(stem, item) AS subset")
    for drop_index in range(size - 2):
        remaining_items = f"filter(stem, (_, at) -> at != {drop_index})"
        subset = f"{remaining_items} || sort_array(array(item, partner)) AS subset"
        candidates = matching(
            candidates.selectExpr("*", subset), frequent_subsets, ["subset"]
        ).drop("subset")

    probes = lookup(
        candidates.drop("basket").distinct(), with_largest, _ITEMSET_KEY
    ).selectExpr(
        *_ITEMSET_KEY, "partner", "explode(slice(largest, 2, size(largest))) AS basket"
    )
    matched_probes = matching(
        probes,
        occurrences.withColumnRenamed("item", "partner"),
        ["stem", "partner", "basket"],
    )
    return candidates.unionByName(matched_probes)
