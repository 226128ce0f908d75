"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

The budget is allocated to sources by weight, subject to a cap on copies per document. A source
whose target is 1.4 times its size first gets one guaranteed (``certain``) copy of every document.
The remaining 0.4 is an unequal-probability sample without replacement: each document is ranked by
its random odds divided by its inclusion odds, and the lowest ranks are selected until the sample
reaches its target size. That size is measured in the unit of ``size``, such as words; with a size
of 1 for every row it is a fixed number of documents.

The sample is represented by one rank cutoff per source. Cutoffs are computed from narrow rows
bucketed by rank, so no source is shuffled to a single task, and no per-source or per-document data
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ordermart.llm.numbering import with_places
from ordermart.operators.joins import lookup, matching, anti_join, salted_lookup
from ordermart.operators.ordering import number_rows, sort_rows
from ordermart.operators.running import running_sum
from ordermart.workspace import stage

# Centering on the mean preference keeps the probabilities in [0, 1] and preserves their total.
_INCLUSION_PROBABILITY = (
    "(fraction + least(fraction, 1 - fraction) * (preference - mean_preference))"
)
# ``ticket`` is a per-row hash. Its upper 52 bits give a uniform value in (0, 1).
_UNIFORM = f"((shiftrightunsigned(ticket, 12) + 0.5D) / {2**52}D)"
_RANDOM_ODDS = f"{_UNIFORM} / (1 - {_UNIFORM})"
_PARETO_RANK = f"try_divide({_RANDOM_ODDS} * (1 - {_INCLUSION_PROBABILITY}), greatest({_INCLUSION_PROBABILITY}, 0))"


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Give each ``source`` a ``weight``, cycling ``weights`` in code point order (nulls last)."""
    indexed_sources = number_rows(
        sort_rows(docs.select("source").distinct(), ["source"]), "place"
    )
    weight = lit(list(weights))[(col("place") % len(weights)).cast("int")]
    return indexed_sources.select("source", weight.alias("weight"))


def short_document_preference(size: Column, midpoint: float = 1000.0) -> Column:
    """Return a preference that biases sampling toward many short documents over a few long ones."""
    return midpoint / (midpoint + size)


def _with_unique_tickets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``rows`` with unique ``ticket`` values, and a staged copy without the ``row`` column.

    Only rows with a duplicate ticket are sorted by content and rehashed with their row number.
    """
    narrow_rows = stage(rows.drop("row"))
    duplicates = stage(narrow_rows.groupBy("ticket").count().filter("count > 1"))
    if duplicates.isEmpty():
        return rows, narrow_rows
    numbered = with_places(
        matching(rows, duplicates, ["ticket"]), ["ticket"], ["xxhash64(string(row))"]
    )
    rehashed = numbered.withColumn("ticket", xxhash64("ticket", "place")).drop("place")
    rows, narrow_rows = (
        anti_join(df, duplicates, ["ticket"]).unionByName(rehashed.select(*df.columns))
        for df in (rows, narrow_rows)
    )
    return rows, stage(narrow_rows)


def _allocate_budget(
    rows: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies (``certain``) and sampling ``fraction``.

    Uses water-filling: sources saturate in order of capacity per unit weight. For each prefix of
    sources assumed saturated, dividing the remaining budget by the remaining weight gives a
    candidate level, and the true level is the maximum. This is equivalent to iteratively
    redistributing the excess until convergence.
    """
    source_stats = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        # Use an exact decimal sum so that ranks do not depend on row order.
        F.sum(expr("CAST(size * preference AS decimal(28, 6))"))
        .cast("double")
        .alias("liked"),
    )
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = stage(
        lookup(source_stats, source_weights, ["source"], null_safe=True).selectExpr(
            "source",
            "source_size",
            "try_divide(liked, source_size) AS mean_preference",
            "greatest(weight, 0) AS weight",
            f"{max_copies:d} * source_size AS capacity",
        )
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = running_sum(
        sources.filter("weight > 0"),
        [],
        ["capacity / weight", "source"],
        {"capacity_so_far": "capacity", "weight_so_far": "weight"},
    )
    remaining_budget = budget * (total_size or 0) - expr("capacity_so_far - capacity")
    remaining_weight = greatest(
        (total_weight or 0) - expr("weight_so_far - weight"), "weight"
    )
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return (
        sources.withColumn("target", least("capacity", level * col("weight")))
        .withColumn("rate", expr("coalesce(try_divide(target, source_size), 0)"))
        .selectExpr(
            "source",
            "source_size",
            "mean_preference",
            "target",
            "int(floor(rate)) AS certain",
            "rate - floor(rate) AS fraction",
        )
    )


def _compute_rank_cutoffs(rows_with_plan: DataFrame) -> DataFrame:
    """Compute the ``cut_off`` rank that brings each source's sample closest to its target size."""
    num_buckets = 16 * int(
        rows_with_plan.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    size_by_rank = (
        rows_with_plan.selectExpr(
            "source",
            "size",
            "fraction * source_size AS wanted",
            f"{_PARETO_RANK} AS rank",
        )
        .filter("rank IS NOT NULL")
        .groupBy("source", "wanted", "rank")
        .agg(F.sum("size").alias("size"))
    )
    bucket_sql = f"floor({num_buckets} * rank / (1 + rank))"
    return (
        running_sum(size_by_rank, ["source"], ["rank"], {"drawn": "size"}, bucket_sql)
        .filter("drawn - size / 2 <= wanted")
        .groupBy("source")
        .agg(F.max("rank").alias("cut_off"))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    sampling_key: Column,
    preference: Column | None = None,
    budget: float = 1.0,
    max_copies: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, which must have a ``source`` column.

    ``weights`` must have ``source`` and ``weight``. The mix totals ``budget`` times the sum of
    ``size``, capped by ``max_copies``. A higher ``preference`` (0 to 1) makes a row more likely to
    be sampled. ``sampling_key`` and ``seed`` determine its random value, so runs are reproducible.

    Returns each ``row`` as a struct to avoid name clashes, with ``size``, ``source_size``, the
    source's ``target`` and ``copies``. A source deviates from its target by at most half its largest
    document. Rows with the same sampling key, including duplicates, are still sampled individually.
    Null is treated as a regular source. A source without a positive weight gets no copies, and one
    with several weights uses the maximum. A null size or preference is treated as zero.
    """
    preference = lit(0) if preference is None else preference
    rows = docs.select(
        struct("*").alias("row"),
        "source",
        greatest(size.cast("long"), lit(0)).alias("size"),
        least(greatest(preference.cast("double"), lit(0)), lit(1)).alias("preference"),
        xxhash64(lit(seed), sampling_key).alias("ticket"),
    )
    rows, narrow_rows = _with_unique_tickets(rows)

    def join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
        return salted_lookup(
            df, plan, ["source"], "ticket", counted=narrow_rows, null_safe=True
        )

    allocations = _allocate_budget(narrow_rows, weights, budget, max_copies)
    plan = stage(
        lookup(
            allocations,
            _compute_rank_cutoffs(join_plan(narrow_rows, allocations)),
            ["source"],
            null_safe=True,
        )
    )
    return join_plan(rows, plan).selectExpr(
        "row",
        "size",
        "source_size",
        "target",
        f"certain + IF({_PARETO_RANK} <= cut_off, 1, 0) AS copies",
    )


def repeat_rows(mix: DataFrame, output_col: str = "copy_no") -> DataFrame:
    """Explode a mix to one row per copy, numbered from 1 in ``output_col`` (replaced if present)."""
    exploded = mix.filter("copies > 0").select(
        "row", explode(sequence(lit(1), "copies"))
    )
    return exploded.select(
        col("row").withField(output_col, col("col")).alias("row")
    ).select("row.*")
