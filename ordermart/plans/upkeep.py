"""Maintain the place and product lookups: prioritize missing entries and suggest fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.values import concat_key, money_sum
from ordermart.operators.fuzzy import join_within_distance
from ordermart.operators.graphs import follow_chains
from ordermart.operators.joins import lookup, anti_join
from ordermart.operators.latest import first_per_key
from ordermart.operators.running import running_sum
from ordermart.plans.current import read_lines
from ordermart.plans.enrich import (
    apply_place_aliases,
    attach_geography,
    attach_products,
)
from ordermart.schemas import CITIES, PLACE_ALIASES, PRODUCTS
from ordermart.sources.catalog import read_lookup
from ordermart.workspace import checkpoint


def find_missing_lookup_entries(
    lines: DataFrame, aliases: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Find places and products missing from the lookups, ranked by sales within each kind."""

    def select_lookup_keys(
        df: DataFrame, kind: str, first_key: str, second_key: str
    ) -> DataFrame:
        key_exprs = (
            f"'{kind}' AS kind",
            f"{first_key} AS key_1",
            f"{second_key} AS key_2",
        )
        return df.selectExpr(
            *key_exprs, "order_id", "sub_order_id", "amount_payable"
        ).distinct()

    unmapped_places = attach_geography(lines, aliases, cities).filter(
        "province_abbr IS NULL"
    )
    unmapped_products = attach_products(lines, products).filter("product_group IS NULL")
    missing_entries = (
        select_lookup_keys(unmapped_places, "place", *CITIES.keys)
        .unionByName(select_lookup_keys(unmapped_products, "product", *PRODUCTS.keys))
        .groupBy("kind", "key_1", "key_2")
        .agg(
            expr("count(*) AS lines"),
            expr("count(DISTINCT order_id) AS orders"),
            money_sum("amount_payable", "amount"),
        )
    )
    order_by = ["0 - amount", "key_1 IS NULL", "key_1", "key_2 IS NULL", "key_2"]
    return running_sum(missing_entries, ["kind"], order_by, {"priority": "1"})


def fuzzy_match_places(
    lines: DataFrame, cities: DataFrame, max_distance: int
) -> DataFrame:
    """Return each unmatched place with the closest known city within ``max_distance`` edits."""
    known_places = cities.select(*CITIES.keys).dropna().distinct()
    place_counts = (
        lines.dropna(subset=list(CITIES.keys))
        .groupBy(*CITIES.keys)
        .agg(expr("count(DISTINCT sub_order_id) AS lines"))
    )
    unmatched_places = checkpoint(anti_join(place_counts, known_places, CITIES.keys))
    candidates = join_within_distance(
        unmatched_places.selectExpr(*CITIES.keys, "province || city AS given"),
        known_places.selectExpr(
            "province AS suggested_province",
            "city AS suggested_city",
            "province || city AS listed",
        ),
        "given",
        "listed",
        max_distance,
    )
    best_matches = first_per_key(
        candidates, CITIES.keys, ["distance", "suggested_province", "suggested_city"]
    )
    return unmatched_places.join(
        best_matches.drop("given", "listed"), list(CITIES.keys), "left"
    )


def resolve_aliases(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve each line's place by applying its district alias, then city aliases transitively.

    ``changes`` counts the aliases that changed the place. A line whose alias chain has a cycle
    keeps its original place and is flagged ``in_loop``. Chains are resolved on the alias lookup
    alone, so the lines are read once regardless of chain length.
    """
    alias_targets = first_per_key(
        aliases.dropna(subset=["alias_key", "mapped_province"]),
        ["alias_key"],
        ["mapped_province", "mapped_city NULLS LAST"],
    ).selectExpr(
        "alias_key",
        "struct(mapped_province AS province, mapped_city AS city) AS target",
    )

    edges = (
        alias_targets.selectExpr(
            "target AS node", "target.province || target.city AS alias_key"
        )
        .distinct()
        .join(alias_targets, "alias_key")
        .filter("node != target")
        .selectExpr("node", "target AS next")
    )
    chains = follow_chains(edges).selectExpr(
        "node AS target", "last", "hops", "last IS NULL AS loops"
    )

    with_district_alias = lookup(
        lines.withColumn("alias_key", concat_key("province", "district")),
        alias_targets,
        ["alias_key"],
    ).selectExpr(
        "sub_order_id",
        "struct(province, city) AS own",
        "coalesce(target, struct(province, city)) AS place",
    )
    with_city_alias = lookup(
        with_district_alias.selectExpr(
            "*", "place.province || place.city AS alias_key"
        ),
        alias_targets,
        ["alias_key"],
    )
    change_count_expr = (
        "int(place != own) + coalesce(int(target != place), 0) + coalesce(int(hops), 0)"
    )
    return (
        lookup(with_city_alias, chains, ["target"])
        .selectExpr("*", "IF(loops, own, coalesce(last, target, place)) AS final")
        .selectExpr(
            "sub_order_id",
            "final.province",
            "final.city",
            f"IF(loops, NULL, {change_count_expr}) AS changes",
            "coalesce(loops, false) AS in_loop",
        )
    )


def maintenance_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing place and product lookup entries, prioritized by sales amount."""
    lookups = (
        read_lookup(spark, data_dir, spec) for spec in (PLACE_ALIASES, CITIES, PRODUCTS)
    )
    return find_missing_lookup_entries(read_lines(spark, data_dir), *lookups)


def suggest_place_aliases(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest aliases that map misspelled or abbreviated places to known cities."""
    aliases = read_lookup(spark, data_dir, PLACE_ALIASES)
    normalized_lines = apply_place_aliases(read_lines(spark, data_dir), aliases)
    return fuzzy_match_places(
        normalized_lines, read_lookup(spark, data_dir, CITIES), max_distance
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each line's final place by following alias chains beyond the mart's two passes."""
    return resolve_aliases(
        read_lines(spark, data_dir), read_lookup(spark, data_dir, PLACE_ALIASES)
    )
