"""Tests for the shared operators, using handcrafted rows and brute-force references."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from ordermart.errors import MissingColumnsError
from ordermart.operators import cleaning, itemsets
from ordermart.operators.asof import join_as_of
from ordermart.operators.fuzzy import join_within_distance
from ordermart.operators.graphs import follow_chains, linked_groups
from ordermart.operators.itemsets import frequent_sets
from ordermart.operators.joins import (
    lookup,
    matching,
    anti_join,
    apply_overrides,
    salted_lookup,
)
from ordermart.operators.latest import latest_per_key
from ordermart.operators.ordering import number_rows, sort_rows
from ordermart.operators.packing import pack_cells, unpack_cells
from ordermart.operators.percentiles import exact_percentiles
from ordermart.operators.profiling import (
    profile,
    profile_during_action,
    profile_with_distinct_counts,
)
from ordermart.operators.running import running_last, running_max, running_sum
from ordermart.operators.screening import bloom_filter_by_keys
from ordermart.operators.sessions import sessionize
from ordermart.schemas import FAILED_FETCH
from tests.support import assert_rows_equal, make_df, rows_of

LINEAGE_SCHEMA = "source_dir string, source_file string, source_seq bigint"


def test_clean_rows_normalizes_null_tokens_and_drops_blank_and_duplicate_rows(spark):
    rows = [
        ("d", "f", 1, "--", "\t"),
        ("d", "f", 4, "x", "NULL"),
        ("d", "f", 2, "x", ""),
        ("d", "f", 3, " na", "None"),
        ("d", "g", 9, "x", None),
    ]
    assert_rows_equal(
        cleaning.clean_rows(
            make_df(spark, f"{LINEAGE_SCHEMA}, a string, `b.c` string", rows)
        ),
        [
            ("d", "f", 2, "x", None),
            ("d", "f", 3, " na", "None"),
            ("d", "g", 9, "x", None),
        ],
    )


@pytest.mark.parametrize("block_rows", [1, 2, 100])
def test_forward_fill_propagates_values_and_nulls_within_file(spark, block_rows):
    cells = [
        FAILED_FETCH,
        "a",
        FAILED_FETCH,
        FAILED_FETCH,
        FAILED_FETCH,
        None,
        FAILED_FETCH,
        "b",
    ]
    rows = [("d", "f", seq, cell) for seq, cell in enumerate(cells)] + [
        ("d", "g", 9, FAILED_FETCH)
    ]
    filled_df = cleaning.forward_fill_marker(
        make_df(spark, f"{LINEAGE_SCHEMA}, a string", rows), block_rows=block_rows
    )
    actual = [cell for (cell,) in rows_of(filled_df.orderBy("source_seq"), "a")]
    assert actual == [None, "a", "a", "a", "a", None, None, "b", None]


@pytest.mark.parametrize("block_rows", [1, 3, 100])
def test_duplicates_across_blocks_are_dropped_before_forward_fill(
    many_partitions, block_rows
):
    cells = ["a", "b", "a", FAILED_FETCH, "c", "--", "b", FAILED_FETCH]
    rows = [("d", "f", seq, cell) for seq, cell in enumerate(cells)]
    df = make_df(many_partitions, f"{LINEAGE_SCHEMA}, a string", rows)
    filled_df = cleaning.forward_fill_marker(
        cleaning.clean_rows(df, block_rows=block_rows)
    )
    assert filled_df.columns == df.columns
    assert_rows_equal(
        filled_df.select("source_seq", "a"), [(0, "a"), (1, "b"), (3, "b"), (4, "c")]
    )


def test_blockwise_cleaning_matches_default_cleaning_on_edge_cases(many_partitions):
    # Synthetic edge cases: values that collide when concatenated, and invalid UTF-8 bytes.
    pairs = [
        (b"x", None),
        (None, b"x"),
        (b"x\x1fy", b"z"),
        (b"x", b"y\x1fz"),
        (None, None),
    ]
    pairs += [(b"\xfe", b""), (b"\xff", b"--"), (b"\xff", None)]
    rng = Random(3)
    files = [("d", "f"), ("d", None), (None, "d"), (None, None)]
    positions = [None, *range(-2, 9)]
    rows = [
        (*rng.choice(files), rng.choice(positions), *rng.choice(pairs))
        for _ in range(120)
    ]
    df = make_df(
        many_partitions, f"{LINEAGE_SCHEMA}, a binary, b binary", rows
    ).selectExpr("* EXCEPT (a, b)", "string(a) AS a", "string(b) AS `b.c`")

    def clean_and_collect(input_df, **options):
        cleaned_df = cleaning.clean_rows(input_df, **options)
        return rows_of(cleaned_df.selectExpr(*df.columns[:3], "hex(a)", "hex(`b.c`)"))

    assert_rows_equal(clean_and_collect(df, block_rows=3), clean_and_collect(df))
    assert clean_and_collect(df.filter("source_seq > 9"), block_rows=3) == []


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(
        MissingColumnsError, match="input lacks the needed columns: a, b"
    ):
        cleaning.require_columns(spark.range(1), ["a", "id", "b"], "input")


def test_union_aligns_by_name(spark):
    dfs = [
        make_df(spark, "x int, y int", [(1, 2)]),
        make_df(spark, "y int, z int", [(3, 4)]),
    ]
    assert_rows_equal(cleaning.union_by_name(dfs), [(1, 2, None), (None, 3, 4)])


def test_latest_per_key_keeps_greatest_row_with_nulls_ranked_highest(spark):
    rows = [("a", 1, 9), ("a", None, 1), ("a", 2, 9), (None, 1, 1), (None, 1, 2)]
    latest_df = latest_per_key(
        make_df(spark, "k string, v int, tie int", rows), ["k"], ["v", "tie"]
    )
    assert_rows_equal(latest_df, [("a", None, 1), (None, 1, 2)])


def test_lookup_fans_out_and_matches_null_keys_only_when_null_safe(spark):
    facts_df = make_df(spark, "k string", [("a",), ("b",), (None,)])
    lookup_df = make_df(
        spark, "k string, v int", [("a", 1), ("a", 2), (None, 3), ("", 4)]
    )
    non_null_key_rows = [("a", 1), ("a", 2), ("b", None)]
    assert_rows_equal(
        lookup(facts_df, lookup_df, ["k"]), [*non_null_key_rows, (None, None)]
    )
    assert_rows_equal(
        lookup(facts_df, lookup_df, ["k"], null_safe=True),
        [*non_null_key_rows, (None, 3)],
    )
    assert_rows_equal(matching(facts_df, lookup_df, ["k"]), [("a",), (None,)])
    assert_rows_equal(anti_join(facts_df, lookup_df, ["k"]), [("b",)])


def test_salted_lookup_joins_null_keys_to_each_default_once_without_skew(
    many_partitions,
):
    facts_df = many_partitions.range(7000).selectExpr(
        "id", "IF(id = 0, 'a', NULL) AS k"
    )
    lookup_df = make_df(
        many_partitions, "k string, v int", [("a", 1), (None, 2), (None, 3)]
    )
    joined_df = salted_lookup(facts_df, lookup_df, ["k"], "id", null_safe=True)
    assert_rows_equal(joined_df.groupBy("v").count(), [(1, 1), (2, 6999), (3, 6999)])
    partition_counts = rows_of(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_counts)[0] < 14000 / 3


def test_apply_overrides_replaces_all_columns_or_none(spark):
    df = make_df(spark, "k string, p string, c string", [(k, "P", "C") for k in "abc"])
    mapping_df = make_df(
        spark, "key string, mp string, mc string", [("a", "Q", None), ("b", None, "D")]
    )
    assert_rows_equal(
        apply_overrides(df, mapping_df, "key", col("k"), {"p": "mp", "c": "mc"}),
        [("a", "Q", None), ("b", "P", "C"), ("c", "P", "C")],
    )


def test_row_numbers_are_consecutive_and_preserve_sort_order(many_partitions):
    values = [str(number) for number in Random(1).sample(range(1000), 300)]
    df = make_df(many_partitions, "v string", zip([None, *values]))
    assert rows_of(number_rows(sort_rows(df, ["v"]))) == list(
        enumerate([*sorted(values), None])
    )
    assert rows_of(number_rows(sort_rows(df.filter("v = ''"), ["v"]))) == []


@pytest.mark.parametrize("block", [None, "at DIV 10"])
@pytest.mark.parametrize(
    "operator, fold",
    [(running_sum, sum), (running_max, max), (running_last, lambda values: values[-1])],
)
def test_running_aggregates_span_block_boundaries(
    many_partitions, operator, fold, block
):
    rng = Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            at,
            rng.choice([None, None, None, -1, at]),
        )
        for at in range(200)
    ]
    expected = []
    for key, at, value in rows:
        window_values = [
            v for k, t, v in rows if k == key and t <= at and v is not None
        ]
        expected.append(
            (key, at, value, fold(window_values) if window_values else None)
        )
    df = make_df(many_partitions, "k string, at int, v int", rows)
    assert_rows_equal(operator(df, ["k"], ["at"], {"so_far": "v"}, block), expected)


def test_exact_percentiles_match_numpy(many_partitions):
    rng = Random(3)
    groups = {"hot": [rng.randrange(90) for _ in range(500)], "two": [1, 9], None: [4]}
    counts = [
        (k, v, n) for k, values in groups.items() for v, n in Counter(values).items()
    ]
    quantiles = {"least": 0.0, "median": 0.5, "p99": 0.99, "greatest": 1.0}
    histogram_df = make_df(many_partitions, "k string, v int, n bigint", counts)
    assert_rows_equal(
        exact_percentiles(histogram_df, ["k"], "v", "n", quantiles),
        [
            (k, *np.quantile(v, list(quantiles.values())).tolist())
            for k, v in groups.items()
        ],
    )


def test_as_of_join_selects_highest_version_known_at_event_time(spark):
    def day(number):
        return datetime(2024, 1, number)

    versions = [
        ("a", day(2), 1),
        ("a", day(4), 3),
        ("a", day(6), 2),
        ("other", day(1), 9),
    ]
    joined_df = join_as_of(
        make_df(
            spark, "k string, at timestamp_ntz", [("a", day(n)) for n in (1, 2, 3, 9)]
        ),
        make_df(spark, "k string, seen timestamp_ntz, rank int", versions),
        keys=["k"],
        event_time="at",
        version_time="seen",
        version_order=["rank"],
    )
    assert_rows_equal(
        joined_df.select("at", "rank"), zip(map(day, (1, 2, 3, 9)), (None, 1, 1, 3))
    )


def test_session_continues_when_gap_equals_timeout(spark):
    times = [
        datetime(2024, 1, 1) + timedelta(seconds=s)
        for s in (0, 0, 1800, 3600, 5401, 9000)
    ]
    events_df = make_df(
        spark, "k string, at timestamp_ntz", [("a", time) for time in times]
    )
    assert_rows_equal(
        sessionize(events_df, ["k"], "at", 30),
        [
            ("a", times[0], times[3], 4),
            ("a", times[4], times[4], 1),
            ("a", times[5], times[5], 1),
        ],
    )


def test_linked_groups_finds_components_of_long_chain_and_star_graphs(spark):
    members = Random(4).sample(range(1000, 2000), 150)
    chain_edges = [
        (m, link) for index, m in enumerate(members) for link in (index, index + 1)
    ]
    star_edges = [(member, -1) for member in range(300)]
    edges_df = make_df(
        spark,
        "m int, link int",
        [*chain_edges, *star_edges, *star_edges, (5000, None), (5001, None)],
    )
    assert_rows_equal(
        linked_groups(edges_df, "m", "link"),
        [(member, min(members), 150, 151) for member in members]
        + [(member, 0, 300, 1) for member in range(300)]
        + [(5000, 5000, 1, 0), (5001, 5001, 1, 0)],
    )


def test_follow_chains_resolves_terminal_nodes_and_detects_cycles(spark):
    cyclic_edges = [(100, 101), (101, 102), (102, 103), (103, 101), (200, 200)]
    edges_df = make_df(
        spark, "node int, next int", [*((n, n + 1) for n in range(70)), *cyclic_edges]
    )
    assert_rows_equal(
        follow_chains(edges_df),
        [(n, 70, 70 - n) for n in range(70)]
        + [(node, None, None) for node, _ in cyclic_edges],
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_itemsets_match_brute_force(spark, min_baskets):
    rng = Random(5)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 8))) for _ in range(40)]
    counts = Counter(
        s for basket in baskets for n in (2, 3, 4) for s in combinations(basket, n)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        frequent_sets(
            make_df(spark, "basket int, item int", basket_items), min_baskets, 4
        ),
        [
            (list(items), count)
            for items, count in counts.items()
            if count >= min_baskets
        ],
    )


def test_large_baskets_count_toward_support_without_pair_enumeration(spark):
    # Enumerating all pairs in the two large baskets would produce five billion rows.
    large_df = spark.range(70_000).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    medium_df = spark.range(300).selectExpr("0L AS basket", "id AS item")
    itemsets_df = frequent_sets(large_df.union(medium_df), min_baskets=3, max_size=2)
    assert rows_of(itemsets_df.groupBy("baskets").count()) == [(3, 300 * 299 // 2)]


def test_large_baskets_without_frequent_pairs_generate_no_candidates(spark):
    # Items form a grid with one basket per row, column and diagonal, so no pair shares two baskets.
    baskets_expr = "array(id DIV 101, 1000 + id % 101, 2000 + (id DIV 101 + id) % 101)"
    basket_items_df = spark.range(101 * 101).selectExpr(
        "id AS item", f"explode({baskets_expr}) AS basket"
    )
    occurrences_df = basket_items_df.selectExpr(
        "slice(array(item), 1, 0) AS stem",
        "item",
        "struct(101L AS size, basket AS id) AS basket",
    )
    assert itemsets._generate_candidates(
        occurrences_df, min_baskets=3, size=2
    ).isEmpty()


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(target, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("limit", [0, 2, 3])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, limit):
    rng = Random(6)
    strings = {"".join(rng.choices("a市𠀀", k=rng.randrange(10))) for _ in range(150)}
    distances = ((a, b, edit_distance(a, b)) for a, b in product(strings, strings))
    input_dfs = (make_df(spark, f"{name} string", zip(strings)) for name in "ab")
    assert_rows_equal(
        join_within_distance(*input_dfs, "a", "b", limit),
        [row for row in distances if row[2] <= limit],
    )


def test_profiles_cover_all_columns_even_for_empty_input(spark):
    df = make_df(
        spark, "a string, b double, c int", [("x", 0.0), ("X", -0.0), ("x", None)]
    )
    expected = [
        ("a", "string", 3, 3, 2),
        ("b", "double", 3, 2, 1),
        ("c", "int", 3, 0, 0),
    ]
    assert_rows_equal(profile_with_distinct_counts(df), expected)
    assert_rows_equal(profile(df), [row[:4] for row in expected])
    assert_rows_equal(profile_during_action(df, rows_of), [row[:4] for row in expected])
    assert_rows_equal(
        profile_with_distinct_counts(df.filter("false")),
        [(*row[:2], 0, 0, 0) for row in expected],
    )


def test_packed_cells_round_trip_without_collisions(spark):
    # Synthetic edge cases: control characters and invalid UTF-8 bytes.
    cells = [
        None,
        b"",
        b"a",
        "订单🛒".encode(),
        b"\x1e",
        b"\x1f",
        b"a\x1f",
        b"\xe8",
        b"\xae\xa2",
    ]
    pairs = list(product(cells, cells))
    binary_df = make_df(spark, "a binary, b binary", pairs * 2)
    df = binary_df.selectExpr("string(a) AS a", "string(b) AS `b.c`")
    unpacked_df = unpack_cells(pack_cells(df, df.columns).distinct(), df.columns)
    assert unpacked_df.dtypes == df.dtypes
    expected = [
        [None if cell is None else cell.hex().upper() for cell in pair]
        for pair in pairs
    ]
    assert_rows_equal(unpacked_df.selectExpr("hex(a)", "hex(`b.c`)"), expected)


@pytest.mark.parametrize(("max_words", "most_rows"), [(1000, 1600), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    many_partitions, max_words, most_rows
):
    df = many_partitions.range(10_000).selectExpr("id", "nullif(id DIV 2, 0) AS k")
    keys_df = many_partitions.range(0, 5000, 10).selectExpr("int(nullif(id, 0)) AS k")
    (filtered_df,) = bloom_filter_by_keys([df], keys_df, "k", max_words)
    actual_ids = [row_id for row_id, _ in rows_of(filtered_df)]
    assert set(actual_ids) >= {row_id for row_id in range(10_000) if row_id % 20 < 2}
    assert len(set(actual_ids)) == len(actual_ids) <= most_rows
