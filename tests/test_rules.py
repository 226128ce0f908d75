"""Tests for business rules, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from hashlib import sha256

from ordermart.analytics import affiliates, fulfilment, history, items, promotions
from ordermart.plans import current, diagnostics, enrich, mart, upkeep
from ordermart.schemas import (
    AFFILIATES,
    CITIES,
    COUPONS,
    ORDERS,
    PLACE_ALIASES,
    PRODUCTS,
    REFUNDS,
    SETTLEMENTS,
    Lookup,
)
from ordermart.sources.catalog import Lookups, prepare_lookup
from tests.support import assert_rows_equal, make_df


def day(number: int, month: int = 1) -> datetime:
    return datetime(2024, month, number)


def snapshots(spark, columns: str, *rows):
    """Build an order store DataFrame. Each row defaults to a separate line of order A."""
    records = (
        {
            "row_id": index,
            "order_id": "A",
            "sub_order_id": str(index),
            "downloaded_at": day(1),
        }
        | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    )
    return make_df(spark, ORDERS.store_schema, records)


def entries(spark, lookup: Lookup, columns: str, *rows):
    schema = ", ".join(f"{name} string" for name in lookup.columns)
    records = (dict(zip(columns.split(), row)) for row in rows)
    return prepare_lookup(make_df(spark, schema, records), lookup)


def test_latest_orders_rank_by_order_id_then_download_time_then_row_id(spark):
    snapshots_df = snapshots(
        spark,
        "sub_order_id order_id downloaded_at status",
        ("moved", "9", day(1), "kept"),
        ("moved", "10", day(2), "dropped"),
        ("late", "A", day(2), None),
        ("late", "A", day(1), "dropped"),
        ("tied", "A", day(1), "dropped"),
        ("tied", "A", day(1), "kept"),
    )
    assert_rows_equal(
        current.get_latest_orders(snapshots_df).select("sub_order_id", "status"),
        [("moved", "kept"), ("late", None), ("tied", "kept")],
    )


def test_products_join_on_item_and_sku_without_fallback(spark):
    lines_df = snapshots(
        spark, "item_id sku_id", ("12", "3"), ("1", "23"), ("1", None), ("5", None)
    )
    product_rows = (
        ("1", "23", "pair"),
        ("1", None, "no SKU by mistake"),
        ("5", "-", "plain"),
    )
    products_df = entries(
        spark, PRODUCTS, "item_id sku_id product_group", *product_rows
    )
    assert_rows_equal(
        enrich.attach_products(lines_df, products_df).select(
            "item_id", "sku_id", "product_group"
        ),
        [("12", "3", None), ("1", "23", "pair"), ("1", "-", None), ("5", "-", "plain")],
    )


def test_voucher_amount_is_kept_on_one_row_of_lexicographically_last_line(spark):
    lines_df = snapshots(spark, "sub_order_id", ("9",), ("10",))
    coupons_df = entries(
        spark, COUPONS, "order_id voucher_amount", ("A", "5"), ("A", "20")
    )
    result_df = enrich.deduplicate_voucher_amount(
        enrich.attach_vouchers(lines_df, coupons_df), ["voucher_amount"]
    )
    assert_rows_equal(
        result_df.select("sub_order_id", "voucher_amount"),
        [("10", None), ("10", None), ("9", None), ("9", 20)],
    )


def test_affiliate_roster_ranks_by_leader_before_amount(spark):
    deals = [
        ("u", "L1", 70),
        ("u", "L2", 20),
        ("u", "L2", -5),
        ("v", "L9", 9),
        ("v", None, 1),
    ]
    schema = (
        "affiliate string, leader string, net_deal_amount int, settled_at timestamp_ntz"
    )
    lines_df = make_df(spark, schema, [*((*deal, day(1)) for deal in deals), (None,)])
    assert_rows_equal(
        mart.affiliate_roster(lines_df), [("u", "L2", 20), ("v", None, 1)]
    )


def test_mart_applies_two_alias_hops_while_resolve_aliases_follows_full_chain(spark):
    city_by_alias = {
        "Pd": "a",
        "Pa": "b",
        "Pb": "c",
        "Pc": "c",
        "Px": "y",
        "Py": "x",
        "Pn": None,
    }
    rows = ((key, "P", city) for key, city in city_by_alias.items())
    aliases_df = entries(
        spark, PLACE_ALIASES, "alias_key mapped_province mapped_city", *rows
    )
    lines_df = snapshots(
        spark, "province city district", ("P", "old", "d"), ("P", "x"), ("P", "n")
    )
    assert_rows_equal(
        enrich.apply_place_aliases(lines_df, aliases_df).select(
            "sub_order_id", "city", "district"
        ),
        [("0", "b", "d"), ("1", "y", None), ("2", None, None)],
    )
    assert_rows_equal(
        upkeep.resolve_aliases(lines_df, aliases_df),
        [
            ("0", "P", "c", 3, False),
            ("1", "P", "x", None, True),
            ("2", "P", None, 1, False),
        ],
    )


def test_recurring_state_starts_new_period(spark):
    versions = zip(
        "LLLLL", map(day, (1, 2, 3, 4, 6)), ("paid", "paid", None, "paid", "shipped")
    )
    snapshots_df = snapshots(spark, "sub_order_id downloaded_at status", *versions)
    assert_rows_equal(
        history.build_state_periods(snapshots_df).select(
            "period_no", "valid_from", "valid_to"
        ),
        [
            (1, day(1), day(3)),
            (2, day(3), day(4)),
            (3, day(4), day(6)),
            (4, day(6), None),
        ],
    )
    assert_rows_equal(
        history.compute_status_transitions(snapshots_df),
        [(None, "paid", "shipped", 1, 120.0, 1.0)],
    )


def test_line_appears_at_every_month_end_from_first_download(spark):
    versions = (
        ("L", day(29, 2), "paid"),
        ("L", day(1, 4), "done"),
        ("L", day(1, 5), "too late"),
    )
    snapshots_df = snapshots(spark, "sub_order_id downloaded_at status", *versions)
    states_df = history.get_month_end_states(
        snapshots_df, date(2024, 1, 15), date(2024, 4, 30)
    )
    monthly_status_df = states_df.selectExpr("month(month)", "status")
    assert_rows_equal(monthly_status_df, [(2, "paid"), (3, "paid"), (4, "done")])


def test_find_lost_fields_returns_latest_non_null_value(spark):
    versions = (
        ("L", day(1), "old", 1),
        ("L", day(2), "new", None),
        ("L", day(3), None, 2),
    )
    snapshots_df = snapshots(
        spark, "sub_order_id downloaded_at city quantity", *versions
    )
    assert_rows_equal(
        diagnostics.find_lost_fields(snapshots_df), [("L", "city", "new", day(2))]
    )


def test_abc_class_boundaries_are_exact(spark):
    sales = zip("abcd", map(Decimal, ("0.80", "0.15", "0.05", "0")))
    classes_df = items.assign_abc_classes(
        snapshots(spark, "item_id amount_payable", *sales)
    ).drop("amount")
    assert_rows_equal(
        classes_df, [("a", 1, 0.8, "A"), ("b", 2, 0.95, "B"), ("c", 3, 1.0, "C")]
    )


def test_backlog_counts_lines_from_payment_until_shipped_or_closed(spark):
    paid_df = snapshots(
        spark,
        "paid_at shipped_at closed_at amount_payable",
        (day(1), None, None, Decimal(1)),
        (day(3), None, day(5), Decimal(10)),
        (day(4), day(2), day(9), Decimal(100)),
    )
    backlog_df = fulfilment.compute_shipping_backlog(
        paid_df, date(2024, 1, 3), date(2024, 1, 5)
    )
    assert_rows_equal(
        backlog_df.selectExpr(
            "day(day)", "waiting_lines", "waiting_amount", "overdue_lines"
        ),
        [(3, 2, 11, 0), (4, 2, 11, 1), (5, 1, 1, 1)],
    )


def test_voucher_shares_sum_exactly_to_voucher_amount(spark):
    amounts = [("A", Decimal(5))] * 3 + [
        ("A", None),
        ("B", Decimal(0)),
        ("B", None),
        ("C", None),
    ]
    coupons_df = entries(
        spark, COUPONS, "order_id voucher_amount", ("A", "10"), ("B", "0.01")
    )
    lines_df = snapshots(spark, "order_id amount_payable", *amounts)
    assert_rows_equal(
        promotions.allocate_vouchers(lines_df, coupons_df).select(
            "sub_order_id", "voucher_share"
        ),
        zip("012345", map(Decimal, ("3.33", "3.33", "3.34", "0", "0", "0.01"))),
    )


def test_audit_sample_is_exact_for_large_affiliate(spark):
    deals_df = spark.range(30_001).selectExpr(
        "string(id) AS sub_order_id",
        "IF(id < 21, 'small', 'large') AS affiliate",
        "TIMESTAMP_NTZ '2024-01-01' AS settled_at",
        "1 AS net_commission",
    )

    def build_expected_sample(id_range: range, sample_size: int) -> list[tuple]:
        ids = sorted(
            map(str, id_range), key=lambda line_id: sha256(line_id.encode()).hexdigest()
        )
        return [(line_id, len(ids) / sample_size) for line_id in ids[:sample_size]]

    assert_rows_equal(
        affiliates.sample_deals_for_audit(deals_df, one_in=20).select(
            "sub_order_id", "weight"
        ),
        build_expected_sample(range(21), 2)
        + build_expected_sample(range(21, 30_001), 1499),
    )


def deals(spark, columns: str, *rows):
    """Build net deals from the given settlement rows. Each defaults to a separate order line."""
    records = (
        {"row_id": index, "sub_order_id": str(index), "settled_at": day(1)}
        | dict(zip(columns.split(), row))
        for index, row in enumerate(rows)
    )
    settlements_df = make_df(spark, SETTLEMENTS.store_schema, records)
    return current.compute_net_settlements(
        settlements_df, make_df(spark, REFUNDS.store_schema, [])
    )


def test_find_lost_fields_uses_only_earlier_downloads(spark):
    snapshots_df = snapshots(
        spark,
        "sub_order_id order_id downloaded_at city district",
        ("moved", "A", day(1), "earlier", None),
        ("moved", "B", day(2), None, None),
        ("moved", "A", day(3), "later", "later"),
    )
    assert_rows_equal(
        diagnostics.find_lost_fields(snapshots_df),
        [("moved", "city", "earlier", day(1))],
    )


def test_lookup_fanout_is_product_of_duplicate_key_counts(spark):
    lines_df = snapshots(
        spark,
        "order_id province city item_id amount_payable",
        ("A", "P", "C", "1", Decimal(10)),
        ("B", "P", "other", "1", None),
        ("C", "P", "other", "2", Decimal(10)),
    )
    lookups = Lookups(
        entries(
            spark, COUPONS, "order_id coupon_type", ("A", "x"), ("A", "y"), ("C", "x")
        ),
        entries(spark, AFFILIATES, "affiliate", ("u",)),
        entries(spark, PLACE_ALIASES, "alias_key"),
        entries(
            spark, CITIES, "province city area", *(("P", "C", area) for area in "xyz")
        ),
        entries(
            spark,
            PRODUCTS,
            "item_id sku_id product_group",
            ("1", "-", "x"),
            ("1", "-", "y"),
        ),
    )
    assert_rows_equal(
        diagnostics.find_lookup_fanout(
            lines_df, deals(spark, "affiliate", ("u",)), lookups
        ),
        [("A", "0", 12, 2, 1, 3, 2, 110), ("B", "1", 2, 1, 1, 1, 2, 0)],
    )


def test_order_inconsistencies_flag_value_and_timestamp_conflicts_but_not_nulls(spark):
    lines_df = snapshots(
        spark,
        "order_id shop ordered_at paid_at",
        ("A", "x", day(2), day(1)),
        ("A", "y", day(2), day(2)),
        ("B", "x", day(1), day(1)),
        ("B", None, None, day(1)),
    )
    assert_rows_equal(
        diagnostics.find_order_inconsistencies(lines_df),
        [("A", "differing shop", 2), ("A", "paid_at before ordered_at", 2)],
    )


def test_nickname_variants_are_grouped_ignoring_case_and_whitespace(spark):
    rows = [(name, Decimal(2)) for name in ("ann ", "ann ", "Ann", "a\u3000nn", "anne")]
    variants_df = affiliates.find_nickname_variants(
        deals(spark, "affiliate commission", *rows)
    )
    assert_rows_equal(
        variants_df.select(
            "affiliate", "deals", "usual_spelling", "spellings", "combined_commission"
        ),
        [
            (name, n, "ann ", 3, 8)
            for name, n in (("ann ", 2), ("Ann", 1), ("a\u3000nn", 1))
        ],
    )


def test_history_of_skewed_line_is_tracked_across_blocks(many_partitions):
    def make_timestamp(number: int) -> datetime:
        return day(1) + timedelta(microseconds=number)

    versions = [
        ("busy", make_timestamp(n), "ab"[n // 1000 % 2] if n < 3000 else "a")
        for n in range(9000)
    ]
    versions += [
        ("busy", make_timestamp(9000), "c"),
        ("calm", day(1), "c"),
        ("a", day(1), "a"),
    ]
    snapshots_df = snapshots(
        many_partitions, "sub_order_id downloaded_at status", *versions
    )
    block_counts = (
        history._with_range_blocks(snapshots_df).groupBy("_range").count().collect()
    )
    assert max(block["count"] for block in block_counts) < len(versions) / 4

    period_starts = [make_timestamp(n) for n in (0, 1000, 2000, 9000)]
    assert_rows_equal(
        history.build_state_periods(snapshots_df, ["status"]),
        [
            ("busy", *row)
            for row in zip(
                (1, 2, 3, 4), period_starts, [*period_starts[1:], None], "abac"
            )
        ]
        + [("calm", 1, day(1), None, "c"), ("a", 1, day(1), None, "a")],
    )
    assert_rows_equal(
        history.detect_field_changes(snapshots_df),
        [
            ("busy", make_timestamp(n), "status", make_timestamp(n - 1), "altered")
            for n in (1000, 2000, 9000)
        ],
    )
    transitions_df = history.compute_status_transitions(snapshots_df).select(
        "from_status", "to_status", "moves"
    )
    assert_rows_equal(transitions_df, [("a", "b", 1), ("b", "a", 1), ("a", "c", 1)])
