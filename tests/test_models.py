"""Tests that evaluate models and estimates on held-out data or against exact values."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from ordermart.analytics import summaries
from ordermart.expected import expected_sql
from ordermart.models import (
    forecast,
    grouping,
    messages,
    recommend,
    refunds,
    segments,
    suspicion,
)
from ordermart.models.persistence import load_model
from ordermart.plans.current import net_commissions, read_paid_lines
from ordermart.schemas import ORDERS, PRODUCTS, REFUNDS, SETTLEMENTS
from ordermart.sources.catalog import Stores, read_lookup
from tests.support import assert_rows_equal, create_duckdb, make_df, rows_of


def query_expected_df(data_dir: str, name: str, columns: str = "*") -> pd.DataFrame:
    return (
        create_duckdb(data_dir)
        .execute(f"SELECT {columns} FROM ({expected_sql(name)})")
        .df()
    )


def test_refund_model_meets_auc_and_calibration_thresholds(spark, large_data):
    scored = refunds.predict_refunds(spark, large_data).toPandas()
    paid = query_expected_df(large_data, "paid_lines", "ordered_at, refund_amount")
    assert (
        scored.sub_order_id.is_unique
        and len(scored) == (paid.ordered_at >= "2024-06-01").sum()
    )

    ranks = scored.refund_probability.rank()
    refunded = scored.refunded
    roc_auc = (ranks[refunded].mean() - (refunded.sum() + 1) / 2) / (~refunded).sum()
    assert roc_auc >= 0.62
    train_refund_rate = (
        paid[paid.ordered_at < "2024-06-01"].refund_amount.notna().mean()
    )
    assert scored.refund_probability.mean() == pytest.approx(
        train_refund_rate, abs=0.03
    )


def test_refund_scores_have_no_target_leakage(spark, awkward_data):
    paid_df = read_paid_lines(spark, awkward_data)
    products_df = read_lookup(spark, awkward_data, PRODUCTS)
    altered_label_expr = (
        "IF(ordered_at < '2024-06-01', refund_amount, 1) AS refund_amount"
    )
    scores = [
        rows_of(
            refunds.score_refunds(df, products_df, date(2024, 6, 1)).drop("refunded")
        )
        for df in (
            paid_df,
            paid_df.selectExpr("* EXCEPT (refund_amount)", altered_label_expr),
        )
    ]
    assert_rows_equal(*scores)
    assert scores[0] and all(0 <= score <= 1 for _, score in scores[0])


def test_predicts_discount_groups_for_held_out_orders(spark, large_data, tmp_path):
    predictions = grouping.predict_discount_group(
        spark, large_data, str(tmp_path)
    ).toPandas()
    labeled = predictions.dropna(subset="known_group")
    assert predictions.order_id.is_unique and predictions.predicted_group.notna().all()
    assert (labeled.predicted_group == labeled.known_group).mean() >= 0.8

    unseen_df = make_df(spark, "text string", [("",), ("never seen:1",)])
    groups = rows_of(
        load_model(spark, str(tmp_path)).transform(unseen_df), "predicted_group"
    )
    assert {group for (group,) in groups} <= set(labeled.known_group)


def test_predicts_product_groups_for_held_out_items(spark, large_data):
    items = grouping.predict_product_group(spark, large_data).toPandas()
    held_out = items[items.role == "test"]
    assert (
        items.predicted_group.notna().all()
        and held_out.item_id.str[-1].isin(["0", "5"]).all()
    )
    assert (held_out.predicted_group == held_out.known_group).mean() >= 0.7


@pytest.mark.parametrize("examples, group", [([], None), ([("", "only")], "only")])
def test_group_prediction_handles_empty_or_single_class_training_data(
    spark, examples, group
):
    train_df = make_df(spark, "text string, known_group string", examples)
    unlabeled_df = make_df(spark, "id int, text string", [(1, "x"), (2, "长一点的")])
    predictions_df = grouping.propose_groups(
        train_df, unlabeled_df, grouping.TITLE_TERMS, None
    )
    assert_rows_equal(predictions_df, [(1, group), (2, group)])


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, large_data):
    lines = query_expected_df(
        large_data, "current_order_lines", "shop, order_id, ordered_at"
    ).dropna()
    daily_orders = (
        lines.groupby(["shop", lines.ordered_at.dt.date]).order_id.nunique().to_dict()
    )
    rows = forecast.forecast_shop_orders(spark, large_data).collect()
    start_date = date(2024, 7, 15)
    assert len(rows) == 14 * lines.shop.nunique()

    model_error = baseline_error = 0
    for shop, day, actual, predicted in rows:
        assert actual == daily_orders.get((shop, day), 0) and predicted >= 0
        same_weekday = start_date + timedelta((day - start_date).days % 7 - 7)
        model_error += abs(actual - predicted)
        baseline_error += abs(actual - daily_orders.get((shop, same_weekday), 0))
    assert model_error <= baseline_error


def test_forecast_for_new_shop_uses_only_history_before_cutoff(spark):
    orders = [
        ("young", "1", 9),
        ("young", "2", 9),
        ("young", "3", 10),
        ("later", "4", 10),
    ]
    rows = [(shop, order, datetime(2024, 1, day)) for shop, order, day in orders]
    lines_df = make_df(
        spark, "shop string, order_id string, ordered_at timestamp_ntz", rows
    )
    assert_rows_equal(
        forecast.forecast_orders(lines_df, date(2024, 1, 10), 8).drop("day"),
        [("young", 1, 2.0), *[("young", 0, 2.0)] * 7],
    )


@pytest.mark.parametrize("size", ["small_data", "large_data"])
def test_segments_have_low_within_cluster_variance(request, spark, size, tmp_path):
    result = segments.segment_affiliates(
        spark, request.getfixturevalue(size), str(tmp_path)
    )
    result = result.toPandas()
    points = np.c_[
        np.log1p(result.deals), np.log1p(result.mean_amount.clip(0)), result.claim_rate
    ]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.55 * (points**2).sum()

    saved_centroids = pd.read_parquet(next(tmp_path.glob("batch-*"))).sort_values(
        "segment"
    )
    np.testing.assert_allclose(
        saved_centroids[list(segments.FEATURES)], centroids, atol=1e-9
    )


def test_affiliates_with_identical_features_share_a_segment(spark):
    schema = "affiliate string, deals bigint, mean_amount double, claim_rate double"
    features_df = make_df(spark, schema, [(name, 3, -0.1, 1 / 3) for name in "abc"])
    assert (
        len(set(rows_of(segments.assign_segments(features_df, 5), "segment", "volume")))
        == 1
    )


def test_recommendations_outperform_popularity_baseline(spark, large_data):
    deals = query_expected_df(
        large_data, "net_commissions", "affiliate, item_id, settled_at"
    ).dropna()
    is_train = deals.settled_at < "2024-07-01"
    sold = deals[is_train].groupby("affiliate").item_id.agg(set).to_dict()
    held_out_pairs = set(zip(deals[~is_train].affiliate, deals[~is_train].item_id))
    popularity = Counter(item for items in sold.values() for item in items)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))
    baseline_pairs = {
        (affiliate, item)
        for affiliate, items in sold.items()
        for item in [item for item in popular_items if item not in items][:10]
    }

    actual_df = recommend.recommend_items_to_affiliates(spark, large_data)
    recommended = set(rows_of(actual_df, "affiliate", "item_id"))
    assert Counter(affiliate for affiliate, _ in recommended) == dict.fromkeys(sold, 10)
    assert all(
        item in popularity and item not in sold[affiliate]
        for affiliate, item in recommended
    )
    assert len(recommended & held_out_pairs) > len(baseline_pairs & held_out_pairs)


def test_recommendations_match_brute_force_scoring(many_partitions, tiny_data):
    sales_df = recommend.build_interactions(net_commissions(many_partitions, tiny_data))
    affiliates_df, items_df = recommend.fit_latent_factors(sales_df)
    sold = set(rows_of(sales_df, "affiliate", "item_id"))
    item_factors = rows_of(items_df, "item_id", "factors")
    expected = []
    for affiliate, affiliate_vector in rows_of(affiliates_df, "affiliate", "factors"):
        scores = {
            item: float(np.cumsum(np.multiply(affiliate_vector, item_vector))[-1])
            for item, item_vector in item_factors
            if (affiliate, item) not in sold
        }
        top_k = sorted(scores, key=lambda item: (-scores[item], item))[:4]
        expected += [
            (affiliate, rank, item, scores[item])
            for rank, item in enumerate(top_k, start=1)
        ]
    assert_rows_equal(
        recommend.rank_unsold_items(sales_df, affiliates_df, items_df, top=4), expected
    )


@pytest.mark.parametrize("circles", [1, 8])
def test_items_ranked_low_for_cluster_are_still_recommended(many_partitions, circles):
    # Integer factors give exact scores and many ties. Affiliate 0 has sold all but two items.
    rng = np.random.default_rng(5)
    affiliate_factors = rng.integers(-3, 4, (40, 4))
    item_factors = rng.integers(-3, 4, (300, 4)) * rng.integers(1, 4, (300, 1))
    affiliate_factors[1] = 0
    sold = [rng.choice(300, 5 if i else 298, replace=False).tolist() for i in range(40)]
    expected = []
    for affiliate, scores in enumerate((affiliate_factors @ item_factors.T).tolist()):
        top_k = sorted(
            (-scores[item], item) for item in set(range(300)) - set(sold[affiliate])
        )[:10]
        expected += [
            (affiliate, rank, item, float(scores[item]))
            for rank, (_, item) in enumerate(top_k, 1)
        ]

    def make_factors_df(
        id_column: str, vectors: np.ndarray, interaction_counts: list[int]
    ):
        rows = zip(
            range(len(vectors)), interaction_counts, vectors.astype(float).tolist()
        )
        return make_df(
            many_partitions,
            f"{id_column} int, partners bigint, factors array<float>",
            rows,
        )

    sales = [
        (affiliate, item) for affiliate, items in enumerate(sold) for item in items
    ]
    popularity = Counter(item for _, item in sales)
    sales_df = make_df(many_partitions, "affiliate int, item_id int", sales)
    affiliates_df = make_factors_df(
        "affiliate", affiliate_factors, list(map(len, sold))
    )
    items_df = make_factors_df(
        "item_id", item_factors, [popularity[item] for item in range(300)]
    )
    assert_rows_equal(
        recommend.rank_unsold_items(sales_df, affiliates_df, items_df, 10, circles, 20),
        expected,
    )


def test_low_norm_items_are_pruned_before_scoring(many_partitions, monkeypatch):
    # Items 0 to 39 have large norms. The top items for "plain" are in the second item block.
    item_factors = [(1.0 + i, 100.0 - i) for i in range(40)] + [(1 / 64, 0.0)] * 160
    affiliate_factors = {
        "plain": (1.0, 0.0),
        "busy": (1.0, 0.0),
        "contrary": (-1.0, 0.0),
    }
    sales = [("plain", 39), *(("busy", item) for item in range(199)), ("contrary", 40)]
    sales_df = make_df(many_partitions, "affiliate string, item_id int", sales)
    affiliates_df = make_df(
        many_partitions,
        "affiliate string, factors array<float>",
        affiliate_factors.items(),
    )
    items_df = make_df(
        many_partitions, "item_id int, factors array<float>", enumerate(item_factors)
    )
    blocks_scored = Counter()
    original_scorer = recommend._score_visits

    def spy_scorer(requests_df, *args):
        blocks_scored.update(
            affiliate for (affiliate,) in rows_of(requests_df, "affiliate")
        )
        return original_scorer(requests_df, *args)

    monkeypatch.setattr(recommend, "_TASK_ROWS", 32)
    monkeypatch.setattr(recommend, "_score_visits", spy_scorer)
    actual_df = recommend.rank_unsold_items(
        sales_df, affiliates_df, items_df, top=2, circles=2, candidates=8
    )
    expected = [
        ("plain", 1, 38, 39.0),
        ("plain", 2, 37, 38.0),
        ("busy", 1, 199, 1 / 64),
    ]
    assert_rows_equal(
        actual_df,
        [*expected, ("contrary", 1, 41, -1 / 64), ("contrary", 2, 42, -1 / 64)],
    )
    assert blocks_scored == {"plain": 2, "busy": 7, "contrary": 7}


def test_least_sold_item_contributes_to_recommendations(spark):
    sales = [("wide", f"own{i}") for i in range(5)] * 2 + [("wide", "sixth")]
    sales += [(f"peer{i}", item) for i in range(4) for item in ("sixth", "wanted")]
    sales += [(f"other{i}", f"popular{i % 3}") for i in range(30)]
    deals_df = make_df(spark, "affiliate string, item_id string", sales)
    actual_df = recommend.recommend_items(deals_df, top=1)
    assert rows_of(actual_df.where("affiliate = 'wide'"), "item_id") == [("wanted",)]
    assert (
        recommend.recommend_items(deals_df.limit(0), top=1).dtypes == actual_df.dtypes
    )


def test_concatenated_requests_are_split_and_near_duplicates_merged(spark):
    # These buyer messages are synthetic.
    wrap, call = "gift wrap please", "call me first"
    messages_and_topics = [
        *[(wrap, [wrap]), (call, [call])] * 20,
        *[
            (f"{wrap} {call}", [wrap, call]),
            (f"{call} {call}", [call]),
            ("na na", [None]),
        ]
        * 4,
        (f"{call}  {wrap} {call}", [wrap, call]),
        ("Gift-wrap please", [wrap]),
        ("gift wrap pleese", [wrap]),
        *[("None", [None]), ("by chance", [None])] * 4,
    ]
    texts, topics = zip(*messages_and_topics)
    lines_df = make_df(spark, "order_id int, buyer_message string", enumerate(texts))
    assert_rows_equal(
        messages.tag_orders(lines_df, min_orders=3, min_share=0.1).select(
            "order_id", "topic"
        ),
        [
            (order, topic)
            for order, order_topics in enumerate(topics)
            for topic in order_topics
        ],
    )


def test_rare_topics_are_detected_alongside_frequent_topics(spark, monkeypatch):
    # These buyer messages are synthetic.
    wrap = "gift wrap please"
    ring = "ring the bell twice"
    texts = [
        *[ring] * 3,
        f"{wrap} {ring}",
        f"no peanuts, {wrap}, a red bow",
        f"no {wrap}",
    ]
    lines_df = make_df(
        spark, "order_id int, buyer_message string", enumerate(texts + [wrap] * 3000)
    )
    monkeypatch.setattr(messages, "read_lines", lambda *_: lines_df)
    assert_rows_equal(
        messages.buyer_message_topics(spark, "unused").where(
            f"order_id < {len(texts)}"
        ),
        [(order, ring, order != 3, 4) for order in range(4)]
        + [(order, wrap, True, 3002) for order in (3, 4)]
        + [(4, None, False, None), (5, None, True, None)],
    )


def test_shared_parcel_is_flagged_by_either_tracking_number(spark):
    tracking_numbers = [("shared", "own1"), ("own2", "shared"), ("own3", "own4")]
    ids = [{"row_id": n, "order_id": str(n), "sub_order_id": str(n)} for n in range(3)]
    lines = [
        row | {"tracking_no": order_tracking_no, "line_tracking_no": line_tracking_no}
        for row, (order_tracking_no, line_tracking_no) in zip(ids, tracking_numbers)
    ]
    settlements = [row | {"affiliate": row["order_id"]} for row in ids]
    stores = Stores(
        make_df(spark, ORDERS.store_schema, lines),
        make_df(spark, SETTLEMENTS.store_schema, settlements),
        make_df(spark, REFUNDS.store_schema, []),
    )
    flag_counts_df = suspicion.count_flagged_orders(stores).select(
        "affiliate", "shared_parcel"
    )
    assert_rows_equal(flag_counts_df, [("0", 1), ("1", 1), ("2", 0)])


def test_recurring_requests_become_topics(spark):
    # These buyer messages are synthetic.
    texts = [
        *["送人的，帮忙写张卡片"] * 3,
        "Gift wrap please! 周末再送",
        "周末再送\ngift wrap please",
        "周末再送；门铃坏了 gift wrap please.",
        "只说一次",
        "!!",
        None,
    ]
    lines_df = make_df(
        spark, "order_id int, buyer_message string", [*enumerate(texts), (0, texts[0])]
    )
    wrap, weekend = "gift wrap please", "周末再送"
    assert_rows_equal(
        messages.tag_orders(lines_df, min_orders=3),
        [(order, "帮忙写张卡片", True, 3) for order in (0, 1, 2)]
        + [(order, wrap, order == 3, 3) for order in (3, 4, 5)]
        + [(order, weekend, order != 3, 3) for order in (3, 4, 5)]
        + [(5, None, False, None)]
        + [(order, None, True, None) for order in (6, 7)],
    )


def test_injected_order_fraud_is_flagged_for_review(spark):
    # Each synthetic suspect has one risk signal on every order; "unlucky" has one refunded order.
    names = [*(f"honest{i}" for i in range(30)), *suspicion.RISK_SIGNALS]
    lines, settlements = [], []
    for i, name in enumerate([*(name for name in names for _ in range(12)), "unlucky"]):
        interval = timedelta(minutes=1 if name == "burst" else 600)
        ts = datetime(2024, 1, 1) + i * interval
        ids = {"row_id": i, "order_id": str(i), "sub_order_id": str(i)}
        refunded = name in ("refund", "unlucky") or i % 10 == 0
        line = {
            "downloaded_at": ts,
            "refund_amount": Decimal(1) if refunded else None,
            "tracking_no": "one" if name == "shared_parcel" else str(i),
            "district": "one" if name == "same_place" else str(i % 11),
        }
        lines.append({**ids, **line})
        settlements.append(
            {**ids, "affiliate": name, "created_at": ts, "settled_at": ts}
        )
    stores = Stores(
        make_df(spark, ORDERS.store_schema, lines),
        make_df(spark, SETTLEMENTS.store_schema, settlements),
        make_df(spark, REFUNDS.store_schema, []),
    )
    scored_df = suspicion.score_affiliates(
        suspicion.count_flagged_orders(stores), threshold=10
    )
    assert scored_df.count() == len(names) + 1
    flagged_df = scored_df.where("needs_review").select("affiliate", "main_reason")
    assert_rows_equal(flagged_df, zip(suspicion.RISK_SIGNALS, suspicion.RISK_SIGNALS))


def test_every_affiliate_is_scored_on_edge_case_data(spark, awkward_data):
    scored = suspicion.suspicious_affiliates(spark, awkward_data).toPandas()
    deals = query_expected_df(awkward_data, "net_commissions")
    assert sorted(scored.affiliate) == sorted(deals.affiliate.unique())
    assert float(scored.net_commission.sum()) == pytest.approx(
        float(deals.net_commission.sum())
    )
    assert (
        np.isfinite(scored.score).all() and scored.filter(like="_rate").max().max() <= 1
    )


@pytest.mark.parametrize("size", ["awkward_data", "large_data"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    request, spark, size
):
    data_dir = request.getfixturevalue(size)
    amounts = defaultdict(list)
    from_clause = (
        f"FROM ({expected_sql('grouped_paid_lines')}) WHERE amount_payable IS NOT NULL"
    )
    result = create_duckdb(data_dir).execute(
        f"SELECT product_group, amount_payable {from_clause}"
    )
    for group, amount in result.fetchall():
        amounts[group].append(amount)

    rows = summaries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.product_group: row.lines for row in rows} == {
        g: len(a) for g, a in amounts.items()
    }
    for row in rows:
        values = sorted(amounts[row.product_group])
        tolerance = 0.01 * row.lines + 1
        for name, fraction in summaries.QUANTILES.items():
            min_rank = values.index(row[name]) + 1
            max_rank = min_rank + values.count(row[name]) - 1
            assert min_rank - tolerance <= fraction * row.lines <= max_rank + tolerance


def test_sketches_are_compact_accurate_and_ignore_duplicates(spark):
    snapshots_df = spark.range(200_000).selectExpr(
        "'s' AS shop",
        "TIMESTAMP_NTZ '2024-01-01' AS ordered_at",
        "string(id DIV 2) AS order_id",
        "string(id) AS sub_order_id",
        "string(NULL) AS item_id",
    )
    partials = [
        summaries.build_daily_sketches(snapshots_df.where(f"id {bound}"))
        for bound in ("< 15e4", "> 5e4")
    ]
    full_sketch_df = summaries.build_daily_sketches(snapshots_df)
    assert len(full_sketch_df.first().lines) < 70_000

    estimates = rows_of(summaries.estimate_distinct_counts(full_sketch_df))
    assert_rows_equal(
        summaries.estimate_distinct_counts(partials[0].union(partials[1])), estimates
    )
    assert estimates[0][3:] == pytest.approx((100_000, 200_000, 0), rel=0.05)
