"""Revenue and cost reports for affiliates and their team leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.times import truncate_to_month, calendar_months_between
from ordermart.functions.values import count_sum, money_sum, safe_divide
from ordermart.operators.joins import lookup
from ordermart.plans.current import (
    DEAL_AMOUNTS,
    net_commissions,
    read_paid_lines,
    with_affiliate_cost,
)
from ordermart.sources.tables import save_table


def build_monthly_statements(deals: DataFrame) -> DataFrame:
    """Compute the monthly and cumulative commission owed to each affiliate.

    Claims are attributed to the settlement month of the original deal.
    """
    running_total_sql = (
        "sum(net_commission) OVER (PARTITION BY affiliate ORDER BY month)"
    )
    return (
        deals.groupBy("affiliate", truncate_to_month("settled_at").alias("month"))
        .agg(
            expr("count(*) AS deals"),
            expr("count_if(has_claim) AS claimed_deals"),
            *(money_sum(f"net_{name}") for name in DEAL_AMOUNTS),
        )
        .selectExpr("*", f"{running_total_sql} AS commission_to_date")
    )


def score_leaders(deals: DataFrame) -> DataFrame:
    """Compute affiliate count, net sales, cost, claim rate and top-affiliate share per leader."""
    affiliate_totals = deals.groupBy("leader", "affiliate").agg(
        expr("count(*) AS own_deals"),
        expr("count_if(has_claim) AS claims"),
        money_sum("net_deal_amount", "amount"),
        money_sum("net_commission + net_service_fee", "cost"),
    )
    return affiliate_totals.groupBy("leader").agg(
        count_sum("own_deals", "deals"),
        expr("count(*) AS affiliates"),
        money_sum("amount", "net_deal_amount"),
        money_sum("cost"),
        safe_divide("sum(claims)", "sum(own_deals)").alias("claim_rate"),
        expr("min_by(affiliate, struct(0 - amount, affiliate)) AS top_affiliate"),
        safe_divide("max(amount)", "greatest(sum(amount), 0)").alias("top_share"),
    )


def compute_affiliate_shares(paid_lines: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute total sales, affiliate sales and affiliate cost per item."""
    return (
        with_affiliate_cost(paid_lines.filter("item_id IS NOT NULL"), deals)
        .groupBy("item_id")
        .agg(
            expr("count(*) AS lines"),
            money_sum("amount_payable", "amount"),
            expr("count(affiliate_cost) AS promoted_lines"),
            money_sum(
                "IF(affiliate_cost IS NULL, 0, amount_payable)", "promoted_amount"
            ),
            money_sum("affiliate_cost", "cost"),
        )
        .withColumn("cost_rate", safe_divide("cost", "greatest(promoted_amount, 0)"))
    )


def compute_cohort_retention(deals: DataFrame) -> DataFrame:
    """Compute monthly affiliate retention, with cohorts defined by the month of the first deal."""
    monthly_activity = (
        deals.groupBy("affiliate", truncate_to_month("settled_at").alias("month"))
        .agg(money_sum("net_commission"))
        .selectExpr("*", "min(month) OVER (PARTITION BY affiliate) AS cohort_month")
    )
    # Every member is active in the cohort's first month, so the maximum count is the cohort size.
    return (
        monthly_activity.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(expr("count(*) AS active_affiliates"), money_sum("net_commission"))
        .selectExpr(
            "*",
            "max(active_affiliates) OVER (PARTITION BY cohort_month) AS cohort_size",
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_affiliates",
            "active_affiliates / cohort_size AS retention",
            "net_commission",
        )
    )


def sample_deals_for_audit(deals: DataFrame, one_in: int) -> DataFrame:
    """Sample one in ``one_in`` deals per affiliate (at least one), with a sampling ``weight``.

    Deals are selected by the lowest SHA-256 hash of their line id, so the sample is reproducible.
    Hashes are uniformly distributed, so their first three hex digits split even the largest
    affiliate into 4,096 balanced buckets. Only buckets that contribute to the sample are ranked.
    """
    bucketed_deals = deals.selectExpr(
        "sub_order_id",
        "affiliate",
        "settled_at",
        "net_commission",
        "left(sha2(sub_order_id, 256), 3) AS bucket",
    )
    sample_buckets = (
        bucketed_deals.groupBy("affiliate", "bucket")
        .agg(expr("count(*) AS held"))
        .selectExpr(
            "affiliate",
            "bucket",
            "sum(held) OVER (PARTITION BY affiliate ORDER BY bucket) - held AS ahead",
            "sum(held) OVER (PARTITION BY affiliate) AS deals",
        )
        .selectExpr("*", f"(deals + {one_in - 1:d}) DIV {one_in:d} AS chosen")
        .filter("ahead < chosen")
    )
    bucket_window = "PARTITION BY affiliate, bucket ORDER BY sha2(sub_order_id, 256)"
    return (
        lookup(bucketed_deals, sample_buckets, ["affiliate", "bucket"])
        .filter("chosen IS NOT NULL")
        .selectExpr("*", f"ahead + row_number() OVER ({bucket_window}) AS position")
        .filter("position <= chosen")
        .selectExpr(*bucketed_deals.drop("bucket").columns, "deals / chosen AS weight")
    )


def find_nickname_variants(deals: DataFrame) -> DataFrame:
    """Map nicknames that differ only in case or whitespace to the spelling with the most deals."""
    spellings = (
        deals.groupBy("affiliate")
        .agg(expr("count(*) AS deals"), money_sum("net_commission"))
        .selectExpr(
            "*", r"lower(regexp_replace(affiliate, r'[\s\p{Z}]', '')) AS folded"
        )
    )
    variant_groups = spellings.groupBy("folded").agg(
        expr("min_by(affiliate, struct(-deals, affiliate)) AS usual_spelling"),
        expr("count(*) AS spellings"),
        money_sum("net_commission", "combined_commission"),
    )
    return (
        lookup(spellings, variant_groups, ["folded"])
        .filter("spellings > 1")
        .drop("folded")
    )


def affiliate_monthly_statement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each affiliate's monthly statement, partitioned by month."""
    statements = build_monthly_statements(net_commissions(spark, data_dir))
    return save_table(statements, output, "statements", ["month"])


def leader_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team leaders by affiliate count, net sales, cost and top-affiliate share."""
    return score_leaders(net_commissions(spark, data_dir))


def affiliate_share_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each item's affiliate-attributed sales and their cost."""
    return compute_affiliate_shares(
        read_paid_lines(spark, data_dir), net_commissions(spark, data_dir)
    )


def affiliate_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many affiliates are active in each month after their first deal."""
    return compute_cohort_retention(net_commissions(spark, data_dir))


def commission_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Return a reproducible sample of deals, stratified by affiliate, for external audits."""
    return sample_deals_for_audit(net_commissions(spark, data_dir), one_in)


def affiliate_nickname_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find affiliates whose commission is split across multiple spellings of one nickname."""
    return find_nickname_variants(net_commissions(spark, data_dir))
