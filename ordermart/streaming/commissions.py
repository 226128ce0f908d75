"""Streaming jobs for affiliate settlements and refund claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.cells import strip_tabs
from ordermart.functions.quoting import quote_identifiers
from ordermart.functions.values import money_sum
from ordermart.operators.cleaning import union_by_name
from ordermart.operators.joins import matching
from ordermart.operators.sessions import (
    aggregate_event_slots,
    merge_slots_into_sessions,
)
from ordermart.plans.current import (
    CLAIM_ORDER,
    DEAL_AMOUNTS,
    DEAL_ATTRIBUTES,
    LINE_KEY,
    SETTLEMENT_ORDER,
    compute_net_amounts,
    normalize_line_ids,
)
from ordermart.schemas import REFUNDS, SETTLEMENTS
from ordermart.streaming.job import StreamJob, touching_days
from ordermart.streaming.replay import replay_stores
from ordermart.workspace import stage


class NetCommissions(StreamJob):
    """Compute the net commission per order line from settlement and claim streams.

    State holds only each line's latest settlement and latest claim, so either may arrive first.
    """

    keys = LINE_KEY

    def updates(self, settlements: DataFrame, claims: DataFrame) -> DataFrame:
        settlement_columns = dict.fromkeys(
            [*SETTLEMENT_ORDER, *DEAL_ATTRIBUTES, *DEAL_AMOUNTS]
        )
        claim_columns = [*CLAIM_ORDER, *(f"returned_{name}" for name in DEAL_AMOUNTS)]
        events = union_by_name(
            normalize_line_ids(stream).selectExpr(
                *LINE_KEY, f"struct({quote_identifiers(columns)}) AS {name}"
            )
            for name, stream, columns in (
                ("settlement", settlements, settlement_columns),
                ("claim", claims, claim_columns),
            )
        )
        return compute_net_amounts(
            events.groupBy(*LINE_KEY)
            .agg(expr("max(settlement) AS settlement"), expr("max(claim) AS claim"))
            .filter("settlement IS NOT NULL")
            .selectExpr(
                *LINE_KEY, "settlement.*", "claim.*", "claim IS NOT NULL AS has_claim"
            )
        )


class DailyCommissions(StreamJob):
    """Aggregate settlements per affiliate and day, deduplicating redelivered events."""

    keys = ("affiliate", "day")

    def updates(self, settlements: DataFrame) -> DataFrame:
        return (
            settlements.withColumn("sub_order_id", strip_tabs("sub_order_id"))
            .select(*LINE_KEY, "affiliate", "settled_at", "deal_amount", "commission")
            .dropDuplicates()
            .groupBy("affiliate", expr("date(settled_at) AS day"))
            .agg(
                expr("count(*) AS events"),
                money_sum("deal_amount"),
                money_sum("commission"),
            )
        )


class AffiliateBursts(StreamJob):
    """Sessionize each affiliate's deals and flag sessions with many events as ``is_burst``.

    State is keyed by deal rather than by affiliate to avoid skew from high-volume affiliates. New
    deals can only extend or merge sessions, so each micro-batch reads and merges only the stored
    sessions from the surrounding days.
    """

    keys = ("affiliate", "session_start")
    sort_by = "first_day"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap_minutes: int = 30,
        min_burst_events: int = 5,
    ):
        super().__init__(spark, folder)
        self._gap_minutes = gap_minutes
        self._burst_events = min_burst_events

    def updates(self, settlements: DataFrame) -> DataFrame:
        events = (
            normalize_line_ids(settlements)
            .select("affiliate", *LINE_KEY, "created_at")
            .dropna()
        )
        return events.dropDuplicates()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        slots = aggregate_event_slots(
            batch_df, ["affiliate"], "created_at", self._gap_minutes
        )
        slots = stage(slots, self.spark)
        intervals = slots.drop("slot")
        nearby_sessions = None
        if self.table.exists():
            gap = f"INTERVAL '{self._gap_minutes:d}' MINUTE"
            affected_days = f"explode(sequence(date(first_at - {gap}), date(last_at + {gap}))) AS day"
            day_predicate = touching_days(
                slots.selectExpr(affected_days), "first_day", "last_day"
            )
            nearby_sessions = stage(
                matching(self.table.read(day_predicate), slots, ["affiliate"])
            )
            intervals = intervals.union(
                nearby_sessions.select(*self.keys, "session_end", "events")
            )
        sessions = merge_slots_into_sessions(
            intervals, ["affiliate"], self._gap_minutes
        ).selectExpr(
            "*",
            f"events >= {self._burst_events:d} AS is_burst",
            "date(session_start) AS first_day",
            "date(session_end) AS last_day",
        )
        self.table.upsert(sessions, label, also_clear=nearby_sessions)

    def result(self) -> DataFrame:
        return self.table.read().drop("first_day", "last_day")


def stream_net_commissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay settlements and claims as two streams and return the net commission per order line."""
    return replay_stores(
        NetCommissions(spark, output_dir), data_dir, SETTLEMENTS, REFUNDS
    )


def stream_daily_commissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the settlements as a stream and return the totals per affiliate and day."""
    return replay_stores(DailyCommissions(spark, output_dir), data_dir, SETTLEMENTS)


def stream_affiliate_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the settlements as a stream and return the sessions; a burst may indicate a campaign."""
    return replay_stores(AffiliateBursts(spark, output_dir), data_dir, SETTLEMENTS)
