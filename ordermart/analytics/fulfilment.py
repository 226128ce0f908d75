"""Time to pay, ship and close order lines, and the shipping backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.functions.times import seconds_between
from ordermart.functions.values import count_sum, money_sum, safe_divide
from ordermart.operators.joins import lookup
from ordermart.operators.percentiles import exact_percentiles
from ordermart.plans.current import read_lines, read_paid_lines
from ordermart.workspace import checkpoint

STAGES = {
    "pay": ("ordered_at", "paid_at"),
    "ship": ("paid_at", "shipped_at"),
    "close": ("shipped_at", "closed_at"),
}
PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def compute_stage_durations(lines: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of each stage's duration per shop.

    Negative durations are counted separately and excluded from the statistics.
    """
    stack_args = ", ".join(
        f"'{name}', {start}, {end}" for name, (start, end) in STAGES.items()
    )
    group_keys = ["shop", "stage"]
    duration_counts = checkpoint(
        lines.selectExpr(
            "shop", f"stack({len(STAGES)}, {stack_args}) AS (stage, began, ended)"
        )
        .dropna(subset=["began", "ended"])
        .groupBy(*group_keys, seconds_between("began", "ended").alias("seconds"))
        .agg(expr("count(*) AS times"))
    )
    valid_count_sql = "IF(seconds >= 0, times, 0)"
    totals = duration_counts.groupBy(*group_keys).agg(
        count_sum(valid_count_sql, "lines"),
        count_sum("IF(seconds < 0, times, 0)", "negative_lines"),
        safe_divide(
            f"sum(seconds * {valid_count_sql})", f"sum({valid_count_sql})"
        ).alias("mean_seconds"),
    )
    percentiles = exact_percentiles(
        duration_counts.filter("seconds >= 0"),
        group_keys,
        "seconds",
        "times",
        PERCENTILES,
    )
    return lookup(totals, percentiles, group_keys, null_safe=True)


def compute_shipping_backlog(
    paid_lines: DataFrame, first_day: date, last_day: date, overdue_days: int = 3
) -> DataFrame:
    """Compute each shop's end-of-day backlog of unshipped lines.

    To avoid exploding each line into one row per day, the backlog is a running sum of deltas. A
    line is added to the waiting totals on its payment date and to the overdue count when it becomes
    overdue, then subtracted from both when it is shipped or closed.
    """
    first_day_sql = f"DATE '{first_day}'"
    last_day_sql = f"DATE '{last_day}'"
    wait_intervals = paid_lines.groupBy(
        "shop",
        expr("date(paid_at) AS began"),
        expr("date(coalesce(shipped_at, closed_at)) AS ended"),
    ).agg(expr("count(*) AS lines"), money_sum("amount_payable", "amount"))
    daily_deltas = checkpoint(
        wait_intervals.selectExpr(
            "*",
            f"greatest(began, coalesce(ended, date_add({last_day_sql}, 1))) AS over",
            f"date_add(began, {overdue_days:d}) AS due",
        )
        .selectExpr(
            "shop",
            """stack(3,
                     began, lines, amount, 0L,
                     least(due, over), 0L, NULL, lines,
                     over, -lines, 0 - amount, -lines) AS (day, waiting, value, overdue)""",
        )
        .groupBy("shop", expr(f"greatest(day, {first_day_sql}) AS day"))
        .agg(count_sum("waiting"), money_sum("value"), count_sum("overdue"))
    )
    days_sql = (
        f"explode(sequence({first_day_sql}, {last_day_sql}, INTERVAL '1' DAY)) AS day"
    )
    date_spine = daily_deltas.select("shop").distinct().selectExpr("shop", days_sql)
    shop_window = "OVER (PARTITION BY shop ORDER BY day)"
    return lookup(date_spine, daily_deltas, ["shop", "day"], null_safe=True).selectExpr(
        "shop",
        "day",
        f"coalesce(sum(waiting) {shop_window}, 0) AS waiting_lines",
        f"coalesce(sum(value) {shop_window}, 0) AS waiting_amount",
        f"coalesce(sum(overdue) {shop_window}, 0) AS overdue_lines",
    )


def fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each shop's order lines take to be paid, shipped and closed."""
    return compute_stage_durations(read_lines(spark, data_dir))


def daily_shipping_backlog(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 8, 31),
) -> DataFrame:
    """Report each shop's paid but unshipped lines at the end of each day."""
    return compute_shipping_backlog(
        read_paid_lines(spark, data_dir), first_day, last_day
    )
