"""Daily order forecasts per shop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermart.plans.current import read_lines
from ordermart.workspace import checkpoint

_HALF_LIFE_DAYS = 42  # An observation's weight halves after this many days.
_BASELINE_QUANTILE = (
    0.9  # Days above this quantile for their weekday are treated as promotions.
)


def forecast_orders(lines: DataFrame, start_date: date, horizon_days: int) -> DataFrame:
    """Return forecast and actual daily orders for each shop with orders before ``start_date``.

    The forecast covers ``horizon_days`` days. Each is the exponentially weighted mean of the same
    weekday since the shop's first order. Promotion spikes are first capped at a baseline level,
    since they do not recur the following week.
    """
    start_sql = f"DATE '{start_date}'"
    daily_orders = checkpoint(
        lines.dropna(subset=["shop", "ordered_at"])
        .groupBy("shop", expr("date(ordered_at) AS day"))
        .agg(expr("count(DISTINCT order_id) AS orders"))
    )
    daily_series = (
        daily_orders.groupBy("shop")
        .agg(expr("min(day) AS opened"))
        .filter(f"opened < {start_sql}")
        .selectExpr(
            "shop",
            f"explode(sequence(opened, date_add({start_sql}, {horizon_days - 1:d}))) AS day",
        )
        .join(daily_orders, ["shop", "day"], "left")
        .selectExpr(
            "shop",
            "day",
            "coalesce(orders, 0) AS actual_orders",
            f"IF(day < {start_sql}, coalesce(orders, 0), NULL) AS known",
            f"IF(day < {start_sql}, pow(0.5, datediff({start_sql}, day) / {_HALF_LIFE_DAYS}), 0) AS weight",
        )
    )
    weekday_window = "OVER (PARTITION BY shop, weekday(day))"
    shop_window = "OVER (PARTITION BY shop)"
    weekday_mean, shop_mean = (
        f"try_divide(sum(weight * usual) {window}, sum(weight) {window})"
        for window in (weekday_window, shop_window)
    )
    return (
        daily_series.selectExpr(
            "*",
            f"least(known, percentile(known, {_BASELINE_QUANTILE}) {weekday_window}) AS usual",
        )
        .selectExpr(
            "shop",
            "day",
            "actual_orders",
            f"coalesce({weekday_mean}, {shop_mean}) AS forecast_orders",
        )
        .filter(f"day >= {start_sql}")
    )


def forecast_shop_orders(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 7, 15),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast daily orders per shop (two weeks by default) for staffing and shipment planning."""
    return forecast_orders(read_lines(spark, data_dir), start_date, horizon_days)
