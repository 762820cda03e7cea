"""Forecasts of demand per product category."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.dates import month_index, wall_clock
from orderlens.functions.text import category_or_unknown
from orderlens.operators.versions import current_orders
from orderlens.sources.tables import RawTables


def robust_trend(values: list[float]) -> tuple[float, float]:
    """Level after the last of equally spaced ``values`` and change per step, both medians (Theil and Sen).

    A single peak, such as a sales campaign, moves neither.
    """
    steps = list(enumerate(values, start=-len(values)))
    slope = median([(b - a) / (j - i) for (i, a), (j, b) in combinations(steps, 2)] or [0.0])
    return median(value - slope * i for i, value in steps), slope


def category_demand_forecast(orders: DataFrame, items: DataFrame, products: DataFrame,
                             start: dt.date = dt.date(2018, 5, 1), months: int = 4, history: int = 12) -> DataFrame:
    """Order lines per category in each of the ``months`` from ``start``, the first of a month, on.

    Single categories sell too few lines for a trend of their own.  So the trend is that of all lines in the last
    ``history`` months, and each category gets the share that it had of them.  Only orders purchased before ``start``
    are used, and every category that sold before has a forecast.
    """
    first = start.year * 12 + start.month - 1
    bought = F.col("order_purchase_timestamp")
    before = current_orders(orders, "order_purchase_timestamp").where(
        bought < wall_clock(dt.datetime.combine(start, dt.time())))
    sold = (
        items.select("order_id", "order_item_id", "product_id").distinct()
        .join(before.select("order_id", (month_index(bought) - first).alias("month")), "order_id")
        .join(products.select("product_id", category_or_unknown().alias("category")), "product_id")
        .groupBy("category", "month").agg(F.count("*").alias("n"))
        .checkpoint()  # summed by month and by category
    )
    recent = F.col("month") >= -history
    by_month = dict(sold.where(recent).groupBy("month").agg(F.sum("n")).collect())  # at most ``history`` rows
    level, slope = robust_trend([by_month.get(m, 0) for m in range(-history, 0)])
    expected = F.array(*[
        F.struct(F.lit(f"{(first + m) // 12}-{(first + m) % 12 + 1:02}").alias("period"),
                 F.lit(float(max(0, level + slope * m))).alias("lines"))
        for m in range(months)])
    share = F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / F.lit(max(1, sum(by_month.values())))
    return sold.groupBy("category").agg(share.alias("share")).select(
        "category", "share", F.inline(expected)).select(
        "category", "period", (F.col("share") * F.col("lines")).alias("predicted_lines"))


def run_category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return category_demand_forecast(t.shop_orders, t.order_items, t.products)
