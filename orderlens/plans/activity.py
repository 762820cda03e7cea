"""Purchase timing and seller activity reports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import period
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.tables import RawTables


def hourly_purchase_profile(orders: DataFrame) -> DataFrame:
    """Current orders per weekday (1 = Monday) and hour of purchase, with share of all orders."""
    cur = current_orders(orders, "order_purchase_timestamp")
    ts = F.col("order_purchase_timestamp")
    agg = cur.groupBy(
        (F.weekday(ts) + 1).cast("int").alias("weekday"), F.hour(ts).cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_orders"))
    return agg.withColumn("share", F.col("n_orders") / F.sum("n_orders").over(Window.partitionBy()))


def seller_monthly_activity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per purchase month: active and first-time sellers, items, revenue, largest seller's item share."""
    cur = current_orders(orders, "order_purchase_timestamp").select("order_id", period("order_purchase_timestamp").alias("period"))
    lines = (
        distinct_rows(items.select("order_id", "order_item_id", "seller_id", "price"))
        .where(F.col("seller_id").isNotNull()).join(cur, "order_id", "inner")
    )
    per_seller = lines.groupBy("period", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev")
    )
    first = per_seller.groupBy("seller_id").agg(F.min("period").alias("first_period"))
    tagged = per_seller.join(first, "seller_id")
    agg = tagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.sum((F.col("period") == F.col("first_period")).cast("long")).alias("new_sellers"),
        F.sum("n").alias("n_items"),
        F.sum("rev").cast(schemas.TOTAL).alias("revenue"),
        F.max("n").alias("_top"),
    )
    return agg.select(
        "period", "active_sellers", "new_sellers", "n_items", "revenue",
        (F.col("_top") / F.col("n_items")).alias("top_seller_share"),
    )


def approx_top_sellers(items: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Sellers holding at least ``threshold`` of item lines, from a one-pass frequent-items sketch.

    ``approx_top_k`` keeps a fixed-size, mergeable frequent-items sketch per
    task, so a seller holding a large share of lines never concentrates in
    one task and the sketch does not grow with the data.  Candidates are cut
    at three quarters of the threshold, which keeps every seller above it
    and none below half of it: the sketch tracks enough items that its error
    stays below a quarter of the threshold.
    """
    lines = distinct_rows(items).where(F.col("seller_id").isNotNull())
    k = max(1, int(2 / threshold))
    max_tracked = max(10_000, math.ceil(12 / threshold))
    sketch = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(seller_id, {k}, {max_tracked})").alias("top"),
    )
    rows = sketch.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("seller_id"), F.col("t.count").cast("long").alias("est_lines"), "n"
    )
    return rows.where(F.col("est_lines") >= F.lit(0.75 * threshold) * F.col("n")).select(
        "seller_id", "est_lines", (F.col("est_lines") / F.col("n")).alias("share_est")
    )


def run_hourly_purchase_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_purchase_profile(RawTables.load(spark, data_dir).shop_orders)


def run_seller_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return seller_monthly_activity(t.order_items, t.shop_orders)


def run_approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_sellers(RawTables.load(spark, data_dir).order_items)


HOURLY_PURCHASE_PROFILE_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1)
SELECT CAST(isodow(order_purchase_timestamp) AS INT) AS weekday, CAST(hour(order_purchase_timestamp) AS INT) AS hour,
       COUNT(*) AS n_orders, COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM cur GROUP BY 1, 2
"""

SELLER_MONTHLY_ACTIVITY_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
l AS (
  SELECT i.seller_id, i.price, strftime(o.order_purchase_timestamp, '%Y-%m') AS period
  FROM (SELECT DISTINCT * FROM order_items) i JOIN cur o USING (order_id) WHERE i.seller_id IS NOT NULL
), ps AS (SELECT period, seller_id, COUNT(*) AS n, SUM(price) AS rev FROM l GROUP BY 1, 2),
fs AS (SELECT seller_id, MIN(period) AS fp FROM ps GROUP BY 1)
SELECT period, COUNT(*) AS active_sellers, SUM(CASE WHEN period = fp THEN 1 ELSE 0 END) AS new_sellers,
       SUM(n) AS n_items, CAST(SUM(rev) AS DECIMAL(18,2)) AS revenue, MAX(n) / SUM(n) AS top_seller_share
FROM ps JOIN fs USING (seller_id) GROUP BY period
"""
