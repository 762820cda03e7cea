"""What was known of each seller when an order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import calendar_days, late_by_day
from orderlens.functions.numbers import safe_ratio
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.tables import RawTables

#: What is summed over a seller's past.
MEASURES = ("purchased", "delivered", "late", "days", "reviews", "score")


def _event(at: str | Column, **measures: Column) -> Column:
    at = F.col(at) if isinstance(at, str) else at
    return F.struct(at.alias("at"), *[measures.get(m, F.lit(0)).cast("long").alias(m) for m in MEASURES])


def seller_history_features(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller, the seller's other orders, deliveries and reviews dated before the order's purchase.

    Past days are summed per seller and day first, so a task sorts the events of one seller's day and not of
    a whole seller.
    """
    current = current_orders(orders, "order_purchase_timestamp", "order_delivered_customer_date",
                             "order_estimated_delivery_date")
    shipments = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    scores = distinct_rows(reviews, "review_id", "order_id", "review_score", "review_creation_date").where(
        F.col("review_score").between(1, 5)).groupBy("order_id").agg(
        F.collect_list(F.struct("review_creation_date", "review_score")).alias("scored"))  # a few reviews an order
    bought, received = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    purchase = F.array(_event(bought, purchased=F.lit(1)))
    delivery = F.when(received.isNotNull(), F.array(_event(
        received, delivered=F.lit(1), late=late_by_day(received, "order_estimated_delivery_date"),
        days=calendar_days(received, bought)))).otherwise(F.array())
    scored = F.transform(F.coalesce("scored", F.array()), lambda r: _event(
        r["review_creation_date"], reviews=F.lit(1), score=r["review_score"]))
    known = shipments.join(current, "order_id").join(scores, "order_id", "left").select(
        "order_id", "seller_id", bought.alias("bought"), F.concat(purchase, delivery, scored).alias("events")).checkpoint()

    # The order's own events before its purchase, which only wrong dates can cause, are taken off again.
    def own(measure: str) -> Column:
        early = F.filter("events", lambda e: e["at"] < F.col("bought"))
        return F.aggregate(early, F.lit(0).cast("long"), lambda total, e: total + e[measure]).alias(f"own_{measure}")

    nothing = [F.lit(None).cast("long").alias(m) for m in MEASURES]
    asked = known.select("seller_id", "order_id", F.col("bought").alias("at"), *nothing, *map(own, MEASURES))
    events = known.select("seller_id", F.lit(None).cast("string").alias("order_id"), F.inline("events"))
    rows = asked.unionByName(events, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    days = rows.groupBy("seller_id", "day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    earlier = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = days.select("seller_id", "day", *[F.sum(m).over(earlier).alias(f"past_{m}") for m in MEASURES])
    same_day = Window.partitionBy("seller_id", "day").orderBy(
        F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("at"))).rangeBetween(Window.unboundedPreceding, -1)
    today = rows.withColumns({f"today_{m}": F.sum(m).over(same_day) for m in MEASURES}).where(F.col("order_id").isNotNull())
    n = {m: F.coalesce(f"past_{m}", F.lit(0)) + F.coalesce(f"today_{m}", F.lit(0)) - F.col(f"own_{m}") for m in MEASURES}
    return today.join(before_day, ["seller_id", "day"]).select(
        "order_id", "seller_id", n["purchased"].alias("n_orders"), n["delivered"].alias("n_delivered"),
        safe_ratio(n["late"], n["delivered"]).alias("late_share"), safe_ratio(n["days"], n["delivered"]).alias("avg_delivery_days"),
        safe_ratio(n["score"], n["reviews"]).alias("avg_review"))


def run_seller_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return seller_history_features(t.shop_orders, t.order_items, t.order_reviews)


SELLER_HISTORY_FEATURES_SQL = """
WITH shipments AS (
  SELECT DISTINCT order_id, seller_id, order_purchase_timestamp AS bought, order_delivered_customer_date AS received,
    order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
  FROM order_items JOIN (
    SELECT DISTINCT * FROM shop_orders QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
  ) USING (order_id) WHERE seller_id IS NOT NULL
),
past AS (
  SELECT a.order_id, a.seller_id, count(b.order_id) AS n_orders FROM shipments AS a LEFT JOIN shipments AS b
    ON a.seller_id = b.seller_id AND a.order_id <> b.order_id AND b.bought < a.bought GROUP BY ALL
),
deliveries AS (
  SELECT a.order_id, a.seller_id, count(*) AS n_delivered, avg(coalesce(b.late, false)::INT) AS late_share,
    avg(date_diff('day', b.bought::DATE, b.received::DATE)) AS avg_delivery_days
  FROM shipments AS a JOIN shipments AS b
    ON a.seller_id = b.seller_id AND a.order_id <> b.order_id AND b.received < a.bought GROUP BY ALL
),
scores AS (
  SELECT a.order_id, a.seller_id, avg(review_score) AS avg_review
  FROM shipments AS a JOIN shipments AS b ON a.seller_id = b.seller_id AND a.order_id <> b.order_id
  JOIN (SELECT DISTINCT * FROM order_reviews) AS r ON r.order_id = b.order_id
  WHERE review_score BETWEEN 1 AND 5 AND review_creation_date < a.bought GROUP BY ALL
)
SELECT order_id, seller_id, n_orders, coalesce(n_delivered, 0) AS n_delivered, late_share, avg_delivery_days, avg_review
FROM past LEFT JOIN deliveries USING (order_id, seller_id) LEFT JOIN scores USING (order_id, seller_id)
"""
