"""Join fan-out counted instead of materialised.

The order facts hold one row per order row × payment × customer record ×
review × item.  Aggregates over them (row counts, payment sums, late flags)
only need how many rows each order row spawns, which is a product of per-key
match counts.  Counting children per key first keeps every join 1:1, so a key
with millions of children never multiplies rows or lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _at_least_one(c: str) -> Column:
    return F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(1)).cast("long")


def order_fanout(
    shop_orders: DataFrame,
    order_payments: DataFrame,
    customers: DataFrame,
    order_reviews: DataFrame,
    order_items: DataFrame,
) -> DataFrame:
    """Every ``shop_orders`` row (copies kept) with its fact-row multiplicities.

    Adds ``n_paid`` (payments with a value), ``paid_sum``, ``n_pay_rows``,
    ``n_customers``, ``n_reviews``, ``n_items``, and:

    * ``side_rows``: rows spawned by customers × reviews × items, a side
      without matches counting as one row of NULLs;
    * ``fact_rows``: rows kept in the order facts (payments with a value ×
      ``side_rows``);
    * ``joined_rows``: rows of the four left joins before the NULL-payment drop;
    * ``fact_revenue``: the sum of ``payment_value`` over the order row's facts.
    """
    pay = order_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_pay_rows"),
        F.count("payment_value").alias("n_paid"),
        F.sum("payment_value").alias("paid_sum"),
    )
    rev = order_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    itm = order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_items"))
    cus = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_customers"))
    joined = (
        shop_orders.join(cus, "customer_id", "left")
        .join(pay, "order_id", "left")
        .join(rev, "order_id", "left")
        .join(itm, "order_id", "left")
    )
    side = _at_least_one("n_customers") * _at_least_one("n_reviews") * _at_least_one("n_items")
    return joined.withColumns(
        {
            "side_rows": side,
            "fact_rows": F.coalesce(F.col("n_paid"), F.lit(0)) * side,
            "joined_rows": _at_least_one("n_pay_rows") * side,
            "fact_revenue": F.col("paid_sum") * side,
        }
    )
