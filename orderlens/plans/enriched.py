"""Enriched orders: current orders with item, product, seller, customer, payment and review details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.text import category_or_unknown, clean_label
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.storage import write_partitioned
from orderlens.sources.tables import RawTables
from orderlens.workspace import new_run_dir

ENRICHED_COLUMNS = [
    "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "customer_unique_id", "customer_state", "order_item_id", "product_id",
    "product_category_name", "product_category_name_english", "seller_id", "seller_state", "price",
    "freight_value", "order_payment_total", "order_review_avg", "order_total_value",
]


def order_totals(lines: DataFrame, payments: DataFrame, reviews: DataFrame) -> list[DataFrame]:
    """Per-order distinct payment total, mean 1-5 review score and items-plus-freight total.

    Each is a separate aggregate keyed by ``order_id``; left-joining them to
    orders that are already partitioned by ``order_id`` adds no shuffle.
    """
    pay = distinct_rows(payments, "order_id", "payment_sequential", "payment_value").groupBy("order_id").agg(F.sum("payment_value").alias("order_payment_total"))
    rev = (
        distinct_rows(reviews.select("review_id", "order_id", "review_score"))
        .where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("order_review_avg"))
    )
    itm = lines.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("order_total_value"))
    return [pay, rev, itm]


def enriched_orders(t: RawTables) -> DataFrame:
    """One row per current order × distinct item line (or one row when it has none).

    Dimensions join where rows are fewest: customers at order level,
    products (with their English names) and sellers at line level, before
    orders and lines meet on ``order_id``.
    """
    cust = distinct_rows(t.customers.select("customer_id", "customer_unique_id", "customer_state"))
    orders = current_orders(t.shop_orders, "customer_id", "order_status", "order_purchase_timestamp",
                            "order_delivered_customer_date", "order_estimated_delivery_date").select(
        "order_id", "customer_id", clean_label("order_status").alias("order_status"), "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    ).join(cust, "customer_id", "left")
    lines = distinct_rows(
        t.order_items, "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    named = t.products.select("product_id", "product_category_name").join(
        t.category_names, "product_category_name", "left"
    )
    detailed = (
        lines.join(named, "product_id", "left")
        .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left")
    )
    joined = orders.join(detailed, "order_id", "left")
    for total in order_totals(lines, t.order_payments, t.order_reviews):
        joined = joined.join(total, "order_id", "left")
    return joined.select(
        *[F.col(c) for c in ENRICHED_COLUMNS[:-3]],
        F.col("order_payment_total").cast(schemas.TOTAL),
        F.col("order_review_avg").cast("double"),
        F.col("order_total_value").cast(schemas.TOTAL),
    )


def write_by_date_category(enriched: DataFrame, path: str, grain: str = "month") -> None:
    """Stores enriched rows partitioned by purchase period and category, replacing earlier output.

    ``grain='day'`` partitions by day instead; it makes many more folders.
    A rebalance on the partition keys keeps each partition in few files.
    """
    fmt = {"month": "yyyy-MM", "day": "yyyy-MM-dd"}[grain]
    out = enriched.withColumns(
        {
            "purchase_month": F.date_format("order_purchase_timestamp", fmt),
            "category": category_or_unknown("product_category_name"),
        }
    )
    write_partitioned(out, path, ["purchase_month", "category"])


def read_by_date_category(spark: SparkSession, path: str) -> DataFrame:
    """The stored enriched rows with their partition keys (kept as strings)."""
    df = spark.read.option("basePath", path).schema(
        _stored_schema()
    ).parquet(path)
    return df.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "order_total_value",
        "purchase_month", "category",
    )


def _stored_schema():
    from pyspark.sql import types as T

    fields = {
        "order_id": T.StringType(), "order_item_id": T.IntegerType(), "product_id": T.StringType(),
        "seller_id": T.StringType(), "price": schemas.MONEY, "order_total_value": schemas.TOTAL,
        "purchase_month": T.StringType(), "category": T.StringType(),
    }
    return T.StructType([T.StructField(n, t, True) for n, t in fields.items()])


def run_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_orders(RawTables.load(spark, data_dir))


def run_write_enriched_by_date_category(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "enriched_by_date_category")
    write_by_date_category(enriched_orders(RawTables.load(spark, data_dir)), path)
    return read_by_date_category(spark, path)


ENRICHED_ORDERS_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
it AS (SELECT DISTINCT * FROM order_items),
pay AS (SELECT order_id, SUM(payment_value) AS t FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
rv AS (SELECT order_id, AVG(review_score) AS a FROM (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews)
       WHERE review_score BETWEEN 1 AND 5 GROUP BY 1),
tot AS (SELECT order_id, SUM(price + freight_value) AS v FROM it GROUP BY 1)
SELECT o.order_id, lower(trim(o.order_status)) AS order_status, o.order_purchase_timestamp,
       o.order_delivered_customer_date, o.order_estimated_delivery_date, c.customer_unique_id, c.customer_state,
       i.order_item_id, i.product_id, p.product_category_name, n.product_category_name_english, i.seller_id,
       s.seller_state, i.price, i.freight_value, CAST(pay.t AS DECIMAL(18,2)) AS order_payment_total,
       rv.a AS order_review_avg, CAST(tot.v AS DECIMAL(18,2)) AS order_total_value
FROM cur o LEFT JOIN it i ON i.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id, customer_state FROM customers) c ON c.customer_id = o.customer_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
LEFT JOIN sellers s ON s.seller_id = i.seller_id
LEFT JOIN pay ON pay.order_id = o.order_id LEFT JOIN rv ON rv.order_id = o.order_id
LEFT JOIN tot ON tot.order_id = o.order_id
"""

WRITE_ENRICHED_BY_DATE_CATEGORY_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, price, order_total_value,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       COALESCE(product_category_name, 'unknown') AS category
FROM (""" + ENRICHED_ORDERS_SQL + ")"
