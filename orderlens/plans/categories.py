"""Product-category revenue, lateness and co-purchase reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import late_by_day, month_index_of_period, period
from orderlens.functions.numbers import safe_ratio
from orderlens.functions.text import category_or_unknown
from orderlens.operators.itemsets import frequent_itemsets, min_count_for_share
from orderlens.operators.selection import group_percentiles
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.tables import RawTables


def _categorised_items(items: DataFrame, products: DataFrame) -> DataFrame:
    return distinct_rows(items, "order_id", "order_item_id", "product_id", "price").join(
        products.select("product_id", category_or_unknown().alias("category")), "product_id", "inner"
    )


def top_categories(items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the largest item revenue (sum of price); ties by name."""
    rev = _categorised_items(items, products).groupBy("category").agg(
        F.sum("price").cast(schemas.TOTAL).alias("revenue")
    )
    order = [F.desc("revenue"), F.asc("category")]
    return rev.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("category_rank"), "category", "revenue"
    )


def category_revenue_distribution(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: items, revenue, share of all revenue and linear-interpolated price quartiles.

    The share's denominator is a window over the per-category aggregate,
    which has one row per category, not per item.
    """
    lines = _categorised_items(items, products).select("category", "price").checkpoint()  # read three times
    agg = lines.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").cast(schemas.TOTAL).alias("revenue"),
    ).join(group_percentiles(lines, "category", "price", [0.25, 0.5, 0.75]), "category", "left")
    total = F.sum("revenue").over(Window.partitionBy())
    return agg.select(
        "category", "n_items", "revenue",
        (F.col("revenue").cast("double") / total.cast("double")).alias("revenue_share"),
        *[F.col("percentiles")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))],
    )


def category_monthly_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Item revenue per category and purchase month with change from the previous calendar month."""
    cur = current_orders(orders, "order_purchase_timestamp").select("order_id", period("order_purchase_timestamp").alias("period"))
    lines = _categorised_items(items, products).join(cur, "order_id", "inner")
    agg = lines.groupBy("category", "period").agg(F.sum("price").cast(schemas.TOTAL).alias("revenue"))
    prev = Window.partitionBy("category").orderBy("_idx").rangeBetween(-1, -1)
    return agg.withColumn("_idx", month_index_of_period("period")).select(
        "category", "period", "revenue",
        (safe_ratio(F.col("revenue"), F.max("revenue").over(prev)) - 1).alias("mom_change"),
    )


def category_late_rates(orders: DataFrame, items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: delivered orders containing it, late ones and their mean review."""
    delivered = current_orders(orders, "order_delivered_customer_date", "order_estimated_delivery_date")
    cur = delivered.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", late_by_day("order_delivered_customer_date", "order_estimated_delivery_date").alias("late")
    )
    order_cats = _categorised_items(items, products).select("order_id", "category").distinct()
    per_order = order_cats.join(cur, "order_id", "inner")
    rv = (
        distinct_rows(reviews.select("review_id", "order_id", "review_score"))
        .where(F.col("review_score").between(1, 5))
        .groupBy("order_id")
        .agg(F.sum("review_score").alias("s"), F.count(F.lit(1)).alias("n"))
    )
    agg = per_order.join(rv, "order_id", "left").groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("late").cast("long")).alias("n_late"),
        (F.sum("s") / F.sum("n")).cast("double").alias("avg_review"),
    )
    return agg.select(
        "category", "n_orders", "n_late",
        (F.col("n_late") / F.col("n_orders")).cast("double").alias("late_rate"), "avg_review",
    )


def category_baskets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """One row per current order with its distinct categories as an array."""
    cur = orders.select("order_id").distinct()
    return (
        _categorised_items(items, products)
        .join(cur, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.array_distinct(F.collect_list("category")).alias("items"))
    )


def frequent_category_sets(orders: DataFrame, items: DataFrame, products: DataFrame,
                           min_support: float = 0.0005) -> DataFrame:
    """Every category set found in at least ``min_support`` of the baskets, any size."""
    baskets = category_baskets(orders, items, products).cache()
    n = baskets.count()
    sets = frequent_itemsets(baskets, "items", min_count_for_share(min_support, n))
    baskets.unpersist()
    ordered = F.array_sort("items")
    return sets.select(
        F.array_join(ordered, "|").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("n_orders"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


def product_copurchase_pairs(orders: DataFrame, items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and confidence.

    Products in fewer orders cannot be in such a pair and leave before the orders' pairs are counted.
    """
    lines = (
        items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
        .join(orders.select("order_id").distinct(), "order_id", "left_semi")
        .checkpoint()  # counted three times
    )
    n = float(lines.select("order_id").distinct().count())
    products = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders)
    frequent = lines.join(products, "product_id", "left_semi")
    a, b = (frequent.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_orders)
    return (
        pairs.join(products.toDF("product_a", "n_a"), "product_a").join(products.toDF("product_b", "n_b"), "product_b")
        .select(
            "product_a", "product_b", "n_orders", (F.col("n_orders") / F.lit(n)).alias("support"),
            (F.col("n_orders") / F.col("n_a")).alias("confidence_ab"),
            (F.col("n_orders") / F.col("n_b")).alias("confidence_ba"),
        )
    )


def run_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return top_categories(t.order_items, t.products)


def run_category_revenue_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return category_revenue_distribution(t.order_items, t.products)


def run_category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return category_monthly_revenue(t.shop_orders, t.order_items, t.products)


def run_category_late_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return category_late_rates(t.shop_orders, t.order_items, t.products, t.order_reviews)


def run_frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return frequent_category_sets(t.shop_orders, t.order_items, t.products)


def run_product_copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return product_copurchase_pairs(t.shop_orders, t.order_items)


_CAT_ITEMS = """
ci AS (
  SELECT i.*, COALESCE(p.product_category_name, 'unknown') AS category
  FROM (SELECT DISTINCT * FROM order_items) i JOIN products p USING (product_id)
)
"""

TOP_CATEGORIES_SQL = "WITH " + _CAT_ITEMS + """
SELECT CAST(row_number() OVER (ORDER BY SUM(price) DESC, category) AS INT) AS category_rank, category,
       CAST(SUM(price) AS DECIMAL(18,2)) AS revenue
FROM ci GROUP BY category ORDER BY SUM(price) DESC, category LIMIT 10
"""

CATEGORY_REVENUE_DISTRIBUTION_SQL = "WITH " + _CAT_ITEMS + """
SELECT category, COUNT(*) AS n_items, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(price) AS DOUBLE) / SUM(CAST(SUM(price) AS DOUBLE)) OVER () AS revenue_share,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75
FROM ci GROUP BY category
"""

CATEGORY_MONTHLY_REVENUE_SQL = "WITH " + _CAT_ITEMS + """,
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
m AS (
  SELECT category, strftime(o.order_purchase_timestamp, '%Y-%m') AS period, SUM(price) AS revenue
  FROM ci JOIN cur o USING (order_id) GROUP BY 1, 2
)
SELECT a.category, a.period, CAST(a.revenue AS DECIMAL(18,2)) AS revenue,
       CAST(a.revenue AS DOUBLE) / nullif(CAST(b.revenue AS DOUBLE), 0) - 1 AS mom_change
FROM m a LEFT JOIN m b ON a.category = b.category
 AND strptime(b.period, '%Y-%m') = strptime(a.period, '%Y-%m') - INTERVAL 1 MONTH
"""

CATEGORY_LATE_RATES_SQL = "WITH " + _CAT_ITEMS + """,
cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
oc AS (
  SELECT DISTINCT ci.order_id, ci.category,
         CAST(o.order_delivered_customer_date AS DATE) > CAST(o.order_estimated_delivery_date AS DATE) AS late
  FROM ci JOIN cur o USING (order_id) WHERE o.order_delivered_customer_date IS NOT NULL
), rv AS (
  SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5
)
SELECT category, COUNT(DISTINCT oc.order_id) AS n_orders,
       (SELECT COUNT(*) FROM oc o2 WHERE o2.category = oc.category AND o2.late) AS n_late,
       (SELECT COUNT(*) FROM oc o2 WHERE o2.category = oc.category AND o2.late) / COUNT(DISTINCT oc.order_id) AS late_rate,
       AVG(rv.review_score) AS avg_review
FROM oc LEFT JOIN rv USING (order_id) GROUP BY category
"""

PRODUCT_COPURCHASE_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT order_id, product_id FROM order_items
  WHERE product_id IS NOT NULL AND order_id IN (SELECT order_id FROM shop_orders)
), nb AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
np AS (SELECT product_id, COUNT(*) AS c FROM b GROUP BY product_id),
pr AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_orders
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING COUNT(*) >= 3
)
SELECT pr.product_a, pr.product_b, pr.n_orders, pr.n_orders / nb.n AS support,
       pr.n_orders / a.c AS confidence_ab, pr.n_orders / bb.c AS confidence_ba
FROM pr, nb, np a, np bb WHERE a.product_id = pr.product_a AND bb.product_id = pr.product_b
"""
