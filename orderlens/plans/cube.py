"""Sales by every combination of month, customer state and category, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import late_by_day, period
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.tables import RawTables

DIMENSIONS = ("period", "customer_state", "category")


def _subtotals(rows: DataFrame, dimensions: tuple[str, ...], always: tuple[str, ...] = ()) -> DataFrame:
    """Sums over ``rows``, each of which stands for one order, for all subsets of ``dimensions``, plus ``always``."""
    names = [d for d in DIMENSIONS if d in dimensions + always]
    subsets = [[*some, *always] for n in range(len(dimensions) + 1) for some in combinations(dimensions, n)]
    grain = F.concat_ws("+", *[F.when(F.grouping(d) == 0, d) for d in names])
    found = rows.groupingSets([[F.col(c) for c in subset] for subset in subsets], *names).agg(
        F.when(grain == "", "total").otherwise(grain).alias("grain"),
        F.sum("orders").alias("n_orders"), F.sum("items").alias("n_items"),
        F.sum("revenue").cast(schemas.TOTAL).alias("revenue"), F.sum("late").alias("late_orders"))
    return found.select("grain", *[
        F.col(d) if d in names else F.lit(None).cast("string").alias(d) for d in DIMENSIONS],
        "n_orders", "n_items", "revenue", "late_orders")


def sales_cube(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, lines, revenue and late orders for all eight groupings of DIMENSIONS; ``grain`` names the grouping.

    An order counts once in every row it belongs to.  Its lines are first summed per category, and then per order
    for the groupings without a category, so that distinct orders are counted by plain sums.
    """
    current = current_orders(orders, "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
                             "order_estimated_delivery_date").select(
        "order_id", "customer_id", period("order_purchase_timestamp").alias("period"),
        late_by_day("order_delivered_customer_date", "order_estimated_delivery_date").cast("long").alias("late"))
    lines = (
        distinct_rows(items, "order_id", "order_item_id", "product_id", "price")
        .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id", "left")
        .groupBy("order_id", "category").agg(F.count("*").alias("items"), F.sum("price").alias("revenue"))
    )
    by_category = (
        lines.join(current, "order_id")
        .join(distinct_rows(customers, "customer_id", "customer_state"), "customer_id", "left")
        .withColumn("orders", F.lit(1)).checkpoint()  # summed with and without categories
    )
    by_order = by_category.groupBy("order_id", "period", "customer_state", "late", "orders").agg(
        F.sum("items").alias("items"), F.sum("revenue").alias("revenue"))
    return _subtotals(by_category, DIMENSIONS[:2], DIMENSIONS[2:]).unionAll(_subtotals(by_order, DIMENSIONS[:2]))


def run_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return sales_cube(t.shop_orders, t.order_items, t.customers, t.products)


SALES_CUBE_SQL = """
WITH lines AS (
  SELECT order_id, price, strftime(order_purchase_timestamp, '%Y-%m') AS period, customer_state,
    product_category_name AS category, order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
  FROM (SELECT DISTINCT * FROM order_items) JOIN (
    SELECT DISTINCT * FROM shop_orders QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
  ) USING (order_id) LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id) LEFT JOIN products USING (product_id)
)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(period) = 0 THEN 'period' END,
    CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
    CASE WHEN grouping(category) = 0 THEN 'category' END), ''), 'total') AS grain,
  period, customer_state, category, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
  sum(price)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_id) FILTER (late) AS late_orders
FROM lines GROUP BY CUBE (period, customer_state, category)
"""
