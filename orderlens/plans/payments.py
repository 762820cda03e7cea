"""Payment mix, instalments, approval lag, freight and reconciliation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import hours_between, month_index, period_of
from orderlens.functions.numbers import safe_ratio
from orderlens.functions.text import clean_label
from orderlens.operators.selection import group_percentiles
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.tables import RawTables


def payment_breakdown(payments: DataFrame) -> DataFrame:
    """Per cleaned payment type: payments, orders, value and share of all value."""
    agg = (
        distinct_rows(payments, "order_id", "payment_sequential", "payment_type", "payment_value")
        .withColumn("payment_type", clean_label("payment_type"))
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("n_payments"),
            F.count_distinct("order_id").alias("n_orders"),
            F.coalesce(F.sum("payment_value"), F.lit(0)).cast(schemas.TOTAL).alias("total_value"),
        )
    )
    total = F.sum("total_value").over(Window.partitionBy())
    return agg.withColumn("value_share", safe_ratio(F.col("total_value"), total))


def installment_profile(payments: DataFrame) -> DataFrame:
    """Card payments per instalment count: payments, value, mean value and share of card payments."""
    card = distinct_rows(payments).where(clean_label("payment_type") == "credit_card")
    agg = card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(schemas.TOTAL).alias("total_value"),
        F.avg(F.col("payment_value").cast("double")).alias("avg_value"),
    )
    return agg.withColumn("share", F.col("n_payments") / F.sum("n_payments").over(Window.partitionBy()))


def approval_lag_by_payment_type(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type: approved orders and hours from purchase to approval (mean, p50, p90, >24h)."""
    approved = current_orders(orders, "order_purchase_timestamp", "order_approved_at").where(F.col("order_approved_at").isNotNull()).select(
        "order_id", hours_between("order_purchase_timestamp", "order_approved_at").alias("hours")
    )
    types = payments.select("order_id", clean_label("payment_type").alias("payment_type")).distinct()
    rows = approved.join(types, "order_id", "inner").select("payment_type", "hours").checkpoint()  # read three times
    return rows.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("hours").alias("avg_hours"),
        F.avg((F.col("hours") > 24).cast("double")).alias("share_over_24h"),
    ).join(group_percentiles(rows, "payment_type", "hours", [0.5, 0.9]), "payment_type").select(
        "payment_type", "n_orders", "avg_hours", F.col("percentiles")[0].alias("p50_hours"),
        F.col("percentiles")[1].alias("p90_hours"), "share_over_24h")


def installment_receivables(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per calendar month: card instalments due in it, and what is still to come at its end.

    A payment's equal parts fall due from the month after the purchase on; cents that don't divide go to the first.
    Payments of one month and number of parts are summed before they are split.
    """
    cents, parts = (F.col("payment_value") * 100).cast("long"), F.greatest("payment_installments", F.lit(1))
    sold = current_orders(orders, "order_status", "order_purchase_timestamp").where(
        clean_label("order_status") != "canceled").select("order_id", month_index("order_purchase_timestamp").alias("month"))
    card = distinct_rows(
        payments, "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ).where((clean_label("payment_type") == "credit_card") & F.col("payment_value").isNotNull())
    sums = card.join(sold, "order_id").groupBy("month", parts.alias("parts")).agg(
        F.sum(cents).alias("total"), F.sum(F.pmod(cents, parts)).alias("left_over"))
    changes = sums.select(F.col("month"), F.col("total").alias("lent"), F.lit(0).alias("due")).unionAll(sums.select(
        F.col("month"), "parts", "total", "left_over", F.explode(F.sequence(F.lit(1), "parts")).alias("part")).select(
        F.col("month") + F.col("part"), F.lit(0),
        F.expr("(total - left_over) DIV parts + IF(part = 1, left_over, 0)")))
    by_month = changes.groupBy("month").agg(F.sum("lent").alias("lent"), F.sum("due").alias("due"))
    months = by_month.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("month"))
    so_far = Window.partitionBy().orderBy("month")  # over one row per calendar month
    due = F.coalesce("due", F.lit(0))
    open_cents = F.sum(F.coalesce("lent", F.lit(0)) - due).over(so_far)
    return months.join(by_month, "month", "left").select(
        period_of(F.expr("month DIV 12"), F.col("month") % 12 + 1).alias("period"),
        *[(c.cast("decimal(20,0)") / 100).cast(schemas.TOTAL).alias(name) for name, c in (
            ("amount_due", due), ("outstanding", open_cents))])


def freight_ratio_by_state(orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: items, price and freight totals, freight ratio, share of free freight."""
    cur = current_orders(orders, "customer_id").select("order_id", "customer_id")
    cust = distinct_rows(customers.select("customer_id", "customer_state"))
    rows = distinct_rows(items, "order_id", "order_item_id", "price", "freight_value").join(cur, "order_id", "inner").join(cust, "customer_id", "left")
    agg = rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("price").cast(schemas.TOTAL).alias("total_price"),
        F.sum("freight_value").cast(schemas.TOTAL).alias("total_freight"),
        F.avg((F.col("freight_value") == 0).cast("double")).alias("share_free"),
    )
    return agg.select(
        "customer_state", "n_items", "total_price", "total_freight",
        safe_ratio(F.col("total_freight"), F.when(F.col("total_price") != 0, F.col("total_price"))).alias(
            "freight_ratio"
        ),
        "share_free",
    )


def lane_freight_per_kg(orders: DataFrame, items: DataFrame, products: DataFrame, sellers: DataFrame,
                        customers: DataFrame) -> DataFrame:
    """Freight per kilogram by seller state → customer state lane and category.

    Distinct item lines of current orders with a known seller, customer and
    product weight; ``freight_per_kg`` = summed freight / summed weight in kg,
    NULL when the weight sums to 0.  High values flag lanes where shipping is
    priced well above the network's norm.
    """
    cur = current_orders(orders, "customer_id").select("order_id", "customer_id")
    cust = distinct_rows(customers.select("customer_id", "customer_state"))
    prods = products.select(
        "product_id", F.coalesce("product_category_name", F.lit("unknown")).alias("category"), "product_weight_g"
    )
    lines = (
        distinct_rows(items, "order_id", "order_item_id", "product_id", "seller_id", "freight_value")
        .join(prods.where(F.col("product_weight_g").isNotNull()), "product_id", "inner")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
        .join(cur, "order_id", "inner")
        .join(cust, "customer_id", "inner")
    )
    agg = lines.groupBy("seller_state", "customer_state", "category").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("freight_value").cast(schemas.TOTAL).alias("total_freight"),
        (F.sum("product_weight_g") / 1000.0).alias("total_weight_kg"),
    )
    return agg.withColumn(
        "freight_per_kg",
        F.when(F.col("total_weight_kg") > 0, F.col("total_freight").cast("double") / F.col("total_weight_kg")),
    )


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Current orders whose paid total differs from items plus freight, or with NULL payments."""
    it = distinct_rows(items, "order_id", "order_item_id", "price", "freight_value").groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total")
    )
    pay = distinct_rows(payments, "order_id", "payment_sequential", "payment_value").groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"),
        F.sum(F.col("payment_value").isNull().cast("long")).alias("n_null_payments"),
    )
    cur = current_orders(orders, "order_status").select("order_id", "order_status")
    rows = cur.join(it, "order_id", "left").join(pay, "order_id", "left").select(
        "order_id", "order_status",
        F.coalesce("items_total", F.lit(0)).cast(schemas.TOTAL).alias("items_total"),
        F.coalesce("paid_total", F.lit(0)).cast(schemas.TOTAL).alias("paid_total"),
        F.coalesce("n_null_payments", F.lit(0)).cast("long").alias("n_null_payments"),
    )
    return rows.where(
        (F.col("items_total") != F.col("paid_total")) | (F.col("n_null_payments") > 0)
    ).select(
        "order_id", "order_status", "items_total", "paid_total",
        (F.col("paid_total") - F.col("items_total")).cast(schemas.TOTAL).alias("difference"),
        "n_null_payments",
    )


def run_payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_breakdown(RawTables.load(spark, data_dir).order_payments)


def run_installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return installment_profile(RawTables.load(spark, data_dir).order_payments)


def run_approval_lag_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return approval_lag_by_payment_type(t.shop_orders, t.order_payments)


def run_installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return installment_receivables(t.shop_orders, t.order_payments)


def run_freight_ratio_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return freight_ratio_by_state(t.shop_orders, t.order_items, t.customers)


def run_lane_freight_per_kg(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return lane_freight_per_kg(t.shop_orders, t.order_items, t.products, t.sellers, t.customers)


def run_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return payment_reconciliation(t.shop_orders, t.order_items, t.order_payments)


_CUR = "cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1)"

PAYMENT_BREAKDOWN_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments)
SELECT lower(trim(payment_type)) AS payment_type, COUNT(*) AS n_payments, COUNT(DISTINCT order_id) AS n_orders,
       CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(18,2)) AS total_value,
       CAST(COALESCE(SUM(payment_value), 0) AS DOUBLE) / SUM(CAST(COALESCE(SUM(payment_value), 0) AS DOUBLE)) OVER () AS value_share
FROM p GROUP BY 1
"""

INSTALLMENT_PROFILE_SQL = """
WITH p AS (SELECT DISTINCT * FROM order_payments WHERE lower(trim(payment_type)) = 'credit_card')
SELECT payment_installments, COUNT(*) AS n_payments,
       CAST(COALESCE(SUM(payment_value), 0) AS DECIMAL(18,2)) AS total_value,
       AVG(CAST(payment_value AS DOUBLE)) AS avg_value,
       COUNT(*) / SUM(COUNT(*)) OVER () AS share
FROM p GROUP BY 1
"""

APPROVAL_LAG_BY_PAYMENT_TYPE_SQL = "WITH " + _CUR + """,
a AS (SELECT order_id, epoch_us(order_approved_at - order_purchase_timestamp) / 3.6e9 AS hours
      FROM cur WHERE order_approved_at IS NOT NULL),
t AS (SELECT DISTINCT order_id, lower(trim(payment_type)) AS payment_type FROM order_payments)
SELECT payment_type, COUNT(*) AS n_orders, AVG(hours) AS avg_hours,
       quantile_cont(hours, 0.5) AS p50_hours, quantile_cont(hours, 0.9) AS p90_hours,
       AVG(CASE WHEN hours > 24 THEN 1.0 ELSE 0.0 END) AS share_over_24h
FROM a JOIN t USING (order_id) GROUP BY payment_type
"""

FREIGHT_RATIO_BY_STATE_SQL = "WITH " + _CUR + """
SELECT c.customer_state, COUNT(*) AS n_items, CAST(SUM(i.price) AS DECIMAL(18,2)) AS total_price,
       CAST(SUM(i.freight_value) AS DECIMAL(18,2)) AS total_freight,
       CASE WHEN SUM(i.price) = 0 THEN NULL ELSE CAST(SUM(i.freight_value) AS DOUBLE) / CAST(SUM(i.price) AS DOUBLE) END AS freight_ratio,
       AVG(CASE WHEN i.freight_value = 0 THEN 1.0 ELSE 0.0 END) AS share_free
FROM (SELECT DISTINCT * FROM order_items) i JOIN cur o USING (order_id)
LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) c ON c.customer_id = o.customer_id
GROUP BY c.customer_state
"""

PAYMENT_RECONCILIATION_SQL = "WITH " + _CUR + """,
it AS (SELECT order_id, SUM(price + freight_value) AS s FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
pa AS (SELECT order_id, SUM(payment_value) AS s, SUM(CASE WHEN payment_value IS NULL THEN 1 ELSE 0 END) AS nn
       FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
r AS (
  SELECT o.order_id, o.order_status, CAST(COALESCE(it.s, 0) AS DECIMAL(18,2)) AS items_total,
         CAST(COALESCE(pa.s, 0) AS DECIMAL(18,2)) AS paid_total, CAST(COALESCE(pa.nn, 0) AS BIGINT) AS n_null_payments
  FROM cur o LEFT JOIN it USING (order_id) LEFT JOIN pa USING (order_id)
)
SELECT order_id, order_status, items_total, paid_total,
       CAST(paid_total - items_total AS DECIMAL(18,2)) AS difference, n_null_payments
FROM r WHERE items_total <> paid_total OR n_null_payments > 0
"""

LANE_FREIGHT_PER_KG_SQL = "WITH " + _CUR + """,
l AS (
  SELECT s.seller_state, c.customer_state, COALESCE(p.product_category_name, 'unknown') AS category,
         i.freight_value, p.product_weight_g
  FROM (SELECT DISTINCT * FROM order_items) i
  JOIN products p ON p.product_id = i.product_id AND p.product_weight_g IS NOT NULL
  JOIN sellers s ON s.seller_id = i.seller_id
  JOIN cur o ON o.order_id = i.order_id
  JOIN (SELECT DISTINCT customer_id, customer_state FROM customers) c ON c.customer_id = o.customer_id
)
SELECT seller_state, customer_state, category, COUNT(*) AS n_items,
       CAST(SUM(freight_value) AS DECIMAL(18,2)) AS total_freight, SUM(product_weight_g) / 1000.0 AS total_weight_kg,
       CASE WHEN SUM(product_weight_g) > 0 THEN CAST(SUM(freight_value) AS DOUBLE) / (SUM(product_weight_g) / 1000.0) END
         AS freight_per_kg
FROM l GROUP BY 1, 2, 3
"""

INSTALLMENT_RECEIVABLES_SQL = """
WITH paid AS (
  SELECT (payment_value * 100)::BIGINT AS cents, greatest(payment_installments, 1) AS parts,
    date_trunc('month', order_purchase_timestamp)::DATE AS month
  FROM (SELECT DISTINCT * FROM order_payments) JOIN (
    SELECT DISTINCT * FROM shop_orders QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
  ) USING (order_id)
  WHERE lower(trim(payment_type)) = 'credit_card' AND lower(trim(order_status)) <> 'canceled' AND payment_value IS NOT NULL
),
due AS (
  SELECT month, (month + to_months(part::INT))::DATE AS due_month,
    cents // parts + CASE WHEN part = 1 THEN cents % parts ELSE 0 END AS cents
  FROM (SELECT *, unnest(range(1, parts + 1)) AS part FROM paid)
),
months AS (SELECT unnest(generate_series(min(month), max(due_month), INTERVAL 1 MONTH))::DATE AS due_in FROM due)
SELECT strftime(due_in, '%Y-%m') AS period,
  (coalesce(sum(cents) FILTER (due_month = due_in), 0) / 100)::DECIMAL(18, 2) AS amount_due,
  (coalesce(sum(cents) FILTER (due_month > due_in AND month <= due_in), 0) / 100)::DECIMAL(18, 2) AS outstanding
FROM months CROSS JOIN due GROUP BY due_in
"""
