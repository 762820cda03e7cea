"""Data-quality checks over the raw extracts: completeness, rule violations, orphans, spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_index_of_period, period
from orderlens.functions.text import clean_label
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.plans.delivery import join_item_orders, join_product_category
from orderlens.sources.tables import RawTables
from orderlens.workspace import new_run_dir

# Order statuses the marketplace uses, after trimming and lower-casing.
KNOWN_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved"]

COMPLETENESS_COLUMNS = [
    "order_id", "seller_id", "shipping_limit_date", "price", "freight_value", "product_id",
    "product_category_name", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]


def status_completeness(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per stored status: non-NULL counts of each column over item × order × product rows."""
    joined = join_item_orders(items, orders).transform(join_product_category, products)
    return (
        joined.where(F.col("order_status").isNotNull())
        .groupBy("order_status")
        .agg(*[F.count(c).alias(f"n_{c}") for c in COMPLETENESS_COLUMNS])
    )


def order_rule_violations(orders: DataFrame) -> DataFrame:
    """One row per (distinct order row, broken rule): ``order_id, extracted_at, reason``."""
    rows = distinct_rows(orders)
    status = clean_label("order_status")
    rules = [
        ("status_unknown", ~status.isin(*KNOWN_STATUSES)),
        ("status_not_clean", F.col("order_status") != status),
        ("delivered_without_date", (status == "delivered") & F.col("order_delivered_customer_date").isNull()),
        ("approval_before_purchase", F.col("order_approved_at") < F.col("order_purchase_timestamp")),
        ("carrier_before_approval", F.col("order_delivered_carrier_date") < F.col("order_approved_at")),
        ("delivery_before_carrier", F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return rows.select("order_id", "extracted_at", F.explode(reasons).alias("reason"))


def split_valid_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, unchanged; quarantine rows with their reasons)."""
    bad = order_rule_violations(orders)
    keys = bad.select("order_id", "extracted_at").distinct()
    good = orders.join(
        keys, (orders["order_id"] == keys["order_id"]) & (orders["extracted_at"] == keys["extracted_at"]), "left_anti"
    )
    return good, bad


def write_quarantine(orders: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Stores the passing rows and the quarantined (row, reason) pairs as separate tables."""
    good, bad = split_valid_orders(orders)
    good.write.mode("overwrite").parquet(valid_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def orphan_references(t: RawTables) -> DataFrame:
    """Per child→parent relation: distinct child rows, NULL keys and keys with no parent."""
    def check(child: DataFrame, key: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
        rows = distinct_rows(child)
        parents = parent.select(F.col(parent_key).alias("_pk")).distinct()
        tagged = rows.join(parents, rows[key] == parents["_pk"], "left")
        return tagged.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(F.col(key).isNull().cast("long")).alias("n_null"),
            F.sum((F.col(key).isNotNull() & F.col("_pk").isNull()).cast("long")).alias("n_orphans"),
        ).select(F.lit(name).alias("relation"),
                 F.col("n_rows").cast("long"),
                 F.coalesce("n_null", F.lit(0)).cast("long").alias("n_null"),
                 F.coalesce("n_orphans", F.lit(0)).cast("long").alias("n_orphans"))

    parts = [
        check(t.order_items, "order_id", t.shop_orders, "order_id", "order_items.order_id>shop_orders"),
        check(t.order_items, "product_id", t.products, "product_id", "order_items.product_id>products"),
        check(t.order_items, "seller_id", t.sellers, "seller_id", "order_items.seller_id>sellers"),
        check(t.order_payments, "order_id", t.shop_orders, "order_id", "order_payments.order_id>shop_orders"),
        check(t.order_reviews, "order_id", t.shop_orders, "order_id", "order_reviews.order_id>shop_orders"),
        check(t.shop_orders, "customer_id", t.customers, "customer_id", "shop_orders.customer_id>customers"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def status_anomalies(orders: DataFrame, z: float = 3.0) -> DataFrame:
    """Per month and metric: the cancellation or delivery-failure rate against a 12-month baseline.

    The baseline is the previous 12 calendar months present (a range frame
    on the month index), with at least 6 of them; the window runs over the
    monthly aggregate, two short series, not over orders.
    """
    cur = current_orders(orders, "order_status", "order_purchase_timestamp", "order_delivered_carrier_date",
                         "order_delivered_customer_date")
    status = clean_label("order_status")
    monthly = cur.groupBy(period("order_purchase_timestamp").alias("period")).agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum((status == "canceled").cast("long")).alias("_canceled"),
        F.sum(
            (F.col("order_delivered_carrier_date").isNotNull() & F.col("order_delivered_customer_date").isNull()).cast(
                "long"
            )
        ).alias("_failed"),
    )
    long_form = monthly.select(
        "period", "n_orders",
        F.explode(F.array(
            F.struct(F.lit("cancellation").alias("metric"), F.col("_canceled").alias("k")),
            F.struct(F.lit("delivery_failure").alias("metric"), F.col("_failed").alias("k")),
        )).alias("m"),
    ).select("period", F.col("m.metric").alias("metric"), "n_orders",
             (F.col("m.k") / F.col("n_orders")).alias("rate"))
    w = Window.partitionBy("metric").orderBy("_idx").rangeBetween(-12, -1)
    base = long_form.withColumn("_idx", month_index_of_period("period")).withColumns(
        {"_n": F.count("rate").over(w), "_mean": F.avg("rate").over(w), "_std": F.stddev_samp("rate").over(w)}
    )
    enough = F.col("_n") >= 6
    return base.select(
        "period", "metric", "n_orders", "rate",
        F.when(enough, F.col("_mean")).alias("baseline_mean"),
        F.when(enough, F.col("_std")).alias("baseline_std"),
        F.coalesce(
            F.when(enough, F.col("rate") > F.col("_mean") + F.lit(z) * F.col("_std")), F.lit(False)
        ).alias("is_anomaly"),
    )


def project_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keeps the named columns in the given order; duplicate rows stay."""
    return df.select(*cols)


def preview_rows(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """First n rows in a stated order (a top-n, not a full sort)."""
    return df.orderBy(*(order_by or df.columns)).limit(n)


def preview_first_orders(orders: DataFrame, n: int = 5) -> DataFrame:
    """First n raw order rows by purchase time, order id, then extract time."""
    return preview_rows(orders, n, ["order_purchase_timestamp", "order_id", "extracted_at"])


def run_status_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    t = RawTables.load(spark, data_dir)
    return status_completeness(t.order_items, t.shop_orders, t.products)


def run_validate_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the passing and the quarantined rows as two tables and returns the latter."""
    folder = new_run_dir(spark, "checked_orders")
    write_quarantine(RawTables.load(spark, data_dir).shop_orders, f"{folder}/valid", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def run_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_references(RawTables.load(spark, data_dir))


def run_status_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_anomalies(RawTables.load(spark, data_dir).shop_orders)


def run_preview_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_first_orders(RawTables.load(spark, data_dir).shop_orders)


def run_dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_orders(RawTables.load(spark, data_dir).shop_orders)


STATUS_COMPLETENESS_SQL = """
SELECT o.order_status, COUNT(i.order_id) AS n_order_id, COUNT(i.seller_id) AS n_seller_id,
  COUNT(i.shipping_limit_date) AS n_shipping_limit_date, COUNT(i.price) AS n_price,
  COUNT(i.freight_value) AS n_freight_value, COUNT(p.product_id) AS n_product_id,
  COUNT(p.product_category_name) AS n_product_category_name, COUNT(o.customer_id) AS n_customer_id,
  COUNT(o.order_purchase_timestamp) AS n_order_purchase_timestamp,
  COUNT(o.order_delivered_carrier_date) AS n_order_delivered_carrier_date,
  COUNT(o.order_delivered_customer_date) AS n_order_delivered_customer_date,
  COUNT(o.order_estimated_delivery_date) AS n_order_estimated_delivery_date
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id JOIN products p ON i.product_id = p.product_id
WHERE o.order_status IS NOT NULL GROUP BY o.order_status
"""

VALIDATE_RAW_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM shop_orders), c AS (SELECT *, lower(trim(order_status)) AS s FROM r)
SELECT order_id, extracted_at, 'status_unknown' AS reason FROM c
  WHERE s NOT IN ('delivered','shipped','canceled','unavailable','invoiced','processing','created','approved')
UNION ALL SELECT order_id, extracted_at, 'status_not_clean' FROM c WHERE order_status <> s
UNION ALL SELECT order_id, extracted_at, 'delivered_without_date' FROM c
  WHERE s = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, extracted_at, 'approval_before_purchase' FROM c WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, extracted_at, 'carrier_before_approval' FROM c WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, extracted_at, 'delivery_before_carrier' FROM c
  WHERE order_delivered_customer_date < order_delivered_carrier_date
"""

ORPHAN_REFERENCES_SQL = """
SELECT 'order_items.order_id>shop_orders' AS relation, COUNT(*) AS n_rows,
  SUM(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS n_null,
  SUM(CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) THEN 1 ELSE 0 END) AS n_orphans
FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items.product_id>products', COUNT(*), SUM(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END),
  SUM(CASE WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) THEN 1 ELSE 0 END)
FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_items.seller_id>sellers', COUNT(*), SUM(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END),
  SUM(CASE WHEN seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers) THEN 1 ELSE 0 END)
FROM (SELECT DISTINCT * FROM order_items)
UNION ALL SELECT 'order_payments.order_id>shop_orders', COUNT(*), SUM(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END),
  SUM(CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) THEN 1 ELSE 0 END)
FROM (SELECT DISTINCT * FROM order_payments)
UNION ALL SELECT 'order_reviews.order_id>shop_orders', COUNT(*), SUM(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END),
  SUM(CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders) THEN 1 ELSE 0 END)
FROM (SELECT DISTINCT * FROM order_reviews)
UNION ALL SELECT 'shop_orders.customer_id>customers', COUNT(*), SUM(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END),
  SUM(CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 1 ELSE 0 END)
FROM (SELECT DISTINCT * FROM shop_orders)
"""

DEDUPE_ORDERS_SQL = """
SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
"""

PREVIEW_FIRST_ORDERS_SQL = """
SELECT * FROM shop_orders ORDER BY order_purchase_timestamp, order_id, extracted_at LIMIT 5
"""

STATUS_ANOMALIES_SQL = """
WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1),
m AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS period, COUNT(*) AS n_orders,
         SUM(CASE WHEN lower(trim(order_status)) = 'canceled' THEN 1 ELSE 0 END) AS c,
         SUM(CASE WHEN order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NULL THEN 1 ELSE 0 END) AS f
  FROM cur GROUP BY 1
), l AS (
  SELECT period, 'cancellation' AS metric, n_orders, c / n_orders AS rate FROM m
  UNION ALL SELECT period, 'delivery_failure', n_orders, f / n_orders FROM m
), x AS (
  SELECT *, CAST(substr(period, 1, 4) AS INT) * 12 + CAST(substr(period, 6, 2) AS INT) - 1 AS idx FROM l
), b AS (
  SELECT a.period, a.metric, a.n_orders, a.rate, COUNT(p.rate) AS n, AVG(p.rate) AS mu, stddev_samp(p.rate) AS sd
  FROM x a LEFT JOIN x p ON a.metric = p.metric AND p.idx BETWEEN a.idx - 12 AND a.idx - 1
  GROUP BY a.period, a.metric, a.n_orders, a.rate
)
SELECT period, metric, n_orders, rate, CASE WHEN n >= 6 THEN mu END AS baseline_mean,
       CASE WHEN n >= 6 THEN sd END AS baseline_std,
       COALESCE(CASE WHEN n >= 6 THEN rate > mu + 3 * sd END, false) AS is_anomaly
FROM b
"""
