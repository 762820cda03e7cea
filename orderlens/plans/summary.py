"""Monthly summary of the order facts and everything derived from it.

``monthly_summary`` keeps the source's grain: ``total_orders`` counts fact rows
and ``revenue`` sums payments once per fact row they meet.  It is computed from
per-order fan-out counts (see ``operators.fanout``), which equals grouping the
materialised facts but never builds them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import calendar_days, late_by_day, month_index_of_period, period, period_of, wall_clock
from orderlens.functions.numbers import ratio_percent_half_even, ratio_percent_half_up, safe_ratio
from orderlens.operators.fanout import order_fanout
from orderlens.operators.versions import current_orders, distinct_rows
from orderlens.sources.tables import RawTables


def fanout_of(t: RawTables) -> DataFrame:
    return order_fanout(t.shop_orders, t.order_payments, t.customers, t.order_reviews, t.order_items)


def _with_calendar(df: DataFrame) -> DataFrame:
    d = F.to_date("order_purchase_timestamp")
    return df.withColumns(
        {
            "order_year": F.year(d),
            "order_month": F.month(d),
            "is_late": F.when(
                calendar_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0, 1
            ).otherwise(0),
        }
    )


def monthly_summary(t: RawTables) -> DataFrame:
    """Per purchase year and month: fact rows, payment revenue and late flags (fan-out included)."""
    rows = fanout_of(t).where(F.col("fact_rows") > 0).transform(_with_calendar)
    return (
        rows.groupBy("order_year", "order_month")
        .agg(
            F.sum("fact_rows").alias("total_orders"),
            F.sum("fact_revenue").alias("revenue"),
            F.sum(F.col("is_late") * F.col("fact_rows")).alias("late_shipments"),
        )
        .select(
            F.col("order_year").cast("int"),
            F.col("order_month").cast("int"),
            F.col("total_orders").cast("long"),
            F.round("revenue", 2).cast(schemas.TOTAL).alias("revenue"),
            F.col("late_shipments").cast("long"),
        )
    )


def monthly_summary_from_facts(facts: DataFrame) -> DataFrame:
    """The same summary grouped over materialised (e.g. stored) facts."""
    return facts.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.round(F.sum("payment_value"), 2).cast(schemas.TOTAL).alias("revenue"),
        F.sum("is_late").cast("long").alias("late_shipments"),
    )


def sort_chronological(monthly: DataFrame) -> DataFrame:
    """Ascending by year and month."""
    return monthly.orderBy("order_year", "order_month")


def month_late_rate(t: RawTables, year: int = 2018, month: int = 8) -> DataFrame:
    """One row for a purchase month: ``late_count`` (NULL when empty), ``total``, ``late_rate``.

    A global aggregate always yields a row, so an empty month gives NULL, 0, NULL.
    """
    bought = F.col("order_purchase_timestamp")  # a range on the stored column reaches the scan
    start, end = dt.datetime(year, month, 1), dt.datetime(year + month // 12, month % 12 + 1, 1)
    in_month = t.shop_orders.where((bought >= wall_clock(start)) & (bought < wall_clock(end)))
    rows = fanout_of(replace(t, shop_orders=in_month)).where(F.col("fact_rows") > 0).transform(_with_calendar)
    agg = rows.agg(
        F.sum(F.col("is_late") * F.col("fact_rows")).cast("long").alias("late_count"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("total"),
    )
    return agg.withColumn("late_rate", ratio_percent_half_up(F.col("late_count"), F.col("total"), 2))


def late_rate_gate(t: RawTables, year: int = 2018, month: int = 8, threshold: float = 10) -> DataFrame:
    """The month's late rate with ``passed``: false only when the rounded rate exceeds ``threshold``."""
    rate = month_late_rate(t, year, month)
    return rate.select(
        F.lit(year).cast("int").alias("order_year"),
        F.lit(month).cast("int").alias("order_month"),
        "late_count",
        "total",
        "late_rate",
        (F.coalesce(F.col("late_rate"), F.lit(0.0)) <= F.lit(float(threshold))).alias("passed"),
    )


class LateRateAlert(RuntimeError):
    """Raised when a month's late-delivery rate is above the gate's threshold."""


def enforce_gate(verdict: DataFrame) -> list:
    """Collects the (one-row) verdict and raises ``LateRateAlert`` when it failed."""
    rows = verdict.collect()
    for r in rows:
        if r["passed"] is False:
            raise LateRateAlert(
                f"late rate {r['late_rate']}% for {r['order_year']}-{r['order_month']:02d} "
                f"is above the threshold"
            )
    return rows


def with_period(df: DataFrame) -> DataFrame:
    """Adds ``period`` (``YYYY-MM``) from ``order_year`` and ``order_month``."""
    return df.withColumn("period", period_of("order_year", "order_month"))


def with_late_rate(df: DataFrame) -> DataFrame:
    """Adds ``late_rate``: late_shipments / total_orders × 100, one decimal, ties to even; NULL for 0."""
    return df.withColumn("late_rate", ratio_percent_half_even(F.col("late_shipments"), F.col("total_orders"), 1))


def filter_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Keeps one purchase month (a partition filter on stored facts)."""
    return df.where((F.col("order_year") == year) & (F.col("order_month") == month))


def filter_late_delivery(df: DataFrame) -> DataFrame:
    """Rows delivered after the estimated moment (full timestamps, not calendar days)."""
    return df.where(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))


def monthly_report(monthly: DataFrame) -> DataFrame:
    """Dashboard rows: ``period``, totals, revenue as double and a one-decimal late percentage."""
    return monthly.select(
        period_of("order_year", "order_month").alias("period"),
        F.col("total_orders").cast("long"),
        F.col("revenue").cast("double"),
        F.col("late_shipments").cast("long"),
        ratio_percent_half_even(F.col("late_shipments"), F.col("total_orders"), 1).alias("late_rate"),
    ).orderBy("period")


def kpi_totals(monthly: DataFrame) -> DataFrame:
    """Headline totals with comma-separated display labels."""
    agg = monthly.agg(
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(schemas.TOTAL).alias("revenue"),
        F.coalesce(F.sum("late_shipments"), F.lit(0)).cast("long").alias("late_shipments"),
    )
    return agg.withColumns(
        {
            "total_orders_label": F.format_number("total_orders", 0),
            "revenue_label": F.concat(F.lit("$"), F.format_number(F.bround("revenue", 0), 0)),
            "late_shipments_label": F.format_number("late_shipments", 0),
        }
    )


def peak_month(report: DataFrame) -> DataFrame:
    """``period, total_orders`` of the largest month; the earliest on ties."""
    return report.orderBy(F.desc("total_orders"), F.asc("period")).limit(1).select("period", "total_orders")


def worst_late_month(monthly: DataFrame) -> DataFrame:
    """The month with the highest unrounded late share, as a percentage; earliest on ties."""
    rated = monthly.select(
        period_of("order_year", "order_month").alias("period"),
        safe_ratio(F.col("late_shipments"), F.col("total_orders")).alias("_rate"),
    ).where(F.col("_rate").isNotNull())
    return rated.orderBy(F.desc("_rate"), F.asc("period")).limit(1).select(
        "period", (F.col("_rate") * 100).alias("late_rate")
    )


def order_volume_growth(monthly: DataFrame) -> DataFrame:
    """Month-over-month ratio and growth over the first month of the fact-row volume.

    The previous month is found by calendar distance (a range frame over the
    month index), so a missing month gives NULL rather than the row before.
    The summary has one row per month, so the single-partition window is small.
    """
    m = monthly.select(
        period_of("order_year", "order_month").alias("period"),
        F.col("total_orders").cast("long"),
    ).withColumn("_idx", month_index_of_period("period"))
    prev = Window.orderBy("_idx").rangeBetween(-1, -1)
    first = Window.orderBy("_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "period",
        "total_orders",
        safe_ratio(F.col("total_orders"), F.max("total_orders").over(prev)).alias("mom_ratio"),
        safe_ratio(F.col("total_orders"), F.first("total_orders").over(first)).alias("growth_multiple"),
        (F.col("_idx") - F.first("_idx").over(first)).cast("int").alias("months_elapsed"),
    )


def monthly_revenue_trend(t: RawTables) -> DataFrame:
    """Per ``YYYY-MM``: fan-out payment sum over fact rows and distinct orders among them."""
    rows = fanout_of(t).where(F.col("fact_rows") > 0)
    return (
        rows.groupBy(period("order_purchase_timestamp").alias("month"))
        .agg(
            F.sum("fact_revenue").cast("decimal(20,2)").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .orderBy("month")
    )


def monthly_summary_by_order(t: RawTables) -> DataFrame:
    """True monthly figures: each current paid order and each distinct payment counted once."""
    pays = (
        distinct_rows(t.order_payments, "order_id", "payment_sequential", "payment_value")
        .where(F.col("payment_value").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )
    orders = current_orders(t.shop_orders, "order_purchase_timestamp", "order_delivered_customer_date",
                            "order_estimated_delivery_date").join(pays, "order_id", "inner")
    d = F.to_date("order_purchase_timestamp")
    return (
        orders.groupBy(F.year(d).alias("order_year"), F.month(d).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("paid").cast(schemas.TOTAL).alias("revenue"),
            F.sum(
                F.when(late_by_day("order_delivered_customer_date", "order_estimated_delivery_date"), 1).otherwise(0)
            ).cast("long").alias("late_shipments"),
        )
        .select(F.col("order_year").cast("int"), F.col("order_month").cast("int"),
                "total_orders", "revenue", "late_shipments")
    )


def stage_row_counts(t: RawTables) -> DataFrame:
    """Row counts of the five raw inputs, of the joined rows and of the cleaned facts."""
    def n(df: DataFrame, stage: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows")

    fan = fanout_of(t).agg(
        F.coalesce(F.sum("joined_rows"), F.lit(0)).cast("long").alias("joined"),
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("clean"),
    )
    derived = fan.select(F.explode(F.array(
        F.struct(F.lit("joined").alias("stage"), F.col("joined").alias("n_rows")),
        F.struct(F.lit("clean").alias("stage"), F.col("clean").alias("n_rows")),
    )).alias("s")).select("s.*")
    parts = [
        n(t.shop_orders, "orders"),
        n(t.order_payments, "payments"),
        n(t.customers, "customers"),
        n(t.order_reviews, "reviews"),
        n(t.order_items, "items"),
        derived,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def seller_late_stats(t: RawTables) -> DataFrame:
    """Per seller: fact rows delivered after the estimated moment and their mean day delay.

    Each late order row contributes ``payments × customer records × reviews``
    rows per item line (one NULL-seller line when it has no items), so the
    rows are weighted instead of materialised.
    """
    fan = fanout_of(t).where(
        (F.col("n_paid") > 0)
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )
    per_line = fan.select(
        "order_id",
        (F.col("n_paid") * F.greatest(F.coalesce("n_customers", F.lit(0)), F.lit(1))
         * F.greatest(F.coalesce("n_reviews", F.lit(0)), F.lit(1))).alias("w"),
        calendar_days("order_delivered_customer_date", "order_estimated_delivery_date").alias("delay"),
    )
    lines = per_line.join(t.order_items.select("order_id", "seller_id"), "order_id", "left")
    return lines.groupBy("seller_id").agg(
        F.sum("w").cast("long").alias("late_shipments"),
        (F.sum(F.col("w") * F.col("delay")) / F.sum("w")).cast("double").alias("avg_delay_days"),
    )


def top_late_sellers(stats: DataFrame, k: int = 20) -> DataFrame:
    """The k sellers with most late fact rows; ties by seller id, the NULL seller last."""
    top = stats.orderBy(F.desc("late_shipments"), F.asc_nulls_last("seller_id")).limit(k)
    w = Window.orderBy(F.desc("late_shipments"), F.asc_nulls_last("seller_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("late_rank"), "seller_id", "late_shipments", "avg_delay_days"
    )


def run_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sort_chronological(monthly_summary(RawTables.load(spark, data_dir)))


def run_month_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_late_rate(RawTables.load(spark, data_dir))


def run_late_rate_gate(spark: SparkSession, data_dir: str, year: int = 2018, month: int = 8,
                       threshold: float = 10) -> DataFrame:
    """The gate's verdict row; raises ``LateRateAlert`` stating the rate when the month fails."""
    verdict = late_rate_gate(RawTables.load(spark, data_dir), year, month, threshold)
    rows = enforce_gate(verdict)
    return spark.createDataFrame(rows, verdict.schema)


def run_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_report(monthly_summary(RawTables.load(spark, data_dir)))


def run_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi_totals(monthly_summary(RawTables.load(spark, data_dir)))


def run_peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_month(monthly_report(monthly_summary(RawTables.load(spark, data_dir))))


def run_worst_late_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return worst_late_month(monthly_summary(RawTables.load(spark, data_dir)))


def run_order_volume_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_volume_growth(monthly_summary(RawTables.load(spark, data_dir)))


def run_monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_trend(RawTables.load(spark, data_dir))


def run_monthly_summary_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_summary_by_order(RawTables.load(spark, data_dir))


def run_stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_row_counts(RawTables.load(spark, data_dir))


def run_seller_late_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return seller_late_stats(RawTables.load(spark, data_dir))


def run_top_late_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_late_sellers(seller_late_stats(RawTables.load(spark, data_dir)))


# Reference SQL (DuckDB) over the raw tables, used by the tests as a brute-force
# check: it materialises the join fan-out that the Spark plans only count.
_FACTS_CTE = """
WITH facts AS (
  SELECT o.*, p.payment_value, i.seller_id,
         CAST(year(o.order_purchase_timestamp) AS INT) AS order_year,
         CAST(month(o.order_purchase_timestamp) AS INT) AS order_month,
         CASE WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                             CAST(o.order_delivered_customer_date AS DATE)) > 0 THEN 1 ELSE 0 END AS is_late
  FROM shop_orders o
  LEFT JOIN order_payments p ON o.order_id = p.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
  LEFT JOIN order_items i ON o.order_id = i.order_id
  WHERE p.payment_value IS NOT NULL
)
"""

MONTHLY_SUMMARY_SQL = _FACTS_CTE + """
SELECT order_year, order_month, COUNT(*) AS total_orders,
       CAST(ROUND(SUM(payment_value), 2) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(is_late) AS BIGINT) AS late_shipments
FROM facts GROUP BY order_year, order_month ORDER BY order_year, order_month
"""

MONTH_LATE_RATE_SQL = _FACTS_CTE + """
SELECT CAST(SUM(is_late) AS BIGINT) AS late_count, COUNT(*) AS total,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE CAST(ROUND(CAST(SUM(is_late) AS DECIMAL(38,10)) * 100 / COUNT(*), 2) AS DOUBLE) END AS late_rate
FROM facts WHERE order_year = 2018 AND order_month = 8
"""

LATE_RATE_GATE_SQL = _FACTS_CTE + """
SELECT 2018 AS order_year, 8 AS order_month, CAST(SUM(is_late) AS BIGINT) AS late_count, COUNT(*) AS total,
       CASE WHEN COUNT(*) = 0 THEN NULL
            ELSE CAST(ROUND(CAST(SUM(is_late) AS DECIMAL(38,10)) * 100 / COUNT(*), 2) AS DOUBLE) END AS late_rate,
       COALESCE(ROUND(CAST(SUM(is_late) AS DECIMAL(38,10)) * 100 / NULLIF(COUNT(*), 0), 2), 0) <= 10 AS passed
FROM facts WHERE order_year = 2018 AND order_month = 8
"""

MONTHLY_REVENUE_TREND_SQL = _FACTS_CTE + """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
       CAST(SUM(payment_value) AS DECIMAL(20,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders
FROM facts GROUP BY 1 ORDER BY 1
"""

SELLER_LATE_STATS_SQL = """
SELECT i.seller_id, COUNT(*) AS late_shipments,
       AVG(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                     CAST(o.order_delivered_customer_date AS DATE))) AS avg_delay_days
FROM shop_orders o
LEFT JOIN order_payments p ON o.order_id = p.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN order_reviews r ON o.order_id = r.order_id
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE p.payment_value IS NOT NULL
  AND o.order_delivered_customer_date > o.order_estimated_delivery_date
GROUP BY i.seller_id
"""

STAGE_ROW_COUNTS_SQL = """
SELECT 'orders' AS stage, COUNT(*) AS n_rows FROM shop_orders
UNION ALL SELECT 'payments', COUNT(*) FROM order_payments
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'reviews', COUNT(*) FROM order_reviews
UNION ALL SELECT 'items', COUNT(*) FROM order_items
UNION ALL SELECT 'joined', COUNT(*) FROM shop_orders o
  LEFT JOIN order_payments p ON o.order_id = p.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
  LEFT JOIN order_items i ON o.order_id = i.order_id
UNION ALL SELECT 'clean', COUNT(*) FROM shop_orders o
  LEFT JOIN order_payments p ON o.order_id = p.order_id
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN order_reviews r ON o.order_id = r.order_id
  LEFT JOIN order_items i ON o.order_id = i.order_id
  WHERE p.payment_value IS NOT NULL
"""

MONTHLY_SUMMARY_BY_ORDER_SQL = """
WITH cur AS (
  SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1
), pay AS (
  SELECT order_id, SUM(payment_value) AS paid
  FROM (SELECT DISTINCT * FROM order_payments) WHERE payment_value IS NOT NULL GROUP BY order_id
)
SELECT CAST(year(order_purchase_timestamp) AS INT) AS order_year,
       CAST(month(order_purchase_timestamp) AS INT) AS order_month,
       COUNT(*) AS total_orders, CAST(SUM(paid) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(CASE WHEN CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
                     THEN 1 ELSE 0 END) AS BIGINT) AS late_shipments
FROM cur JOIN pay USING (order_id) GROUP BY 1, 2
"""

PEAK_MONTH_SQL = _FACTS_CTE + """,
m AS (SELECT order_year, order_month, COUNT(*) AS total_orders FROM facts GROUP BY 1, 2)
SELECT printf('%04d-%02d', order_year, order_month) AS period, total_orders
FROM m ORDER BY total_orders DESC, period LIMIT 1
"""

WORST_LATE_MONTH_SQL = _FACTS_CTE + """,
m AS (SELECT order_year, order_month, COUNT(*) AS n, SUM(is_late) AS k FROM facts GROUP BY 1, 2)
SELECT printf('%04d-%02d', order_year, order_month) AS period, k * 100.0 / n AS late_rate
FROM m ORDER BY k / n DESC, period LIMIT 1
"""

ORDER_VOLUME_GROWTH_SQL = _FACTS_CTE + """,
m AS (SELECT order_year * 12 + order_month - 1 AS idx, printf('%04d-%02d', order_year, order_month) AS period,
             COUNT(*) AS total_orders FROM facts GROUP BY 1, 2)
SELECT a.period, a.total_orders, a.total_orders / b.total_orders AS mom_ratio,
       a.total_orders / (SELECT total_orders FROM m ORDER BY idx LIMIT 1) AS growth_multiple,
       CAST(a.idx - (SELECT MIN(idx) FROM m) AS INT) AS months_elapsed
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
"""

TOP_LATE_SELLERS_SQL = "SELECT CAST(row_number() OVER (ORDER BY late_shipments DESC, seller_id ASC NULLS LAST) AS INT) " \
    "AS late_rank, * FROM (" + SELLER_LATE_STATS_SQL + ") ORDER BY late_shipments DESC, seller_id ASC NULLS LAST LIMIT 20"
