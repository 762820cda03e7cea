"""Order facts: the joined, derived and cleaned order table, stored by purchase month.

One fact row per order row × payment × customer record × review × item (left
joins; a side without matches gives one row of NULLs), then rows without a
payment value are dropped.  Repeated raw rows and order versions are kept, so
they multiply; that is the documented grain of the facts, and reports that
need true per-order figures use the current-order operators instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import calendar_days
from orderlens.sources.storage import read_partitioned, write_partitioned
from orderlens.sources.tables import RawTables
from orderlens.workspace import new_run_dir


def join_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join adding ``customer_city, customer_state`` (n:1, copies multiply)."""
    return orders.join(customers.select("customer_id", "customer_city", "customer_state"), "customer_id", "left")


def join_payments(df: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join adding ``payment_value, payment_type`` (1:n)."""
    return df.join(payments.select("order_id", "payment_value", "payment_type"), "order_id", "left")


def join_reviews(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join adding ``review_score`` (1:n)."""
    return df.join(reviews.select("order_id", "review_score"), "order_id", "left")


def join_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Left join adding ``seller_id, price, freight_value`` (1:n)."""
    return df.join(items.select("order_id", "seller_id", "price", "freight_value"), "order_id", "left")


def with_purchase_calendar(df: DataFrame) -> DataFrame:
    """Adds ``order_purchase_date, order_year, order_month``."""
    d = F.to_date("order_purchase_timestamp")
    return df.withColumns({"order_purchase_date": d, "order_year": F.year(d), "order_month": F.month(d)})


def with_delivery_delay(df: DataFrame) -> DataFrame:
    """Adds ``delivery_delay_days``: delivered minus estimated, in calendar days."""
    return df.withColumn(
        "delivery_delay_days",
        calendar_days("order_delivered_customer_date", "order_estimated_delivery_date"),
    )


def with_late_flag(df: DataFrame) -> DataFrame:
    """Adds ``is_late``: 1 when the delay is above 0, else 0 (never NULL)."""
    return df.withColumn("is_late", F.when(F.col("delivery_delay_days") > 0, 1).otherwise(0))


def with_item_value(df: DataFrame) -> DataFrame:
    """Adds ``total_order_value = price + freight_value`` (one line's value)."""
    return df.withColumn(
        "total_order_value", (F.col("price") + F.col("freight_value")).cast(schemas.TOTAL)
    )


def drop_unpaid(df: DataFrame) -> DataFrame:
    """Drops rows with a NULL ``payment_value``.

    An explicit ``IS NOT NULL`` lets Catalyst turn the payments left join into
    an inner join and push the predicate into the payments scan.
    """
    return df.where(F.col("payment_value").isNotNull())


def joined_orders(t: RawTables) -> DataFrame:
    """The four left joins, before cleaning.

    Customers are joined to the orders first, while the rows are still one
    per order version; the three ``order_id`` joins then share one
    partitioning, so the fanned-out rows are never shuffled again.
    """
    return (
        t.shop_orders.transform(join_customers, t.customers)
        .transform(join_payments, t.order_payments)
        .transform(join_reviews, t.order_reviews)
        .transform(join_items, t.order_items)
    )


def order_facts(t: RawTables) -> DataFrame:
    """The order facts with the declared column order and types."""
    facts = (
        joined_orders(t)
        .transform(drop_unpaid)
        .transform(with_purchase_calendar)
        .transform(with_delivery_delay)
        .transform(with_late_flag)
        .transform(with_item_value)
    )
    return facts.select([F.col(f.name).cast(f.dataType) for f in schemas.ORDER_FACTS.fields])


def store_order_facts(t: RawTables, path: str) -> None:
    """Rebuilds the stored facts at ``path``, replacing the previous dataset."""
    write_partitioned(order_facts(t), path, schemas.FACT_PARTITIONS)


def read_order_facts(spark: SparkSession, path: str) -> DataFrame:
    """The stored facts with their declared schema (partition columns typed too)."""
    return read_partitioned(spark, path, schemas.ORDER_FACTS)


FACTS_FOR_MONTH_COLUMNS = [
    "order_id",
    "order_status",
    "order_purchase_timestamp",
    "payment_value",
    "seller_id",
    "price",
    "freight_value",
    "delivery_delay_days",
    "is_late",
    "total_order_value",
]


def facts_for_month(facts: DataFrame, year: int = 2018, month: int = 8) -> DataFrame:
    """One purchase month of the stored facts.

    The predicate is on the partition columns, so the scan lists and reads
    only that month's folder (``PartitionFilters`` in the plan).
    """
    return facts.where((F.col("order_year") == year) & (F.col("order_month") == month)).select(
        FACTS_FOR_MONTH_COLUMNS
    )


def run_build_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the facts from the raw tables in ``data_dir``; returns the stored rows."""
    path = new_run_dir(spark, "order_facts")
    store_order_facts(RawTables.load(spark, data_dir), path)
    return read_order_facts(spark, path)


def run_facts_for_month(spark: SparkSession, data_dir: str, year: int = 2018, month: int = 8) -> DataFrame:
    """Stores the facts, then reads one month back through partition pruning."""
    path = new_run_dir(spark, "order_facts")
    store_order_facts(RawTables.load(spark, data_dir), path)
    return facts_for_month(read_order_facts(spark, path), year, month)


ORDER_FACTS_SQL = """
SELECT o.*, p.payment_value, p.payment_type, c.customer_city, c.customer_state,
       r.review_score, i.seller_id, i.price, i.freight_value,
       CAST(o.order_purchase_timestamp AS DATE) AS order_purchase_date,
       CAST(year(o.order_purchase_timestamp) AS INT) AS order_year,
       CAST(month(o.order_purchase_timestamp) AS INT) AS order_month,
       CAST(date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                      CAST(o.order_delivered_customer_date AS DATE)) AS INT) AS delivery_delay_days,
       CASE WHEN date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                           CAST(o.order_delivered_customer_date AS DATE)) > 0 THEN 1 ELSE 0 END AS is_late,
       CAST(i.price + i.freight_value AS DECIMAL(18,2)) AS total_order_value
FROM shop_orders o
LEFT JOIN order_payments p ON o.order_id = p.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN order_reviews r ON o.order_id = r.order_id
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE p.payment_value IS NOT NULL
"""

FACTS_FOR_MONTH_SQL = "SELECT " + ", ".join(FACTS_FOR_MONTH_COLUMNS) + " FROM (" + ORDER_FACTS_SQL + \
    ") WHERE order_year = 2018 AND order_month = 8"
