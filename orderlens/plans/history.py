"""Orders over time: their versions with periods of validity, and the backlog of each day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.dates import wall_clock
from orderlens.functions.text import clean_label
from orderlens.operators.versions import current_orders
from orderlens.sources.store import LatestStore
from orderlens.sources.tables import RawTables, read_table
from orderlens.workspace import new_run_dir

ORDER_COLUMNS = [f for f in schemas.SHOP_ORDERS.fields if f.name != "extracted_at"]
ORDER_HISTORY = T.StructType([*ORDER_COLUMNS, T.StructField("valid_from", schemas.TS), T.StructField("valid_to", schemas.TS)])


def order_history_store(spark: SparkSession, path: str) -> LatestStore:
    """The stored order history: one row per order and ``valid_from``.

    When a version ends, it is appended again with its ``valid_to``, and that row counts from then on.
    """
    return LatestStore(spark, path, ORDER_HISTORY, ("order_id", "valid_from"), "valid_to")


def extend_order_history(store: LatestStore, extracts: DataFrame) -> None:
    """Adds order extracts to the history; later ones must not be added before earlier ones.

    A row opens a new version if anything but the time of its extract differs from the order's version before it.
    Rows no newer than the order's open version are known already, so adding an extract again changes nothing.
    Only the histories of orders in the extracts are read, and all that is new is appended in one write.
    """
    landed = extracts.withColumnRenamed("extracted_at", "valid_from").distinct()
    ids = landed.select("order_id").distinct()
    known = store.read(among=ids).where("valid_to IS NULL").drop("valid_to")
    rows = known.withColumn("stored", F.lit(True)).unionByName(landed.withColumn("stored", F.lit(False)))

    order = Window.partitionBy("order_id")
    by_time = order.orderBy("valid_from", F.desc("stored"))
    state = F.struct(*[f.name for f in ORDER_COLUMNS])
    is_new = F.coalesce(F.col("valid_from") > F.max(F.when(F.col("stored"), F.col("valid_from"))).over(order), F.lit(True))
    versions = (
        rows.withColumn("new", is_new).where("stored OR new")
        .withColumn("changed", ~state.eqNullSafe(F.lag(state).over(by_time))).where("changed")
        .withColumn("valid_to", F.lead("valid_from").over(by_time))
    )
    store.merge(versions.where("NOT stored OR valid_to IS NOT NULL"))


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The orders as they were known at ``moment``, with the columns of ``shop_orders``, for use in any report."""
    at = wall_clock(moment)
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return history.where(valid).withColumnRenamed("valid_from", "extracted_at").drop("valid_to")


def daily_order_backlog(orders: DataFrame, last_day: dt.date = dt.date(2018, 10, 19)) -> DataFrame:
    """Per calendar day until ``last_day``: orders open at its end, by the stage they wait in.

    Every order enters and leaves a stage at most once, so a day's count is the sum of all entries and exits so far.
    Canceled and unavailable orders, and delivered ones without a delivery time, are left out.
    """
    current = current_orders(orders, "order_status", "order_purchase_timestamp", "order_approved_at",
                             "order_delivered_carrier_date", "order_delivered_customer_date")
    status = clean_label("order_status")
    lost = status.isin("canceled", "unavailable") | (
        (status == "delivered") & F.col("order_delivered_customer_date").isNull())
    never = F.lit(dt.date(9999, 12, 31))
    bought = F.to_date("order_purchase_timestamp")
    approved, shipped, delivered = (F.coalesce(F.to_date(c), never) for c in (
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"))
    stages = {
        "awaiting_approval": (bought, F.least(approved, shipped, delivered)),
        "awaiting_handover": (F.greatest(bought, approved), F.least(shipped, delivered)),
        "in_transit": (F.greatest(bought, shipped), delivered),
    }
    changes = F.flatten(F.array(*[
        F.when(start < end, F.array(
            F.struct(start.alias("day"), F.lit(stage).alias("stage"), F.lit(1).alias("change")),
            F.struct(end.alias("day"), F.lit(stage).alias("stage"), F.lit(-1).alias("change")),
        )).otherwise(F.array())
        for stage, (start, end) in stages.items()]))
    kept = current.where(~lost)
    per_day = kept.select(F.inline(changes)).groupBy("day").pivot("stage", list(stages)).agg(F.sum("change"))
    days = kept.agg(F.min(bought).alias("first")).where(F.col("first") <= F.lit(last_day)).select(
        F.explode(F.sequence("first", F.lit(last_day))).alias("day"))
    so_far = Window.partitionBy().orderBy("day")  # over one row per calendar day
    counts = days.join(per_day, "day", "left").select("day", *[
        F.coalesce(F.sum(stage).over(so_far), F.lit(0)).alias(stage) for stage in stages])
    return counts.withColumn("n_open", sum((F.col(stage) for stage in stages), F.lit(0)))


def run_order_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the history from the landed extracts, one year of extracts after the other."""
    orders = read_table(spark, data_dir, "shop_orders")
    store = order_history_store(spark, new_run_dir(spark, "order_history"))
    year = F.year("extracted_at")
    for (landed_in,) in orders.select(year).distinct().orderBy(year).collect():
        extend_order_history(store, orders.where(year == landed_in))
    return store.read()


def run_daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_order_backlog(RawTables.load(spark, data_dir).shop_orders)


_STATE_SQL = ", ".join(f.name for f in ORDER_COLUMNS)

ORDER_VERSION_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM (SELECT DISTINCT * FROM shop_orders)
  QUALIFY row({_STATE_SQL}) IS DISTINCT FROM lag(row({_STATE_SQL})) OVER (PARTITION BY order_id ORDER BY extracted_at)
)
SELECT {_STATE_SQL}, extracted_at AS valid_from,
  lead(extracted_at) OVER (PARTITION BY order_id ORDER BY extracted_at) AS valid_to
FROM versions
"""

DAILY_ORDER_BACKLOG_SQL = """
WITH kept AS (
  SELECT DISTINCT * FROM shop_orders QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY order_id)
),
counted AS (
  SELECT * FROM kept WHERE lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
    AND NOT (lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (
  SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, DATE '2018-10-19', INTERVAL 1 DAY))::DATE AS day
  FROM counted
),
open_orders AS (
  SELECT day, CASE WHEN order_delivered_carrier_date < day + 1 THEN 'transit'
    WHEN order_approved_at < day + 1 THEN 'handover' ELSE 'approval' END AS stage
  FROM days JOIN counted ON order_purchase_timestamp < day + 1
    AND NOT coalesce(order_delivered_customer_date < day + 1, false)
)
SELECT day, count(*) FILTER (stage = 'approval') AS awaiting_approval,
  count(*) FILTER (stage = 'handover') AS awaiting_handover, count(*) FILTER (stage = 'transit') AS in_transit,
  count(stage) AS n_open
FROM days LEFT JOIN open_orders USING (day) GROUP BY day
"""
