"""Incremental maintenance: merging daily order extracts and refreshing touched fact months."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import wall_clock
from orderlens.plans.facts import order_facts, read_order_facts
from orderlens.sources.storage import overwrite_partitions
from orderlens.sources.store import LatestStore, Progress
from orderlens.sources.tables import RawTables


def current_orders_store(spark: SparkSession, path: str) -> LatestStore:
    """The stored current-orders table: latest ``extracted_at`` per ``order_id``."""
    return LatestStore(spark, path, schemas.SHOP_ORDERS, "order_id", "extracted_at")


def merge_order_extracts(spark: SparkSession, extracts: DataFrame, store_path: str,
                         max_extracts: int | None = None) -> DataFrame:
    """Upserts the extracts after the last applied one into the current-orders store.

    Extracts are the groups of rows sharing ``extracted_at``.  Because the
    newest version always wins, the pending extracts (up to ``max_extracts``
    of them, oldest first) are merged in one pass; the progress mark is
    written after the merge, so a stop at any point is repaired by rerunning.
    Returns the stored table.
    """
    store = current_orders_store(spark, store_path)
    progress = Progress(spark, store_path + "_progress")
    last = progress.last()
    pending = extracts if last is None else extracts.where(F.col("extracted_at") > wall_clock(last))
    if max_extracts is not None:
        marks = pending.select("extracted_at").distinct().orderBy("extracted_at").limit(max_extracts)
        upper = marks.agg(F.max("extracted_at")).collect()[0][0]
        if upper is not None:
            pending = pending.where(F.col("extracted_at") <= wall_clock(upper))
    upper = pending.agg(F.max("extracted_at")).collect()[0][0]
    if upper is not None:
        store.merge(pending)
        progress.record(upper)
    return store.read()


def incremental_fact_refresh(spark: SparkSession, t: RawTables, facts_path: str) -> DataFrame:
    """Rebuilds only the purchase months touched by order rows landed since the last run.

    Touched months are the purchase months of the new rows' orders (all of
    their versions); those months of the facts are rebuilt from every landed
    row and overwrite their partitions, while other months keep their files.
    The progress mark is written after the facts, so reruns are idempotent.
    """
    progress = Progress(spark, facts_path.rstrip("/") + "_progress")
    last = progress.last()
    orders = t.shop_orders
    new = orders if last is None else orders.where(F.col("extracted_at") > wall_clock(last))
    upper = new.agg(F.max("extracted_at")).collect()[0][0]
    if upper is not None:
        d = F.to_date("order_purchase_timestamp")
        touched = (
            orders.join(new.select("order_id").distinct(), "order_id", "left_semi")
            .select(F.year(d).alias("order_year"), F.month(d).alias("order_month"))
            .distinct()
        )
        in_touched = orders.join(
            touched, (F.year(d) == touched["order_year"]) & (F.month(d) == touched["order_month"]), "left_semi"
        )
        facts = order_facts(replace(t, shop_orders=in_touched))
        overwrite_partitions(facts.select([f.name for f in schemas.ORDER_FACTS.fields]), facts_path,
                             schemas.FACT_PARTITIONS)
        progress.record(upper)
    return read_order_facts(spark, facts_path)


INCREMENTAL_COLUMNS = ["order_id", "extracted_at", "payment_value", "review_score", "seller_id", "price",
                       "order_year", "order_month", "is_late"]
