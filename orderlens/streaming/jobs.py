"""Streaming views of orders and reviews.

Every job reads Parquet files as they land (``readStream``), keeps its state
in Spark's checkpointed state store or in a stored table, and writes each
micro-batch idempotently: per-batch results go to a folder named after the
batch id and are overwritten if the batch is replayed after a stop, so a
restart neither loses nor doubles anything.  Final answers are small
aggregates over those batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.functions.dates import hours_between, late_by_day, period
from orderlens.operators.versions import distinct_rows, latest_per_key
from orderlens.sources.store import LatestStore
from orderlens.workspace import path_exists

def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(stream: DataFrame, sink, checkpoint: str, output_mode: str = "append") -> None:
    """Processes everything available now through ``sink`` (a foreachBatch function), then stops."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_writer(log: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{log.rstrip('/')}/batch={batch_id:012d}")

    return write


def _read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(log).select([f.name for f in schema.fields])
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- current orders -------------------------------------------------------------------------

def stream_current_orders(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Upserts each micro-batch of order versions into the current-orders store.

    The store merge keeps the greatest ``extracted_at`` per order, so a
    replayed batch, exact copies or stale versions never replace newer data.
    """
    store = LatestStore(spark, store_path, schemas.SHOP_ORDERS, "order_id", "extracted_at")
    _run(read_stream(spark, source, schemas.SHOP_ORDERS, files_per_batch),
         lambda df, _id: store.merge(df), checkpoint)
    return store.read()


# --- monthly late rate ----------------------------------------------------------------------

_DELTA = T.StructType([
    T.StructField("period", T.StringType()), T.StructField("d_orders", T.LongType()),
    T.StructField("d_delivered", T.LongType()), T.StructField("d_late", T.LongType()),
])


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    return df.select(
        period("order_purchase_timestamp").alias("period"),
        F.lit(sign).cast("long").alias("d_orders"),
        (F.col("order_delivered_customer_date").isNotNull().cast("long") * sign).alias("d_delivered"),
        (late_by_day("order_delivered_customer_date", "order_estimated_delivery_date").cast("long") * sign).alias(
            "d_late"
        ),
    )


def stream_monthly_late_rate(spark: SparkSession, source: str, log: str, checkpoint: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per purchase month: current orders, deliveries and late deliveries, revised by newer versions.

    Each micro-batch compares its newest version of every order with the
    version held in a current-orders store: a newer version retracts the
    stored one's counts and adds its own.  The batch's summed deltas are
    written to a folder named after the batch before the store is merged;
    when a replayed batch finds that folder complete it only repeats the
    (idempotent) merge, so nothing is counted twice.  All of it runs as
    joins and aggregates, with no per-order Python.
    """
    store = LatestStore(spark, log.rstrip("/") + "_orders", schemas.SHOP_ORDERS, "order_id", "extracted_at")

    def sink(df: DataFrame, batch_id: int) -> None:
        folder = f"{log.rstrip('/')}/batch={batch_id:012d}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            fresh = latest_per_key(df, "order_id", "extracted_at").checkpoint(eager=True)
            stored = store.read(among=fresh.select("order_id"))
            old = stored.select([F.col(c).alias(f"old_{c}") for c in stored.columns])
            paired = fresh.join(old, fresh["order_id"] == old["old_order_id"], "left")
            newer = paired.where(F.col("old_extracted_at").isNull() | (F.col("extracted_at") > F.col("old_extracted_at")))
            replaced = newer.where(F.col("old_order_id").isNotNull()).select(
                [F.col(f"old_{c}").alias(c) for c in stored.columns]
            )
            deltas = _contribution(newer.select(fresh.columns), 1).unionByName(_contribution(replaced, -1))
            (deltas.groupBy("period").agg(F.sum("d_orders").alias("d_orders"), F.sum("d_delivered").alias("d_delivered"),
                                          F.sum("d_late").alias("d_late"))
             .write.mode("overwrite").parquet(folder))
        store.merge(df)

    _run(read_stream(spark, source, schemas.SHOP_ORDERS, files_per_batch), sink, checkpoint)
    return monthly_late_rate_from_log(spark, log)


def monthly_late_rate_from_log(spark: SparkSession, log: str) -> DataFrame:
    totals = _read_log(spark, log, _DELTA).groupBy("period").agg(
        F.sum("d_orders").cast("long").alias("n_orders"),
        F.sum("d_delivered").cast("long").alias("n_delivered"),
        F.sum("d_late").cast("long").alias("n_late"),
    )
    return totals.where(F.col("n_orders") > 0).withColumn(
        "late_rate", F.try_divide(F.col("n_late").cast("double"), F.col("n_delivered").cast("double"))
    )


# --- missed handover alerts -----------------------------------------------------------------

_ALERT = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("order_item_id", T.IntegerType()),
    T.StructField("seller_id", T.StringType()), T.StructField("shipping_limit_date", T.TimestampNTZType()),
    T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])


def stream_missed_handover_alerts(spark: SparkSession, source: str, items: DataFrame, log: str,
                                  checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """One alert per order line whose order version shows a handover after the line's limit.

    Order versions stream in and meet the static item lines (distinct rows)
    on ``order_id``.  Per batch, each line keeps its earliest triggering
    version, lines alerted by earlier batches are dropped (anti-join on the
    alert log, read only up to the previous batch so a replay rewrites the
    same folder), and the rest are written to the batch's folder.
    """
    lines = distinct_rows(items).select("order_id", "order_item_id", "seller_id", "shipping_limit_date")
    keys = ["order_id", "order_item_id"]

    def sink(df: DataFrame, batch_id: int) -> None:
        triggers = df.join(lines, "order_id", "inner").where(
            F.col("shipping_limit_date") < F.col("order_delivered_carrier_date")
        )
        first = triggers.groupBy(*keys).agg(
            F.min(F.struct("extracted_at", "order_delivered_carrier_date", "seller_id", "shipping_limit_date")).alias("_t")
        ).select(*keys, "_t.*")
        earlier = _read_log_before(spark, log, batch_id).select(*keys)
        new = first.join(earlier, keys, "left_anti").select([f.name for f in _ALERT.fields])
        new.write.mode("overwrite").parquet(f"{log.rstrip('/')}/batch={batch_id:012d}")

    versions = read_stream(spark, source, schemas.SHOP_ORDERS, files_per_batch).select(
        "order_id", "order_delivered_carrier_date", "extracted_at"
    )
    _run(versions, sink, checkpoint)
    return _read_log(spark, log, _ALERT).withColumn(
        "hours_late", hours_between("shipping_limit_date", "order_delivered_carrier_date")
    )


def _read_log_before(spark: SparkSession, log: str, batch_id: int) -> DataFrame:
    """Alert rows written by batches before ``batch_id``."""
    schema = T.StructType(list(_ALERT.fields) + [T.StructField("batch", T.LongType())])
    try:
        df = spark.read.schema(schema).parquet(log)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") < batch_id)


# --- seller review scores -------------------------------------------------------------------

_SELLER_PARTIAL = T.StructType([
    T.StructField("seller_id", T.StringType()), T.StructField("n_reviews", T.LongType()),
    T.StructField("n_scored", T.LongType()), T.StructField("sum_score", T.LongType()),
    T.StructField("n_low", T.LongType()),
])


def stream_seller_review_scores(spark: SparkSession, source: str, items: DataFrame, log: str,
                                checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Per seller: reviews of orders holding its items, mean 1-5 score and share of 1-2 scores.

    A streaming de-duplication on (review_id, order_id) drops re-sent reviews;
    each batch's new reviews meet the static seller list of their order and
    add partial sums, which the answer adds up.
    """
    sellers = items.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    reviews = read_stream(spark, source, schemas.ORDER_REVIEWS, files_per_batch).select(
        "review_id", "order_id", "review_score"
    ).dropDuplicates(["review_id", "order_id"])
    write = _batch_writer(log)
    valid = F.col("review_score").between(1, 5)

    def sink(df: DataFrame, batch_id: int) -> None:
        part = df.join(sellers, "order_id", "inner").groupBy("seller_id").agg(
            F.count(F.lit(1)).alias("n_reviews"),
            F.sum(valid.cast("long")).alias("n_scored"),
            F.sum(F.when(valid, F.col("review_score")).cast("long")).alias("sum_score"),
            F.sum(F.col("review_score").isin(1, 2).cast("long")).alias("n_low"),
        )
        write(part, batch_id)

    _run(reviews, sink, checkpoint)
    totals = _read_log(spark, log, _SELLER_PARTIAL).groupBy("seller_id").agg(
        F.sum("n_reviews").cast("long").alias("n_reviews"),
        F.sum("n_scored").alias("_n"), F.sum("sum_score").alias("_s"), F.sum("n_low").alias("_low"),
    )
    return totals.select(
        "seller_id", "n_reviews",
        F.try_divide(F.col("_s").cast("double"), F.col("_n").cast("double")).alias("avg_score"),
        F.try_divide(F.col("_low").cast("double"), F.col("_n").cast("double")).alias("share_low"),
    )


# --- hourly purchases -----------------------------------------------------------------------

_HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("n", T.LongType()),
])


def stream_hourly_purchases(spark: SparkSession, source: str, log: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Orders per one-hour purchase window, each order counted once.

    An order may land at any time after its purchase, so every order's key stays in the
    state store; use the RocksDB provider, which keeps large state on disk.
    """
    orders = (
        read_stream(spark, source, schemas.SHOP_ORDERS, files_per_batch)
        .select("order_id", "order_purchase_timestamp")
        .dropDuplicates(["order_id", "order_purchase_timestamp"])
    )
    write = _batch_writer(log)

    def sink(df: DataFrame, batch_id: int) -> None:
        hour = F.window("order_purchase_timestamp", "1 hour").start
        write(df.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("n")), batch_id)

    _run(orders, sink, checkpoint)
    counts = _read_log(spark, log, _HOURLY).groupBy("window_start").agg(F.sum("n").cast("long").alias("n_orders"))
    return counts.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "n_orders"
    )
