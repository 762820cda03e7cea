"""Session time zones, interrupted merges and the edges of parsing and sampling."""

import datetime as dt
import zipfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numbers import parse_number
from orderlens.operators.versions import current_orders
from orderlens.plans import categories
from orderlens.plans.increments import current_orders_store, merge_order_extracts
from orderlens.sources.tables import RawTables
from orderlens.streaming.jobs import stream_hourly_purchases
from tests.conftest import sf_dir


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(params=["Asia/Tokyo", "America/Sao_Paulo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    yield lambda: spark.conf.set("spark.sql.session.timeZone", request.param)
    spark.conf.set("spark.sql.session.timeZone", before)


def test_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    orders = RawTables.load(spark, sf_dir("sf0.001")).shop_orders
    half = orders.where("extracted_at < TIMESTAMP_NTZ '2018-01-01 00:00:00'")
    merge_order_extracts(spark, half, f"{scratch}/store")
    with monkeypatch.context() as patch:  # stops after the data and before the progress mark
        patch.setattr("orderlens.sources.store.Progress.record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge_order_extracts(spark, orders, f"{scratch}/store")
    assert current_orders_store(spark, f"{scratch}/store").read().count() >= half.select("order_id").distinct().count()
    assert rows_of(merge_order_extracts(spark, orders, f"{scratch}/store")) == rows_of(current_orders(orders))


def test_very_late_orders_are_counted(spark, scratch):
    source = RawTables.load(spark, sf_dir("sf0.001")).shop_orders.limit(1)
    for i, day in enumerate(["2018-10-01", "2018-10-02", "2017-01-01"]):
        bought = F.lit(f"{day} 10:00:00").cast("timestamp_ntz")
        rows = source.withColumns({"order_id": F.lit(str(i)), "order_purchase_timestamp": bought})
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    found = stream_hourly_purchases(spark, f"{scratch}/in", f"{scratch}/log", f"{scratch}/check", files_per_batch=1)
    assert sorted((r["window_start"], r["n_orders"]) for r in found.collect()) == [
        (dt.datetime(2017, 1, 1, 10), 1), (dt.datetime(2018, 10, 1, 10), 1), (dt.datetime(2018, 10, 2, 10), 1)]


def test_month_without_revenue(spark):
    t = RawTables.load(spark, sf_dir("sf0.001"))
    items = t.order_items.withColumn("price", F.lit(0).cast("decimal(10,2)"))
    changes = categories.category_monthly_revenue(t.shop_orders, items, t.products).select("mom_change").distinct()
    assert [r[0] for r in changes.collect()] == [None]


def test_numbers_that_are_not_decimal(spark):
    texts = ["4.0", " 4 ", "-.5", "1e3", "Infinity", "4d", "NaN", "", "x", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number(F.col("t")).alias("n"))
    assert [r["n"] for r in rows.collect()] == [4.0, 4.0, -0.5, 1000.0] + [None] * 6
