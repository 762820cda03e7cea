"""Order versions over time: periods, as-of reading, repeated and split extracts, and the daily backlog."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import wall_clock
from orderlens.operators.versions import current_orders
from orderlens.plans import history
from orderlens.sources.tables import RawTables, read_table
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_match_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(history.run_order_version_history(spark, folder), duck(folder, history.ORDER_VERSION_HISTORY_SQL))
    assert_same_rows(history.run_daily_order_backlog(spark, folder), duck(folder, history.DAILY_ORDER_BACKLOG_SQL))


def test_backlog_of_an_empty_or_later_table(spark):
    orders = RawTables.load(spark, sf_dir("sf0.001")).shop_orders
    assert history.daily_order_backlog(orders.limit(0)).collect() == []
    assert history.daily_order_backlog(orders, dt.date(2015, 1, 1)).collect() == []


@pytest.fixture()
def versions(spark):
    """Made-up versions of orders, so that many of them change more than once."""
    orders = read_table(spark, sf_dir("sf0.001"), "shop_orders").where("order_id < '4'")
    days = [F.make_dt_interval(days=F.lit(d)) for d in (1, 2, 40, 300)]
    later = [orders.withColumn("extracted_at", F.col("extracted_at") + d).withColumn(
        "order_status", F.when(F.crc32("order_id") % (i + 2) == 0, F.lit(None)).otherwise(F.col("order_status")))
        for i, d in enumerate(days)]
    for more in later:
        orders = orders.unionByName(more)
    return orders.checkpoint()


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_any_split_and_repetition_stores_the_same_history(spark, versions, scratch):
    whole = history.order_history_store(spark, f"{scratch}/whole")
    history.extend_order_history(whole, versions)
    expected = rows_of(whole.read())
    assert len(expected) > versions.select("order_id").distinct().count()
    parts = history.order_history_store(spark, f"{scratch}/parts")
    cuts = [wall_clock(dt.datetime(*day)) for day in ((2017, 3, 1), (2017, 11, 20), (2018, 4, 2), (2030, 1, 1))]
    history.extend_order_history(parts, versions.where(F.col("extracted_at") <= cuts[0]))
    for before, until in zip(cuts, cuts[1:]):
        extract = versions.where((F.col("extracted_at") > before) & (F.col("extracted_at") <= until))
        history.extend_order_history(parts, extract)
        history.extend_order_history(parts, extract)
    history.extend_order_history(parts, versions.where(F.col("extracted_at") <= cuts[1]))
    assert rows_of(parts.read()) == expected


def test_history_gives_the_orders_of_any_past_moment(spark, versions, scratch):
    store = history.order_history_store(spark, f"{scratch}/history")
    history.extend_order_history(store, versions)
    for moment in (dt.datetime(2016, 1, 1), dt.datetime(2017, 12, 24, 3), dt.datetime(2018, 8, 1, 12), dt.datetime(2030, 1, 1)):
        known = current_orders(versions.where(F.col("extracted_at") <= wall_clock(moment)))
        assert rows_of(history.orders_as_of(store.read(), moment).drop("extracted_at")) == rows_of(known.drop("extracted_at"))
