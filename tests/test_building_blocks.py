import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import standardize_dates
from orderlens.operators import selection
from orderlens.operators.versions import dedupe_records
from orderlens.plans import categories, quality, summary
from orderlens.sources import catalog


def test_dedupe_records(spark):
    # Made-up rows: two versions of key a, an exact copy of key b.
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), ("b", 1, "z")], "k string, v int, s string")
    assert dedupe_records(df).count() == 3
    got = sorted(tuple(r) for r in dedupe_records(df, ["k"], ["v"]).collect())
    assert got == [("a", 2, "y"), ("b", 1, "z")]


def test_standardize_dates(spark):
    # Made-up answer-time texts in two accepted forms, plus junk and NULL.
    df = spark.createDataFrame([("2018-01-05 13:22:10",), ("05/01/2018 13:22",), ("junk",), (None,)], "t string")
    out = standardize_dates(df, ["t"], ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"]).collect()
    assert [r["t"] for r in out] == [dt.datetime(2018, 1, 5, 13, 22, 10), dt.datetime(2018, 1, 5, 13, 22), None, None]


def test_period_rate_and_filters(spark):
    # Made-up monthly and delivery rows.
    df = spark.createDataFrame([(2018, 1, 16, 1), (2018, 2, 0, 0)], "order_year int, order_month int, total_orders long, late_shipments long")
    out = summary.with_late_rate(summary.with_period(df)).orderBy("period").collect()
    assert [(r["period"], r["late_rate"]) for r in out] == [("2018-01", 6.2), ("2018-02", None)]
    assert summary.filter_month(df, 2018, 2).count() == 1
    late = spark.createDataFrame(
        [(dt.datetime(2018, 1, 2, 10), dt.datetime(2018, 1, 2)), (dt.datetime(2018, 1, 1), dt.datetime(2018, 1, 2))],
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz",
    )
    assert summary.filter_late_delivery(late).count() == 1


def test_product_pairs_of_large_baskets(spark):
    # Made-up orders: three share the same 40 products, a fourth holds two of them and a rare one.
    rows = [(f"o{o}", f"p{p:02}") for o in range(3) for p in range(40)] + [("o3", "p00"), ("o3", "p01"), ("o3", "rare")]
    items = spark.createDataFrame(rows + rows[:5], "order_id string, product_id string")
    orders = spark.createDataFrame([(f"o{o}",) for o in range(4)], "order_id string")
    got = {(r["product_a"], r["product_b"]): r for r in categories.product_copurchase_pairs(orders, items).collect()}
    assert len(got) == 40 * 39 // 2
    assert got["p00", "p01"]["n_orders"] == 4 and got["p00", "p02"]["n_orders"] == 3
    assert got["p00", "p02"]["confidence_ab"] == 0.75 and got["p00", "p02"]["support"] == 0.75


def test_run_sql_over_named_tables(spark):
    # Made-up orders and items; one order has no item.
    orders = spark.createDataFrame([("a", "SP"), ("b", "RJ"), ("c", "SP")], "order_id string, state string")
    items = spark.createDataFrame([("a", 10.0), ("a", 5.0), ("b", 2.0)], "order_id string, price double")
    got = catalog.run_sql(spark, {"some_orders": orders, "some_items": items}, """
        SELECT state, sum(price) AS revenue FROM some_orders LEFT JOIN some_items USING (order_id)
        GROUP BY state ORDER BY state""")
    assert [tuple(r) for r in got.collect()] == [("RJ", 2.0), ("SP", 15.0)]


def test_group_percentiles_equal_sorting_the_group(spark):
    # Made-up groups: one holds two thirds of all rows, many are tiny, one is NULL; values repeat or are missing.
    rows = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 1000 = 0 THEN NULL ELSE concat('s', id % 5000) END AS part",
        "CASE WHEN id % 11 = 0 THEN NULL WHEN id % 5 = 0 THEN 7.25 ELSE exp(pmod(hash(id), 1000) / 100) END AS size")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    expected = {r[0]: r[1] for r in rows.groupBy("part").agg(F.percentile("size", probs)).collect() if r[1]}
    for accuracy in (20, 500, 10_000):
        found = dict(selection.group_percentiles(rows, "part", "size", probs, accuracy).collect())
        assert found.keys() == expected.keys()
        assert all(found[k] == pytest.approx(expected[k], rel=1e-12) for k in found)


def test_reports_are_in_chronological_order(spark):
    # Made-up months, given in no order.
    rows = [(2018, 2, 5), (2016, 12, 1), (2018, 10, 3), (2017, 1, 2)]
    months = spark.createDataFrame(rows, "order_year int, order_month int, total_orders long").repartition(4).withColumns(
        {"revenue": F.lit(1).cast("decimal(18,2)"), "late_shipments": F.lit(1).cast("long")})
    assert [r[:2] for r in summary.sort_chronological(months).collect()] == [r[:2] for r in sorted(rows)]
    assert [r["period"] for r in summary.monthly_report(months).collect()] == ["2016-12", "2017-01", "2018-02", "2018-10"]


def test_projection_keeps_the_order_of_columns(spark):
    rows = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert quality.project_columns(rows, ["c", "a"]).first().asDict() == {"c": 3, "a": 1}
    assert quality.project_columns(rows, ["c", "a"]).columns == ["c", "a"]
