"""Demand forecasts, held against what was sold afterwards."""

import pytest

from orderlens.plans import forecast
from orderlens.sources.tables import RawTables
from tests.conftest import sf_dir
from tests.oracle import duck

SOLD_SQL = """
SELECT coalesce(product_category_name, 'unknown') AS category,
  count(*) FILTER (p >= '2018-04-01' AND p < '2018-05-01') AS last_month,
  count(*) FILTER (p >= '2018-05-01' AND p < '2018-09-01') AS sold
FROM (SELECT DISTINCT * FROM order_items) JOIN products USING (product_id) JOIN (
  SELECT order_id, arg_max(order_purchase_timestamp, extracted_at) AS p FROM shop_orders GROUP BY order_id
) USING (order_id) GROUP BY 1 HAVING min(p) < '2018-05-01'
"""


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_better_than_repeating_the_last_month(spark, sf):
    found = forecast.run_category_demand_forecast(spark, sf_dir(sf)).toPandas()
    assert set(found["period"]) == {"2018-05", "2018-06", "2018-07", "2018-08"} and (found["predicted_lines"] >= 0).all()
    sold = duck(sf_dir(sf), SOLD_SQL).set_index("category")
    predicted = found.groupby("category")["predicted_lines"].agg(["sum", "count"])
    assert set(predicted.index) == set(sold.index) and (predicted["count"] == 4).all()
    error, plain = ((guess - sold["sold"]).abs().sum() for guess in (predicted["sum"], 4 * sold["last_month"]))
    assert error <= 0.75 * plain


def test_later_orders_have_no_influence(spark):
    t = RawTables.load(spark, sf_dir("odd"))
    earlier = t.shop_orders.where("order_purchase_timestamp < TIMESTAMP_NTZ '2018-05-01 00:00:00'")
    one, other = (sorted(forecast.category_demand_forecast(o, t.order_items, t.products).collect()) for o in (t.shop_orders, earlier))
    assert one == other and one
    assert forecast.category_demand_forecast(earlier.limit(0), t.order_items, t.products).collect() == []


def test_trend_ignores_a_peak():
    assert forecast.robust_trend([10, 12, 14, 99, 18, 20]) == (22, 2)
    assert forecast.robust_trend([5]) == (5, 0)
