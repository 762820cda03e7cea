"""Checks for queries whose result is approximate, random or not expressible as one SQL statement."""

import itertools
import math
import unicodedata
from collections import Counter

import regex

from orderlens.plans import activity, categories, reviews, summary
from orderlens.sources.tables import RawTables
from tests.conftest import sf_dir
from tests.oracle import duck

CUR = "cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) = 1)"


def test_approx_top_sellers_guarantee(spark):
    folder = sf_dir("sf0.01")
    exact = duck(folder, "SELECT seller_id, COUNT(*) AS c FROM (SELECT DISTINCT * FROM order_items) "
                         "WHERE seller_id IS NOT NULL GROUP BY 1")
    n = int(exact.c.sum())
    counts = dict(zip(exact.seller_id, exact.c))
    got = {r["seller_id"]: r["est_lines"] for r in activity.run_approx_top_sellers(spark, folder).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


def test_frequent_category_sets_brute_force(spark):
    folder = sf_dir("sf0.01")
    baskets = duck(folder, "WITH " + CUR + """
        SELECT order_id, list(DISTINCT COALESCE(p.product_category_name, 'unknown')) AS cats
        FROM (SELECT DISTINCT * FROM order_items) i JOIN products p USING (product_id)
        WHERE order_id IN (SELECT order_id FROM cur) GROUP BY order_id""")
    counts = Counter()
    for cats in baskets.cats:
        cats = sorted(set(cats))
        for k in range(1, len(cats) + 1):
            for combo in itertools.combinations(cats, k):
                counts["|".join(combo)] += 1
    b = len(baskets)
    expected = {s: c for s, c in counts.items() if c >= 0.0005 * b}
    got = {r["itemset"]: r for r in categories.run_frequent_category_sets(spark, folder).collect()}
    assert set(got) == set(expected)
    for s, r in got.items():
        assert r["n_orders"] == expected[s]
        assert r["size"] == len(s.split("|"))
        assert math.isclose(r["support"], expected[s] / b)


def test_negative_review_terms_brute_force(spark):
    folder = sf_dir("odd")
    rows = duck(folder, """SELECT DISTINCT ON (review_id, order_id) * FROM order_reviews
                            WHERE review_score IN (1, 2) AND review_comment_message IS NOT NULL""")
    low = list(rows.itertuples())
    counts = Counter()
    for r in low:
        counts.update({w.lower() for w in regex.findall(r"\p{L}+", r.review_comment_message)})
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    got = reviews.run_negative_review_terms(spark, folder).orderBy("term_rank").collect()
    assert [(r["term"], r["n_reviews"]) for r in got] == ranked
    assert all(math.isclose(r["share"], r["n_reviews"] / len(low)) for r in got)


def test_report_rounding_and_ties(spark):
    # Made-up monthly rows: late/total pairs chosen to hit rounding ties (1/16, 17/2000) and a 0 total.
    monthly = spark.createDataFrame(
        [(2018, 1, 16, 10.00, 1), (2018, 2, 2000, 20.50, 17), (2018, 3, 0, 0.0, 0), (2018, 5, 2000, 1.0, 17)],
        "order_year int, order_month int, total_orders long, revenue double, late_shipments long",
    ).withColumn("revenue", __import__("pyspark.sql.functions", fromlist=["col"]).col("revenue").cast("decimal(18,2)"))
    report = {r["period"]: r["late_rate"] for r in summary.monthly_report(monthly).collect()}
    assert report == {"2018-01": 6.2, "2018-02": 0.8, "2018-03": None, "2018-05": 0.8}
    peak = summary.peak_month(summary.monthly_report(monthly)).collect()
    assert [(r["period"], r["total_orders"]) for r in peak] == [("2018-02", 2000)]
    worst = summary.worst_late_month(monthly).collect()
    assert worst[0]["period"] == "2018-01" and math.isclose(worst[0]["late_rate"], 6.25)
    kpi = summary.kpi_totals(monthly).collect()[0]
    assert kpi["total_orders_label"] == "4,016" and kpi["revenue_label"] == "$32"
    growth = {r["period"]: r for r in summary.order_volume_growth(monthly).collect()}
    assert growth["2018-05"]["mom_ratio"] is None and growth["2018-05"]["months_elapsed"] == 4


def test_top_late_sellers_ties_put_null_last(spark):
    # Made-up seller rows tied on late_shipments, one with a NULL seller.
    stats = spark.createDataFrame(
        [(None, 5, 1.0), ("b", 5, 2.0), ("a", 5, 3.0), ("c", 1, 1.0)],
        "seller_id string, late_shipments long, avg_delay_days double",
    )
    got = [(r["late_rank"], r["seller_id"]) for r in summary.top_late_sellers(stats, 3).collect()]
    assert sorted(got) == [(1, "a"), (2, "b"), (3, None)]


def test_preview_first_orders_is_ordered(spark):
    folder = sf_dir("odd")
    got = [tuple(r) for r in summary_preview(spark, folder)]
    expected = duck(folder, "SELECT * FROM shop_orders ORDER BY order_purchase_timestamp, order_id, extracted_at LIMIT 5")
    assert [r[0] for r in got] == list(expected.order_id)


def summary_preview(spark, folder):
    from orderlens.plans import quality

    return quality.run_preview_first_orders(spark, folder).collect()


def test_lower_quantiles_exact_on_decimals(spark):
    from orderlens.operators.selection import lower_quantiles

    t = RawTables.load(spark, sf_dir("sf0.1"))
    money = t.order_payments.where("payment_value IS NOT NULL").select("payment_value")
    values = sorted(r[0] for r in money.collect())
    probs = [0.1, 0.2, 0.4, 0.6, 0.8, 0.95]
    expected = [values[math.ceil(q * len(values)) - 1] for q in probs]
    assert lower_quantiles(money, "payment_value", probs) == expected
