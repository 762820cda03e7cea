import pytest

from orderlens.plans import facts, summary
from orderlens.sources.tables import RawTables
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", FOLDERS)
@pytest.mark.parametrize(
    "fn,sql",
    [
        (summary.run_monthly_summary, summary.MONTHLY_SUMMARY_SQL),
        (summary.run_month_late_rate, summary.MONTH_LATE_RATE_SQL),
        (summary.run_late_rate_gate, summary.LATE_RATE_GATE_SQL),
        (summary.run_monthly_revenue_trend, summary.MONTHLY_REVENUE_TREND_SQL),
        (summary.run_monthly_summary_by_order, summary.MONTHLY_SUMMARY_BY_ORDER_SQL),
        (summary.run_stage_row_counts, summary.STAGE_ROW_COUNTS_SQL),
        (summary.run_seller_late_stats, summary.SELLER_LATE_STATS_SQL),
        (summary.run_peak_month, summary.PEAK_MONTH_SQL),
        (summary.run_worst_late_month, summary.WORST_LATE_MONTH_SQL),
        (summary.run_order_volume_growth, summary.ORDER_VOLUME_GROWTH_SQL),
        (summary.run_top_late_sellers, summary.TOP_LATE_SELLERS_SQL),
        (facts.run_facts_for_month, facts.FACTS_FOR_MONTH_SQL),
    ],
)
def test_matches_sql(spark, sf, fn, sql):
    folder = sf_dir(sf)
    assert_same_rows(fn(spark, folder), duck(folder, sql))


def test_build_order_facts_matches_sql(spark):
    folder = sf_dir("odd")
    got = facts.run_build_order_facts(spark, folder)
    assert [f.name for f in got.schema.fields] == [f.name for f in facts.schemas.ORDER_FACTS.fields]
    assert_same_rows(got, duck(folder, facts.ORDER_FACTS_SQL))


def test_summary_from_stored_facts_equals_counted(spark):
    t = RawTables.load(spark, sf_dir("odd"))
    counted = summary.monthly_summary(t)
    grouped = summary.monthly_summary_from_facts(facts.order_facts(t))
    assert sorted(counted.collect()) == sorted(grouped.select(*counted.columns).collect())


def test_late_rate_gate_raises_stating_the_rate(spark):
    with pytest.raises(summary.LateRateAlert, match=r"late rate 5\.83%"):
        summary.run_late_rate_gate(spark, sf_dir("odd"), threshold=5)
    ok = summary.run_late_rate_gate(spark, sf_dir("odd"), threshold=5.83).collect()[0]
    assert ok["passed"] is True and ok["late_rate"] == 5.83
