"""Distances on the globe and nearest neighbours, against plain formulas."""

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens.functions.geo import great_circle_km, unit_vector
from orderlens.operators.nearest import nearest_km
from orderlens.plans import places
from tests.conftest import sf_dir
from tests.oracle import assert_same_rows, duck
from tests.test_plans import plan_of


def haversine(a, b):
    (lat, lng), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng - lng2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_reports_match_sql(spark, sf):
    folder = sf_dir(sf)
    assert_same_rows(places.run_shipment_distances(spark, folder), duck(folder, places.SHIPMENT_DISTANCES_SQL))
    assert_same_rows(places.run_nearest_seller_gaps(spark, folder), duck(folder, places.NEAREST_SELLER_GAPS_SQL))


def test_nearest_equals_brute_force_around_the_globe(spark):
    rng = random.Random(7)
    # Crowded places, the date line, both poles and points all over the globe, with repeated points.
    centres = [(0, 179.99), (-17, -179.98), (89.9, 10), (-89.99, -100), (-23.5, -46.6), (-23.6, -46.5)]

    def some(n):
        near = [(a + rng.gauss(0, 0.05), g + rng.gauss(0, 0.05)) for a, g in rng.choices(centres, k=n)]
        far = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n // 4)]
        return [(max(-90.0, min(90.0, a)), g) for a, g in near + far + near[:5]]

    points = [("a", *p) for p in some(400)] + [("b", 10.0, -180.0), (None, 0.0, 0.0), ("a", None, 3.0)]
    queries = [(g, *p) for g in ("a", "b") for p in some(150)] + [("c", 1.0, 1.0), ("b", 10.0, 180.0)]
    asked, given = (
        spark.createDataFrame(rows, "kind string, lat double, lng double").select("kind", "lat", "lng", unit_vector("lat", "lng").alias("at"))
        for rows in (queries, points))
    found = asked.join(nearest_km(asked, given, "kind"), ["kind", "at"]).collect()
    assert len(found) == len(queries) - 1  # no point for "c"
    for row in found:
        best = min(haversine((row["lat"], row["lng"]), p[1:]) for p in points if p[0] == row["kind"] and None not in p)
        assert row["nearest_km"] == pytest.approx(best, abs=1e-4)


def test_distances_of_close_and_opposite_places(spark):
    rows = spark.createDataFrame([(0.0, 0.0, 0.0, 1e-7), (90.0, 5.0, -90.0, 70.0), (10.0, 180.0, 10.0, -180.0)],
                                 "a double, b double, c double, d double")
    got = [r[0] for r in rows.select(great_circle_km(unit_vector("a", "b"), unit_vector("c", "d"))).collect()]
    assert got == pytest.approx([6371 * math.radians(1e-7), 6371 * math.pi, 0], abs=1e-9)


def test_nearest_search_joins_on_cells_only(spark):
    plan = plan_of(places.run_nearest_seller_gaps(spark, sf_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def shuffled_rows(node) -> int:
    """Rows written by the exchanges of an executed plan."""
    own = node.metrics().get("shuffleRecordsWritten")
    below = [node.children().apply(i) for i in range(node.children().size())]
    if node.nodeName() == "AdaptiveSparkPlan":
        below = [node.executedPlan()]
    elif node.nodeName().endswith("QueryStage"):
        below = [node.plan()]
    return (own.get().value() if own.isDefined() and node.nodeName() == "Exchange" else 0) + sum(map(shuffled_rows, below))


def test_nearest_search_does_not_repeat_queries_for_cells(spark):
    def spread(n, degrees):
        lat, lng = (F.col("id") * step % 1 * degrees for step in (0.618033988, 0.754877666))
        return spark.range(n).select(F.lit("a").alias("kind"), unit_vector(lat - 20, lng - 50).alias("at"))

    found = nearest_km(spread(20_000, 1), spread(2_000, 20), "kind")
    assert len(found.collect()) == 20_000
    assert shuffled_rows(found._jdf.queryExecution().executedPlan()) < 5 * 22_000
