"""Nearest neighbours on a sphere, within groups, by narrowing down cells.

The points lie in nested cubes, and so do the queries.  The cubes of queries start with all large cells of their group; the
smaller cubes inside them go on with the smaller cells that can still hold the nearest point of one of their queries: a
cell is given up when its closest corner is further away than the furthest corner of another one.  The points that are left
are copied to the smallest cubes, where the queries meet them.  So no query is repeated for the cells that it looks at,
and all of it is equality joins on cells.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.geo import AXES, great_circle_km

#: Edges of the cells in earth radii: about 800, 200, 50 and 12 km.
EDGES = (1 / 8, 1 / 32, 1 / 128, 1 / 512)


def _cell(point: str, edge: float) -> Column:
    return F.struct(*[F.floor(F.col(point)[a] / edge).cast("int").alias(a) for a in AXES])


def _box(point: str, name: str) -> list[Column]:
    """The extent of the points in a group of rows: ``name`` with the fields low and high of each axis."""
    return [F.struct(*[f(F.col(point)[a]).alias(a) for a in AXES]).alias(f"{name}_{end}")
            for end, f in (("low", F.min), ("high", F.max))]


def _squares(terms: list[Column]) -> Column:
    return reduce(add, (t * t for t in terms))


def _least(low: str, high: str) -> Column:
    """Squared distance between the closest places of the box ``asked`` and the box from ``low`` to ``high``."""
    return _squares([F.greatest(F.col(low)[a] - F.col("asked_high")[a], F.col("asked_low")[a] - F.col(high)[a], F.lit(0.0))
                     for a in AXES])


def _most(low: str, high: str) -> Column:
    """Squared distance between the furthest places of the two boxes."""
    return _squares([F.greatest(F.col(high)[a] - F.col("asked_low")[a], F.col("asked_high")[a] - F.col(low)[a]) for a in AXES])


def nearest_km(queries: DataFrame, points: DataFrame, group: str, at: str = "at") -> DataFrame:
    """The distinct ``queries`` (group, at) with ``nearest_km``, the distance to the nearest of ``points`` (group, at).

    ``at`` is a unit vector.  Queries whose group has no point are left out, as are NULL places and groups.
    """
    points = points.where(F.col(at).isNotNull()).select(group, F.col(at).alias("point")).distinct()
    asked = queries.where(F.col(at).isNotNull()).select(group, at).distinct()
    homes, levels = ([F.lit(0), *[_cell(place, edge) for edge in EDGES]] for place in (at, "point"))
    left = asked.select(group, F.lit(0).alias("home"), F.lit(0).alias("inside"), F.lit(float("inf")).alias("within")).distinct()
    for home, part, outer, inner in zip(homes, homes[1:], levels, levels[1:]):
        parts = asked.groupBy(group, home.alias("home"), part.alias("part")).agg(*_box(at, "asked"))
        cells = points.groupBy(group, outer.alias("inside"), inner.alias("cell")).agg(*_box("point", "cell"))
        met = left.join(parts, [group, "home"]).join(cells, [group, "inside"]).select(
            group, F.col("part").alias("home"), F.col("cell").alias("inside"), "within",
            _least("cell_low", "cell_high").alias("least"), _most("cell_low", "cell_high").alias("most"),
        ).where("least <= within")
        within = F.min("most").over(Window.partitionBy(group, "home"))
        left = met.withColumn("within", within).where("least <= within").select(group, "home", "inside", "within")
    near = left.join(points.withColumn("inside", levels[-1]), [group, "inside"]).select(group, "home", "point")
    return (
        asked.withColumn("home", homes[-1]).join(near, [group, "home"])
        .groupBy(group, "home", at).agg(F.min(great_circle_km(at, "point")).alias("nearest_km"))
        .select(group, at, "nearest_km")
    )
