"""Places on a sphere, as points on the unit sphere.

With three coordinates there is no date line and no pole to treat apart, and the straight distance between two
points grows with the distance along the surface.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0
AXES = ("x", "y", "z")


def unit_vector(lat: str | Column, lng: str | Column) -> Column:
    """The point (x, y, z) at a latitude and longitude in degrees; NULL if either is NULL."""
    lat, lng = (F.radians(F.col(c) if isinstance(c, str) else c) for c in (lat, lng))
    point = F.struct((F.cos(lat) * F.cos(lng)).alias("x"), (F.cos(lat) * F.sin(lng)).alias("y"), F.sin(lat).alias("z"))
    return F.when(lat.isNotNull() & lng.isNotNull(), point)


def great_circle_km(one: str | Column, other: str | Column, radius: float = EARTH_KM) -> Column:
    """Distance along the surface between two unit vectors; exact for close and for opposite points alike."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    apart, together = (F.sqrt(reduce(add, ((one[a] - s * other[a]) * (one[a] - s * other[a]) for a in AXES))) for s in (1, -1))
    return 2 * radius * F.atan2(apart, together)
