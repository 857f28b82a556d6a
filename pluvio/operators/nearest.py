"""The nearest of many places to each of many points on a sphere, without comparing all with all.

Points and places lie on the unit sphere and are joined through the cubes of a grid in space,
so neither the poles nor the date line need care.  A place no farther than a cube is wide
lies in a point's own cube or in one beside it.  Points without one go on to wider cubes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvio.session import materialize

EARTH_RADIUS_KM = 6371.0
#: Widths of the cubes in earth radii: about 100, 400 and 1600 km, then the whole sphere.
CUBE_WIDTHS = (1 / 64, 1 / 16, 1 / 4, 2.0)


def distance_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cubes(width: float) -> dict[str, Column]:
    """The cube that holds the point (lat, lng), one number for each axis."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"_x": F.cos(lat) * F.cos(lng), "_y": F.cos(lat) * F.sin(lng), "_z": F.sin(lat)}
    return {name: F.floor(at / width) for name, at in axes.items()}


def with_nearest(points: DataFrame, places: DataFrame, same: Sequence[str], max_km: float | None = None) -> DataFrame:
    """``points`` with the columns of the nearest place that equals them in the columns ``same``, and distance_km.

    Both sides have lat and lng in degrees; ``points`` has no two equal rows.  Of equally near
    places, the one with the smallest other columns, in their order, is taken.  The new columns
    are null where no place is within ``max_km``.
    """
    values = [name for name in places.columns if name not in (*same, "lat", "lng")]
    found, pending = [], points
    for width in CUBE_WIDTHS:
        # Rounding must not turn a place just beyond the neighbouring cubes into one within reach.
        reach = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-9)
        last = width == CUBE_WIDTHS[-1] or (max_km is not None and reach >= max_km)
        around = places.withColumnsRenamed({"lat": "_lat", "lng": "_lng"}).withColumns({"lat": F.col("_lat"), "lng": F.col("_lng")})
        around = around.withColumns(_cubes(width)).drop("lat", "lng")
        for axis in ("_x", "_y", "_z"):
            around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
        pairs = pending.withColumns(_cubes(width)).join(around, [*same, "_x", "_y", "_z"], "left")
        distance = distance_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")).alias("distance_km")
        nearest = F.min(F.when(F.col("_lat").isNotNull(), F.struct(distance, *values))).alias("_nearest")
        step = materialize(pairs.groupBy(*points.columns).agg(nearest), "nearest")
        decided = F.lit(True) if last else F.coalesce(F.col("_nearest.distance_km") <= reach, F.lit(False))
        found.append(step.where(decided))
        if last:
            break
        pending = step.where(~decided).drop("_nearest")
    near_enough = F.lit(True) if max_km is None else F.col("_nearest.distance_km") <= max_km
    return reduce(DataFrame.unionByName, found).select(
        *points.columns, *(F.when(near_enough, F.col(f"_nearest.{name}")).alias(name) for name in (*values, "distance_km"))
    )
