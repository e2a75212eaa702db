"""Spatial neighbours on the sphere.

Points are placed in cubes of the chord length on Earth-centred coordinates. A
great-circle distance of at most d implies a chord of at most d, so every
neighbour lies in the same or one of the 26 surrounding cubes, whatever the
latitude. One side of the join is copied to the 27 cubes; the other stays in
its own cube.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def _cube(lat: Column, lon: Column, size_km: float) -> list[Column]:
    phi, lam = F.radians(lat), F.radians(lon)
    xyz = [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]
    return [F.floor(c * EARTH_RADIUS_KM / size_km).cast("long") for c in xyz]


def with_cube(df: DataFrame, lat: str, lon: str, size_km: float) -> DataFrame:
    cx, cy, cz = _cube(F.col(lat), F.col(lon), size_km)
    return df.withColumn("_cx", cx).withColumn("_cy", cy).withColumn("_cz", cz)


def with_neighbour_cubes(df: DataFrame, lat: str, lon: str, size_km: float) -> DataFrame:
    """Copies of each row keyed by its own and the 26 surrounding cubes."""
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k))
                        for i, j, k in itertools.product((-1, 0, 1), repeat=3)])
    cx, cy, cz = _cube(F.col(lat), F.col(lon), size_km)
    return (df.withColumn("_o", F.explode(offsets))
            .withColumn("_cx", cx + F.col("_o")[0]).withColumn("_cy", cy + F.col("_o")[1])
            .withColumn("_cz", cz + F.col("_o")[2]).drop("_o"))
