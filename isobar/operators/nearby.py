"""Nearest neighbours on the globe.

Places are points on a unit sphere in space, so neither the poles nor the date line need
care.  Space is cut into cubes, which are cut into smaller ones, level by level.  A place
keeps the cubes that can hold a nearest source and looks into their parts at the next
level, until few sources are left to measure.  How far away these are does not matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import city_id
from isobar.operators.history import latest_per_city
from isobar.operators.joins import join_small
from isobar.operators.stations import in_country
from isobar.storage import work_root

EARTH_RADIUS_KM = 6_371.0
# Parts of a cube's edge at the next level.
SPLIT = 4
# A level more is added while its cubes would hold about this many sources each.
SOURCES_PER_CUBE = 8
MAX_LEVELS = 9
AXES = ("x", "y", "z")


def _on_sphere(places: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube that holds a point; all points share the one of level 0."""
    n = SPLIT**level
    places = [F.least(F.floor((F.col(axis) + 1) / 2 * n), F.lit(n - 1)) for axis in AXES]
    return (places[0] * n + places[1]) * n + places[2]


def _gap(level: int, cube: Column) -> Column:
    """Distance of a point to a cube, 0 inside."""
    n = SPLIT**level
    places = [F.floor(cube / (n * n)), F.floor(cube / n) % n, cube % n]
    lows = [place * (2 / n) - 1 for place in places]
    out = [F.greatest(low - F.col(axis), F.col(axis) - (low + 2 / n), F.lit(0.0)) for low, axis in zip(lows, AXES)]
    return F.sqrt(sum((o * o for o in out[1:]), out[0] * out[0]))


def _apart(other: str, sign: int = -1) -> Column:
    parts = [F.col(axis) + sign * F.col(f"{other}.{axis}") for axis in AXES]
    return F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))


def _within(found: DataFrame, distance: str, lower: str, k: int, slack: float) -> DataFrame:
    """Rows whose ``lower`` is at most the point's ``k``-th smallest ``distance`` plus ``slack``."""
    everything = Window.partitionBy("point").orderBy(distance).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.coalesce(F.nth_value(distance, k).over(everything), F.lit(math.inf))
    return found.withColumn("_limit", limit).where(F.col(lower) <= F.col("_limit") + slack).drop("_limit")


def nearest(points: DataFrame, sources: DataFrame, k: int = 1, slack_km: float = 0.0) -> DataFrame:
    """The ``k`` sources nearest to every point, and all others at most ``slack_km`` further away than the last of them.

    Both tables have ``lat`` and ``lon`` in degrees; ``points`` has a unique ``point`` and
    ``sources`` a unique ``source`` of any type.  Returns ``point, source, distance_km``, the
    great-circle distance.  Without sources there are no rows.
    """
    work_root(points.sparkSession)
    sources = _on_sphere(sources.select("source", "lat", "lon")).checkpoint()
    count = sources.count()
    levels = max(1, min(MAX_LEVELS, math.ceil(math.log(max(count, 1) / SOURCES_PER_CUBE, SPLIT**2))))
    rounding = 1e-9
    slack = slack_km / EARTH_RADIUS_KM + rounding
    found = _on_sphere(points.select("point", "lat", "lon")).select("point", *AXES, F.lit(0).cast("long").alias("cube"))
    for level in range(1, levels + 1):
        # One source stands for its cube: the nearest source is no further away than that one.
        cubes = sources.groupBy(_cube(level - 1).alias("cube"), _cube(level).alias("part")).agg(F.min(F.struct(*AXES)).alias("known"))
        found = join_small(found, cubes, "cube").select("point", *AXES, F.col("part").alias("cube"), _apart("known").alias("known"))
        found = found.withColumn("gap", _gap(level, F.col("cube")))
        found = _within(found, "known", "gap", k, slack).select("point", *AXES, "cube")
    there = sources.select(_cube(levels).alias("cube"), "source", F.struct(*AXES).alias("there"))
    angle = 2 * F.atan2(_apart("there"), _apart("there", 1))
    measured = found.join(there, "cube").select("point", "source", (angle * EARTH_RADIUS_KM).alias("distance_km"))
    return _within(measured, "distance_km", "distance_km", k, slack_km)


def city_positions(history: DataFrame) -> DataFrame:
    """Latest live rows of every city whose ``Coordinates`` are two numbers, with ``lat`` and ``lon``."""
    parts = F.split("Coordinates", ",")
    latest = latest_per_city(history).withColumns({"lat": F.get(parts, F.lit(0)).try_cast("double"), "lon": F.get(parts, F.lit(1)).try_cast("double")})
    finite = (F.abs("lat") < math.inf) & (F.abs("lon") < math.inf)
    return latest.where((F.size(parts) == 2) & finite)


def town_weather(catalogue: DataFrame, history: DataFrame, country: str = "AU") -> DataFrame:
    """Current weather of every town of ``country``, from the nearest city that has readings.

    Returns each distinct ``id, name, lat, lon`` of the catalogue with ``distance_km`` and
    the city's ``City_Id, Source_Date_Time, Temperature``; these are NULL where no city has
    readings.  Towns without coordinates are left out.
    """
    towns = in_country(catalogue, "country", country).select(city_id("id").alias("id"), "name", "coord.lat", "coord.lon")
    towns = towns.where("lat is not null and lon is not null").distinct()
    reading = F.struct("City_Id", "Source_Date_Time", "Temperature")
    # Cities at one place are as good as each other, so one of them is searched for.
    sources = city_positions(history).groupBy("lat", "lon").agg(F.min(reading).alias("source"))
    places = towns.select("lat", "lon").distinct().select(F.struct("lat", "lon").alias("point"), "lat", "lon")
    best = nearest(places, sources).groupBy("point").agg(F.min(F.struct("distance_km", "source")).alias("best"))
    best = best.select("point.lat", "point.lon", "best.distance_km", "best.source.*")
    return towns.join(best, ["lat", "lon"], "left").select("id", "name", "lat", "lon", "distance_km", "City_Id", "Source_Date_Time", "Temperature")


def neighbour_check(history: DataFrame, hourly: DataFrame, neighbours: int = 5) -> DataFrame:
    """How far each city's hourly temperatures are from those of its nearest cities.

    ``hourly`` has ``City_Id, hour, Temperature``.  A city's difference in an hour is its
    temperature less the median of its neighbours'; these are the nearest
    ``neighbours`` cities and all within 1 m of the last of them.  Returns ``City_Id, hours,
    bias`` (mean difference) and ``worst`` (the greatest, by size).  Cities without a
    position or a temperature take no part.
    """
    place = F.min(F.struct("Coordinates", "lat", "lon")).alias("place")
    cities = city_positions(history).groupBy("City_Id").agg(place).join(hourly.select("City_Id").distinct(), "City_Id", "left_semi")
    work_root(history.sparkSession)
    cities = cities.select("City_Id", "place.lat", "place.lon").checkpoint()
    # Every city is its own nearest one, so one more is asked for.
    pairs = nearest(
        cities.select(F.col("City_Id").alias("point"), "lat", "lon"), cities.select(F.col("City_Id").alias("source"), "lat", "lon"), neighbours + 1, 0.001
    )
    pairs = pairs.where("point <> source").select(F.col("point").alias("City_Id"), F.col("source").alias("neighbour"))
    around = join_small(hourly.select(F.col("City_Id").alias("neighbour"), "hour", F.col("Temperature").alias("_near")), pairs, "neighbour")
    around = around.groupBy("City_Id", "hour").agg(F.median("_near").alias("_median"))
    difference = F.col("Temperature") - F.col("_median")
    return hourly.join(around, ["City_Id", "hour"]).groupBy("City_Id").agg(
        F.count(F.lit(1)).alias("hours"), F.avg(difference).alias("bias"), F.max(F.abs(difference)).alias("worst")
    )
