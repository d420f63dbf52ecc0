"""Nearest places on the globe, found by a join on cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Cells of the finest level are about 24 metres wide.
LEVELS = 20


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance by the haversine formula, the same in both directions."""
    across = F.pow(F.sin(F.radians(other_latitude - latitude) / 2), 2)
    along = F.pow(F.sin(F.radians(other_longitude - longitude) / 2), 2)
    half = across + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cell(level: Column) -> list[Column]:
    """The cell of a point of the unit sphere; level 0 has one cell, and each level halves the width."""
    return [F.floor((F.col(axis) + 1) / 4 * F.pow(F.lit(2.0), level)).cast("long") for axis in ("x", "y", "z")]


def nearest_places(places: DataFrame, key: str, k: int) -> DataFrame:
    """For each place, the ``k`` nearest others: ``key``, ``rank``, ``other_<key>``, ``distance_km``.

    ``places`` has a unique ``key``, and ``latitude`` and ``longitude`` in degrees.
    Ties go to the smaller key. Results are exact, also at the poles and across
    the 180th meridian.

    Places are points in space, cut into cubes of many sizes. If a place's own
    cube holds ``k`` others, the nearest are no farther away than that cube is
    long, so they lie in the cubes of twice the width around it. Each place is
    compared with those only, in a city as in the country. Of places at the very
    same point only the first ``k + 1`` can be among anyone's nearest, so a pile of
    them is no burden.
    """
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    points = places.select(
        key,
        "latitude",
        "longitude",
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )
    same_point = Window.partitionBy("latitude", "longitude").orderBy(key)
    candidates = points.withColumn("_turn", F.row_number().over(same_point)).where(F.col("_turn") <= k + 1).drop("_turn")

    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    cells = [column.alias(name) for column, name in zip(_cell(F.col("level")), ("cx", "cy", "cz"))]
    cube = ["level", "cx", "cy", "cz"]
    listed = candidates.select("*", levels).select(key, "latitude", "longitude", "level", *cells)
    full = listed.groupBy(cube).agg(F.count("*").alias("places")).where(F.col("places") > k).drop("places")
    finest = points.select("*", levels).select(key, "level", *cells).join(full, cube).groupBy(key).agg(F.max("level").alias("finest"))

    # Without enough others in any cube, all places are compared: there are at most k.
    searched = points.join(finest, key, "left").withColumn("level", F.greatest(F.coalesce("finest", F.lit(0)) - 1, F.lit(0)))
    around = searched.select(key, "latitude", "longitude", "level", *cells)
    for axis in ("cx", "cy", "cz"):
        step = F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("_step")
        around = around.select("*", step).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")

    others = listed.select(
        *cube, F.col(key).alias(f"other_{key}"), F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude")
    )
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
    pairs = around.join(others, cube).where(F.col(key) != F.col(f"other_{key}")).withColumn("distance_km", distance)
    nearest = Window.partitionBy(key).orderBy("distance_km", f"other_{key}")
    ranked = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select(key, "rank", f"other_{key}", "distance_km")
