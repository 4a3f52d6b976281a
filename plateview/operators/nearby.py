"""The nearest places of a kind, found through cubes of growing size instead of all pairs.

Positions become points in space, where no map projection distorts distances
and nothing wraps around. Space is cut into cubes at several sizes. Each query
takes the smallest cube around it that holds enough places: the nearest ones then
are no further than that cube's diagonal, and so lie in the cubes of twice the
size next to the query.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateview.session import shuffle_partitions

EARTH_RADIUS_M = 6_371_000
# Edge of the smallest cubes in metres; each size doubles the one before, and the last spans the earth.
SMALLEST_M = 4
SIZES = 23


def position_known(lat: str = "latitude", lng: str = "longitude") -> Column:
    """Whether both coordinates are on the globe and neither is null or 0."""
    inside = (F.abs(lat) <= 90) & (F.abs(lng) <= 180) & (F.col(lat) != 0) & (F.col(lng) != 0)
    return F.coalesce(inside, F.lit(False))


def distance_m(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Great-circle distance in whole metres."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).cast("long")


def _cube(size: Column) -> list[Column]:
    """The cube of the given size that a row's position lies in, by its number along each axis."""
    lat, lng = F.radians("lat"), F.radians("lng")
    edge = SMALLEST_M * F.pow(F.lit(2.0), size)
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return [F.floor(EARTH_RADIUS_M * value / edge).alias(name) for name, value in axes.items()]


def _reach_m(size: Column) -> Column:
    """The greatest distance in metres between two points of one cube, rounded up."""
    chord = math.sqrt(3) * SMALLEST_M * F.pow(F.lit(2.0), size)
    return F.ceil(2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))) + 1


def nearest(queries: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """``(id, pos, near_id, distance_m)``: the ``k`` nearest of ``places`` with the same ``kind``, for each query.

    Both have the columns ``id``, ``kind``, ``lat`` and ``lng``, without nulls and
    with unique ids. Equal distances in whole metres go to the lower id. Of
    places at exactly the same position only ``k`` can ever be wanted, so a
    building full of them costs no more than ``k``.
    """
    spot = Window.partitionBy("kind", "lat", "lng").orderBy("id")
    places = places.withColumn("n", F.row_number().over(spot)).where(F.col("n") <= k).drop("n")
    cube = ["kind", "size", "x", "y", "z"]
    sizes = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("size")
    placed = places.select("*", sizes).select("*", *_cube(F.col("size")))

    enough = placed.groupBy(*cube).agg(F.count("*").alias("places")).where(F.col("places") >= k).drop("places")
    around = queries.select("*", sizes).select("*", *_cube(F.col("size"))).join(enough, cube, "left_semi")
    chosen = around.groupBy("id").agg(F.min("size").alias("smallest"))
    # Where there are fewer than k of the kind anywhere, the largest cubes give all of them.
    sized = queries.join(chosen, "id", "left").withColumn("size", F.least(F.coalesce("smallest", F.lit(SIZES)) + 1, F.lit(SIZES - 1)))
    # Few bytes become many pairs, so Spark must not put these rows into a few tasks.
    sized = sized.repartition(shuffle_partitions(queries.sparkSession), "id")
    beside = F.array(*[F.lit(step) for step in (-1, 0, 1)])
    searched = sized.select(F.col("id").alias("query"), "kind", F.col("lat").alias("query_lat"), F.col("lng").alias("query_lng"), "size", _reach_m(F.col("size") - 1).alias("reach"), *_cube(F.col("size")))
    for axis in "xyz":
        searched = searched.withColumn("step", F.explode(beside)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")

    # The k nearest are no further than the smallest cube is wide; all others are left out before the rest is sorted.
    apart = distance_m("query_lat", "query_lng", "lat", "lng")
    pairs = searched.join(placed, cube).where(apart <= F.col("reach")).select(
        F.col("query").alias("id"), F.col("id").alias("near_id"), apart.alias("distance_m"),
    )
    order = Window.partitionBy("id").orderBy("distance_m", "near_id")
    return pairs.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k).select("id", "pos", "near_id", "distance_m")
