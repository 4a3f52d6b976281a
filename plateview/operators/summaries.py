"""Counts of restaurants for the page: beside its filters, by neighbourhood and on the map.

Each is one aggregate that combines before the shuffle. Coarser counts (a filter
left unused, a map tile further out) are summed from finer ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateview.functions.labels import BADGE_GRADES, PENDING_BADGE, grade_badge
from plateview.operators.search import PENDING
from plateview.session import broadcast_if_small

# The square world map ends at this latitude, north and south.
MAP_EDGE = 85.0511
CLOSEST_ZOOM = 19
GRADE_COUNTS = [*(f"grade_{g.lower()}" for g in BADGE_GRADES), PENDING_BADGE]


def count_grades(grade: str) -> list[Column]:
    """Aggregates: all rows, and how many have each badge."""
    badges = [*BADGE_GRADES, PENDING_BADGE]
    return [F.count("*").alias("restaurants"), *(F.count_if(grade_badge(grade) == b).alias(name) for b, name in zip(badges, GRADE_COUNTS))]


def facet_counts(profiles: DataFrame) -> DataFrame:
    """``(borough, cuisine, grade, restaurants)`` for each choice that finds a restaurant; null means any.

    As in the list, grade Z also finds restaurants without a grade.
    """
    facets = ["borough", "cuisine", "grade"]
    finest = profiles.groupBy(F.col("boro").alias("borough"), "cuisine", F.coalesce("grade", F.lit(PENDING)).alias("grade")).agg(F.count("*").alias("n"))
    counts = finest.cube(*facets).agg(F.sum("n").alias("restaurants"), *(F.grouping(f).alias(f"any_{f}") for f in facets))
    for f in facets:
        # A restaurant without a value is found only where the facet is unused.
        counts = counts.where((F.col(f"any_{f}") == 1) | F.col(f).isNotNull())
    return counts.select(*facets, "restaurants")


def neighborhood_grades(profiles: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Restaurants by grade, share graded A and mean latest score, for every neighbourhood.

    Restaurants of no known neighbourhood share one row with null code and name.
    """
    parts = ["restaurants", *GRADE_COUNTS, "scores", "scored"]
    score = F.col("latest.score")
    by_code = profiles.groupBy(F.upper("nta").alias("nta")).agg(*count_grades("grade"), F.sum(score).alias("scores"), F.count(score).alias("scored"))
    known = neighborhoods.select("code", "name").distinct()
    joined = broadcast_if_small(known).join(by_code, F.upper("code") == F.col("nta"), "full_outer")
    total = joined.groupBy("code", "name").agg(*(F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in parts))
    ratio = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return total.select(
        "code", "name", "restaurants", *GRADE_COUNTS, ratio("grade_a", "restaurants").alias("a_share"), ratio("scores", "scored").alias("mean_score"),
    )


def map_tiles(markers: DataFrame, closest: int = CLOSEST_ZOOM) -> DataFrame:
    """Markers by grade and their mean position for every map tile that has any, from zoom 0 to ``closest``.

    Tiles are those of the square web map: each splits into four at the next
    zoom. Markers off that map are left out.
    """
    on_map = markers.where((F.abs("lat") <= MAP_EDGE) & (F.col("lng") >= -180) & (F.col("lng") < 180))
    angle, tiles = F.radians("lat"), float(1 << closest)
    x = tiles * (F.col("lng") + 180) / 360
    y = tiles * (1 - F.ln(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    # Decimals, so that the order of the rows can't change a mean.
    total = lambda c: F.sum(F.col(c).cast("decimal(18,12)")).alias(c)
    finest = on_map.groupBy(F.floor(x).cast("int").alias("x"), F.floor(y).cast("int").alias("y")).agg(
        *count_grades("grade"), total("lat"), total("lng"),
    )
    at_zoom = lambda c: F.call_function("shiftright", F.col(c), closest - F.col("zoom")).alias(c)
    counts = ["restaurants", *GRADE_COUNTS]
    zoomed = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(closest)))).select("zoom", at_zoom("x"), at_zoom("y"), *counts, "lat", "lng")
    return zoomed.groupBy("zoom", "x", "y").agg(
        *(F.sum(c).alias(c) for c in counts), *((F.sum(c).cast("double") / F.sum("restaurants")).alias(c) for c in ("lat", "lng")),
    )
